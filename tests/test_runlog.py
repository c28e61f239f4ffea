"""What a run's records cost doesn't grow with the runs before it."""

from zoneflow.sinks.runlog import RunLog


def test_records_need_no_spark_job(spark, tmp_path):
    log, other = (RunLog(spark, str(tmp_path / "a, b")) for _ in range(2))
    spark.sparkContext.setJobGroup("records", "records of a run")
    try:
        log.record("r:1", "Athletes", 5)
        log.record("r:1", "Teams", None)
        log.record("r2", "Teams", 7)
        assert log.committed("r:1") == other.committed("r:1") == {"Athletes": 5, "Teams": None}
        assert log.committed("r3") == {}
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("records")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stored = spark.read.parquet(str(tmp_path / "a, b")).select("run_id", "item", "rows").collect()
    assert sorted(map(tuple, stored), key=str) == [("r2", "Teams", 7), ("r:1", "Athletes", 5), ("r:1", "Teams", None)]

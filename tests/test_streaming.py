"""Streaming stages on small made-up batches written by the test, one micro-batch per arriving batch."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from zoneflow.spec import TableSpec
from zoneflow.streaming import queries as S

STR, INT = StringType(), IntegerType()


def schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


ATHLETES = TableSpec("Athletes", schema(("PersonName", STR), ("Country", STR), ("Discipline", STR)))
MEDALS = TableSpec("Medals", schema(("Team_Country", STR), ("Gold", STR), ("Total", INT)), casts={"Gold": "int"})


def arrive(spark, root, spec, batch_id, date, rows):
    df = spark.createDataFrame(rows, spec.schema)
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/process_date={date}/batch_id={batch_id}")


def drain(query):
    query.awaitTermination()


def test_versioned_table_commits_once(spark, tmp_path):
    t = S.VersionedTable(spark, str(tmp_path / "t"), "k string, n bigint")
    assert t.read().count() == 0
    t.commit(spark.createDataFrame([("a", 1)], "k string, n bigint"), 0)
    t.commit(spark.createDataFrame([("a", 2)], "k string, n bigint"), 1)
    t.commit(spark.createDataFrame([("a", 99)], "k string, n bigint"), 1)  # a replayed epoch
    assert [tuple(r) for r in t.read().collect()] == [("a", 2)]


def test_commits_read_the_records_of_earlier_ones_once(spark, tmp_path, monkeypatch):
    t = S.VersionedTable(spark, str(tmp_path / "t"), "k string, n bigint")
    t.commit(spark.createDataFrame([("a", 1)], "k string, n bigint"), 0)
    monkeypatch.setattr(t.log, "committed", None)
    t.commit(spark.createDataFrame([("a", 2)], "k string, n bigint"), 1)
    assert [tuple(r) for r in t.read().collect()] == [("a", 2)]


def test_watermark_drops_batches_more_than_two_days_late(spark, tmp_path):
    root, ck = str(tmp_path / "bronze"), str(tmp_path / "ck")
    result = S.VersionedTable(spark, str(tmp_path / "result"), "process_date string, Rows bigint, Batches bigint")
    arrivals = [
        (1, "2026-07-10", 2),
        (2, "2026-07-08", 1),  # exactly two days before the latest date: kept
        (3, "2026-07-07", 5),  # three days before: dropped
        (4, "2026-07-09", 1),
        (5, "2026-07-12", 1),
        (6, "2026-07-10", 3),  # two days before the new latest date: kept
    ]
    for b, d, n in arrivals:
        arrive(spark, root, ATHLETES, b, d, [(f"p{i}", "X", "Judo") for i in range(n)])
        drain(S.watermarked_counts_stream(S.bronze_stream(spark, ATHLETES, root), result, ck))
    got = sorted(tuple(r) for r in result.read().collect())
    assert got == [("2026-07-08", 1, 1), ("2026-07-09", 1, 1), ("2026-07-10", 5, 2), ("2026-07-12", 1, 1)]


def test_clean_append_deduplicates_within_each_batch_only(spark, tmp_path):
    root, ck, silver = str(tmp_path / "bronze"), str(tmp_path / "ck"), str(tmp_path / "silver")
    arrive(spark, root, ATHLETES, 1, "2026-07-01", [("Ada", "N", "Judo"), ("Ada", "N", "Judo"), (None, "N", "Judo")])
    drain(S.clean_to_silver_stream(spark, S.bronze_stream(spark, ATHLETES, root), ATHLETES, silver, ck))
    arrive(spark, root, ATHLETES, 2, "2026-07-02", [("Ada", "N", "Judo")])
    drain(S.clean_to_silver_stream(spark, S.bronze_stream(spark, ATHLETES, root), ATHLETES, silver, ck))
    drain(S.clean_to_silver_stream(spark, S.bronze_stream(spark, ATHLETES, root), ATHLETES, silver, ck))
    out = spark.read.parquet(silver)
    assert sorted(tuple(r) for r in out.select("PersonName", "Country", "Discipline").collect()) == [
        ("Ada", "N", "Judo"), ("Ada", "N", "Judo"), ("NA", "N", "Judo"),
    ]
    assert out.where(F.col("CreatedDate") != F.col("ModifiedDate")).count() == 0
    assert all(r[0].microsecond == 0 for r in out.select("CreatedDate").collect())


def test_running_counts_survive_restart(spark, tmp_path):
    src, ck = str(tmp_path / "silver"), str(tmp_path / "ck")
    result = S.VersionedTable(spark, str(tmp_path / "counts"), "Country string, n bigint")
    ddl = "PersonName string, Country string"
    for i, rows in enumerate([[("a", "N"), ("b", "N")], [("c", "S")], [("d", "N")]]):
        spark.createDataFrame(rows, ddl).write.mode("append").parquet(src)
        stream = S.silver_stream(spark, spark.createDataFrame([], ddl).schema, src)
        drain(S.running_counts_stream(stream, "Country", "n", result, ck))
    assert sorted(tuple(r) for r in result.read().collect()) == [("N", 3), ("S", 1)]


def test_replayed_append_is_not_written_twice(spark, tmp_path):
    """A micro-batch whose append committed but whose completion was never recorded is skipped on replay."""
    from zoneflow.sinks.runlog import RunLog

    root, ck, silver = str(tmp_path / "bronze"), str(tmp_path / "ck"), str(tmp_path / "silver")
    arrive(spark, root, ATHLETES, 1, "2026-07-01", [("Ada", "N", "Judo")])
    drain(S.clean_to_silver_stream(spark, S.bronze_stream(spark, ATHLETES, root), ATHLETES, silver, ck))
    # Simulate the lost record: forget that epoch 0 finished, and make the stream replay it.
    log = RunLog(spark, f"{ck}/_appended")
    stamp = log.committed("intent")["0"]
    shutil.rmtree(f"{ck}/_appended/run_id=done")
    for name in ("0", ".0.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    drain(S.clean_to_silver_stream(spark, S.bronze_stream(spark, ATHLETES, root), ATHLETES, silver, ck))
    out = spark.read.parquet(silver)
    assert out.count() == 1
    assert int(out.collect()[0]["CreatedDate"].replace(tzinfo=dt.timezone.utc).timestamp()) == stamp


def test_batches_that_wait_together_keep_their_own_rows(spark, tmp_path):
    root, ck, silver = str(tmp_path / "bronze"), str(tmp_path / "ck"), str(tmp_path / "silver")
    for batch_id in (1, 2):
        arrive(spark, root, ATHLETES, batch_id, "2026-07-01", [("Ada", "N", "Judo"), ("Ada", "N", "Judo")])
    drain(S.clean_to_silver_stream(spark, S.bronze_stream(spark, ATHLETES, root), ATHLETES, silver, ck))
    assert spark.read.parquet(silver).count() == 2


def test_state_of_few_keys_stays_in_few_partitions(spark, tmp_path):
    src, ck = str(tmp_path / "silver"), str(tmp_path / "ck")
    spark.createDataFrame([("a", "N"), ("b", "S")], "PersonName string, Country string").write.parquet(src)
    result = S.VersionedTable(spark, str(tmp_path / "counts"), "Country string, n bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        drain(S.running_counts_stream(S.silver_stream(spark, spark.read.parquet(src).schema, src), "Country", "n", result, ck))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([d for d in os.listdir(f"{ck}/state/0") if d.isdigit()]) == 8
    assert result.read().count() == 2

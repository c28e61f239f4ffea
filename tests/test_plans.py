"""Physical plans: pruned and filtered scans, no Python in cleaning, one shuffle per cleaning."""

from zoneflow.plans import queries as Q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_scan_prunes_and_pushes_batch_filter(spark, sf001):
    df = Q.silver_rows(spark, sf001, "Athletes")
    p = plan(df)
    assert "PushedFilters" in p and "batch_id" in p.split("PushedFilters")[1][:300]
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "source_file" not in read_schema
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert p.count("Exchange hashpartitioning") == 1


def test_report_reads_only_needed_columns(spark, sf001):
    df = Q.participants_per_country_discipline(spark, sf001)
    p = plan(df)
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "PersonName" in schema and "createdDate" not in schema and "lastModifiedDate" not in schema
    assert "source_file" not in schema


def test_name_variants_normalize_distinct_names_only(spark, sf001):
    p = plan(Q.athlete_name_variants(spark, sf001))
    # The normalizing UDF runs after the first aggregation over raw names.
    assert p.index("ArrowEvalPython") < p.rindex("HashAggregate")


def test_rerun_safe_merge_never_shuffles_silver(spark, tmp_path):
    from zoneflow.plans.jobs import _new_keys_only

    path = str(tmp_path / "silver")
    spark.range(1000).selectExpr("cast(id as string) as k", "id as v").write.parquet(path)
    silver = spark.read.parquet(path)
    batch = spark.createDataFrame([("1", 5), ("new", 6)], "k string, v bigint")
    out = _new_keys_only(silver, batch, ["k"])
    assert [tuple(r) for r in out.collect()] == [("new", 6)]
    p = plan(out)
    assert "BroadcastHashJoin" in p and "LeftSemi" in p
    silver_scan = p.index("FileScan parquet")
    assert "Exchange hashpartitioning" not in p[p.rfind("LeftSemi", 0, silver_scan):silver_scan]


def test_listing_never_reads_file_contents(spark, tmp_path):
    from zoneflow.sources.files import list_files

    spark.range(10).write.parquet(str(tmp_path / "t"))
    df = list_files(spark, str(tmp_path / "t"))
    p = plan(df)
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "content" not in schema
    names = [r["name"] for r in df.collect()]
    assert names and all(n.endswith(".parquet") for n in names)

"""Readers: CSV round trips of awkward text, header checks, inference, and uncommitted bronze batches.

All values are made up for the tests.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from zoneflow.sources.files import LANDING_CSV, csv_scan, list_files

SCHEMA = StructType(
    [StructField("name", StringType()), StructField("n", IntegerType()), StructField("at", TimestampType())]
)
AT = dt.datetime(2026, 7, 1, 12, 0, 5, tzinfo=dt.timezone.utc)
ROWS = [
    ("semi;colon", 1, AT),
    ('quote " inside', 2, AT),
    ("line\nbreak", 3, None),
    ("", 4, AT),
    (None, None, None),
    ("  padded  ", 6, AT),
    ("Café (decomposed)", 7, AT),
    ("x" * 250, 8, AT),
]


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    path = str(tmp_path / "exports")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.options(**LANDING_CSV).csv(path)
    back = csv_scan(spark, path, SCHEMA, {"multiLine": "true"}).collect()
    expected = Counter((r[0], r[1], r[2].replace(tzinfo=None) if r[2] else None) for r in ROWS)
    assert Counter((r.name, r.n, r.at) for r in back) == expected


def test_large_files_are_split_over_tasks(spark, tmp_path):
    (tmp_path / "large.csv").write_text("name;n;at\n" + "".join(f'"a;{i}";{i};\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = csv_scan(spark, str(tmp_path), SCHEMA)
        assert rows.select(F.spark_partition_id()).distinct().count() > 3
        assert tuple(rows.agg(F.count("*"), F.sum("n"), F.count_distinct("name")).first()) == (20_000, 199_990_000, 20_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_undeclared_line_breaks_stop_the_read(spark, tmp_path):
    (tmp_path / "one.csv").write_text('name;n;at\n"line\nbreak";3;\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_scan(spark, str(tmp_path), SCHEMA).collect()


def test_header_mismatch_between_files_fails(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.csv").write_text("name;n;at\nx;1;\n")
    (tmp_path / "a" / "two.csv").write_text("n;name;at\n2;y;\n")
    with pytest.raises(Exception):
        csv_scan(spark, str(tmp_path / "a"), SCHEMA).collect()


def test_inference_reads_types_from_values(spark, tmp_path):
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "one.csv").write_text("a;b;c;d\n1;3000000000;x;\n2;4;y;\n")
    types = dict(csv_scan(spark, str(tmp_path / "b")).dtypes)
    assert types == {"a": "int", "b": "bigint", "c": "string", "d": "string"}


def test_listing_skips_hidden_and_marker_files(spark, tmp_path):
    folder = tmp_path / "c"
    folder.mkdir()
    (folder / "part-0.parquet").write_bytes(b"x")
    (folder / "_SUCCESS").write_bytes(b"")
    (folder / ".part-0.parquet.crc").write_bytes(b"y")
    names = sorted(r["name"] for r in list_files(spark, str(folder)).collect())
    assert names == ["part-0.parquet"]


def test_inferred_reads_fail_on_swapped_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b\n1;x\n2;y\n")
    (tmp_path / "b.csv").write_text("b;a\nz;3\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, str(tmp_path)).collect()

"""Operators on small inline rows, including the corner cases of cleaning (all rows are made up for the tests)."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zoneflow.functions.columns import strict_integer
from zoneflow.operators.batches import late_arrivals, newest_batch_per_date, newest_file_per_date
from zoneflow.operators.cleaning import clean_batch, clean_rows, correct_types, drop_columns, fill_nulls_by_type
from zoneflow.spec import TableSpec, run_instant

R = dt.datetime(2024, 1, 2, 3, 4, 5, 987654, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["false", "true"], ids=["ansi-off", "ansi-on"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_strict_integer(spark, ansi):
    texts = ["7", " 7", "07", "+7", "-7", "n/a", "NA", "", None, "7.5", "99999999999", "\t12\n", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    got = [r[0] for r in df.select(strict_integer(F.col("g"))).collect()]
    assert got == [7, 7, 7, 7, -7, None, None, None, None, None, None, 12, None]


def test_fill_keeps_types(spark, ansi):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None, None)],
        "s string, i int, b bigint, d double, dd date, ts timestamp, f boolean",
    )
    out = fill_nulls_by_type(df)
    assert out.dtypes == df.dtypes
    r = out.collect()[0]
    assert (r.s, r.i, r.b, r.d, r.f) == ("NA", -1, None, None, None)
    assert r.dd == dt.date(1900, 1, 1) and r.ts == dt.datetime(1900, 1, 1)


def test_gold_type_applied_before_fill(spark, ansi):
    spec = TableSpec("Medals", None, casts={"Gold": "int"})
    df = spark.createDataFrame([("A", "n/a"), ("B", "10"), ("C", "9"), ("D", None)], "Team_Country string, Gold string")
    out = clean_rows(df, spec)
    assert dict(out.dtypes)["Gold"] == "int"
    assert [r.Gold for r in out.orderBy(F.col("Gold").desc()).collect()] == [10, 9, -1, -1]


def test_drop_ignores_case_and_absent_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, CREATEDDATE int, `x.y` int")
    assert drop_columns(df, ["createdDate", "lastModifiedDate"]).columns == ["a", "x.y"]


def test_dotted_column_is_cleaned(spark):
    df = spark.createDataFrame([(None,), ("v",)], "`a.b` string")
    assert [r[0] for r in fill_nulls_by_type(df).collect()] == ["NA", "v"]


def test_dedup_treats_nan_and_signed_zero_as_equal(spark):
    spec = TableSpec("T", None, drop=())
    df = spark.createDataFrame(
        [(float("nan"), None), (float("nan"), None), (0.0, "x"), (-0.0, "x"), (1.0, None), (1.0, "NA")],
        "r double, s string",
    )
    out = clean_batch(df, spec, R).collect()
    assert len(out) == 3
    assert any(math.isnan(r.r) for r in out)
    assert {r.CreatedDate for r in out} == {dt.datetime(2024, 1, 2, 3, 4, 5)}


def test_rows_differing_in_dropped_column_merge(spark):
    spec = TableSpec("T", None)
    df = spark.createDataFrame([("Eli", 1), ("Eli", 2)], "Name string, lastModifiedDate int")
    assert clean_batch(df, spec, R).count() == 1


LISTING = "table_name string, process_date string, batch_id bigint, path string, name string, size bigint, modificationTime bigint"


def test_batch_and_file_choice(spark):
    day = 86_400_000
    listing = spark.createDataFrame(
        [
            ("A", "2021-07-01", 5 * day, "p1", "part-1.parquet", 10, 900),
            ("A", "2021-07-01", 5 * day, "p2", "part-2.parquet", 20, 100),
            ("A", "2021-07-01", 5 * day, "p3", "_SUCCESS", 0, 999),
            ("A", "2021-07-01", 2 * day, "p4", "part-9.parquet", 5, 950),
            ("A", "2021-07-01", 2 * day, "p5", ".part-9.parquet.crc", 1, 990),
            ("A", "2021-07-01", 2 * day, "p6", "part-9.PARQUET", 1, 999),
        ],
        LISTING,
    )
    b = newest_batch_per_date(listing).collect()[0]
    assert (b.batch_id, b.files, b.bytes) == (5 * day, 2, 30)
    f = newest_file_per_date(listing).collect()[0]
    assert (f.batch_id, f.name) == (2 * day, "part-9.parquet")
    late = {r.batch_id: r.days_late for r in late_arrivals(listing).collect()}
    # 5 days after the epoch is 1970-01-06, which is before the stamped date: not late.
    assert late == {}


def test_late_arrival_days(spark):
    listing = spark.createDataFrame(
        [("A", "2021-07-01", int(dt.datetime(2021, 7, 3, 23, 0, tzinfo=dt.timezone.utc).timestamp() * 1000), "p", "x.parquet", 1, 1),
         ("A", "2021-07-05", int(dt.datetime(2021, 7, 5, 1, 0, tzinfo=dt.timezone.utc).timestamp() * 1000), "q", "y.parquet", 1, 1)],
        LISTING,
    )
    got = [(r.process_date, r.arrival_date, r.days_late) for r in late_arrivals(listing).collect()]
    assert got == [("2021-07-01", dt.date(2021, 7, 3), 2)]


def test_run_instant_truncates_to_seconds():
    assert run_instant(R) == dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    assert run_instant(dt.datetime(2024, 1, 2, 3, 4, 5, 1)).tzinfo is not None


text = st.one_of(st.none(), st.sampled_from(["", "NA", " a", "a", "A", "é", "é"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(text, st.one_of(st.none(), st.integers(-3, 3))), max_size=12))
def test_cleaning_is_idempotent_and_keeps_types(spark, rows):
    spec = TableSpec("T", None, drop=())
    df = spark.createDataFrame(rows, "s string, i int")
    once = clean_rows(df, spec).distinct()
    twice = clean_rows(once, spec).distinct()
    assert once.dtypes == df.dtypes
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("s").isNull() | F.col("i").isNull()).count() == 0
    assert once.count() == len({(r[0] if r[0] is not None else "NA", r[1] if r[1] is not None else -1) for r in rows})


def test_correct_types_generic_cast(spark):
    df = spark.createDataFrame([("2021-01-02",), ("bad",)], "d string")
    out = correct_types(df, {"d": "date"})
    assert [r[0] for r in out.collect()] == [dt.date(2021, 1, 2), None]

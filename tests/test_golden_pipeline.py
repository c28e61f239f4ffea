"""End to end on small hand-written landing files: CSV → bronze → silver → gold.

The files below are made up for the tests.  They exercise an exact duplicate,
a null colliding with a literal 'NA', a quoted separator, a second file in one
batch, rows differing only in a dropped column, a zero total, null counts,
10 against 9 (a text sort would put 9 first), and an all-null row.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from zoneflow.datasets import GAMES_REPORTS
from zoneflow.operators.batches import MissingBatchError
from zoneflow.plans import jobs as J
from zoneflow.sinks.tables import SchemaConflictError
from zoneflow.sources.files import LANDING_CSV
from zoneflow.spec import DatasetSpec, LakePaths, TableSpec


def schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L_, D, B, DT, TS = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), DateType(), TimestampType()

SAMPLE = DatasetSpec(
    "sample",
    (
        TableSpec("Athletes", schema(("PersonName", S), ("Country", S), ("Discipline", S))),
        TableSpec("Coaches", schema(("Name", S), ("Country", S), ("createdDate", TS), ("lastModifiedDate", TS))),
        TableSpec("EntriesGender", schema(("Discipline", S), ("Female", I), ("Male", I), ("Total", I))),
        TableSpec("Medals", schema(("Team_Country", S), ("Gold", S), ("Total", I)), casts={"Gold": "int"}),
        TableSpec(
            "Teams",
            schema(("TeamName", S), ("Size", I), ("Budget", L_), ("Rating", D), ("Active", B), ("Founded", DT), ("SeenAt", TS)),
        ),
    ),
    GAMES_REPORTS,
    {"timestampFormat": "yyyy-MM-dd[ HH:mm:ss]"},
)

FILES = {
    "Athletes/part-1.csv": "PersonName;Country;Discipline\nAda;Norland;Rowing\nAda;Norland;Rowing\nBen;Norland;Judo\n;Sudria;Judo\nNA;Sudria;Judo\n",
    "Athletes/part-2.csv": 'PersonName;Country;Discipline\nAda;Norland;Judo\n"Cy; Jr";;Rowing\nDee;Sudria;\n',
    "Coaches/part-1.csv": "Name;Country;createdDate;lastModifiedDate\nEli;Norland;2021-07-01;2021-07-02\nEli;Norland;2021-07-01;2021-07-09\nFay;Sudria;2021-07-01;\n;Sudria;;\n",
    "EntriesGender/part-1.csv": "Discipline;Female;Male;Total\nJudo;1;3;4\nRowing;5;5;10\nFencing;0;0;0\nSailing;;4;4\nSurfing;2;2;\n",
    "Medals/part-1.csv": "Team_Country;Gold;Total\nNorland;10;21\nSudria;9;30\nEstmark;9;9\nWestoria;;2\n",
    "Teams/part-1.csv": "TeamName;Size;Budget;Rating;Active;Founded;SeenAt\nOtters;8;3000000000;1.5;true;2001-02-03;2021-07-23 10:00:00\n;;;;;;\n",
}

RUN_TS = dt.datetime(2021, 7, 23, 12, 30, 45, 123456, tzinfo=dt.timezone.utc)
RUN_DATE = "2021-07-23"


def write_landing(root, files=FILES):
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return {t.name: os.path.join(root, t.name) for t in SAMPLE.tables}


def fresh(tmp_path, name):
    ds = SAMPLE.renamed(name)
    return ds, LakePaths(str(tmp_path / "lake"), ds.name)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    tmp = tmp_path_factory.mktemp("golden")
    ds = SAMPLE.renamed("golden")
    lake = LakePaths(str(tmp / "lake"), ds.name)
    landing = write_landing(str(tmp / "landing"))
    summary = J.run_pipeline(spark, ds, lake, "FL", RUN_TS, 1001, RUN_DATE, landing).collect()
    return ds, lake, summary


def rows(df):
    return [list(r) for r in df.collect()]


def test_zone_row_counts(loaded):
    _, _, summary = loaded
    got = {(r["zone"], r["table_name"]): r["rows_written"] for r in summary}
    expected_bronze = {"Athletes": 8, "Coaches": 4, "EntriesGender": 5, "Medals": 4, "Teams": 2}
    expected_silver = {"Athletes": 6, "Coaches": 3, "EntriesGender": 5, "Medals": 4, "Teams": 2}
    for t, n in expected_bronze.items():
        assert got[("bronze", t)] == n
    for t, n in expected_silver.items():
        assert got[("silver", t)] == n
    assert {k[1] for k in got if k[0] == "gold"} == {r.name for r in GAMES_REPORTS}


def test_all_null_row_gets_typed_defaults(spark, loaded):
    _, lake, _ = loaded
    teams = spark.table(f"{lake.silver_db}.Teams").where("TeamName = 'NA'").collect()
    assert len(teams) == 1
    r = teams[0]
    assert (r.Size, r.Budget, r.Rating, r.Active) == (-1, None, None, None)
    assert r.Founded == dt.date(1900, 1, 1)
    assert r.SeenAt == dt.datetime(1900, 1, 1, 0, 0, 0)
    assert r.CreatedDate == r.ModifiedDate == dt.datetime(2021, 7, 23, 12, 30, 45)
    types = dict(spark.table(f"{lake.silver_db}.Teams").dtypes)
    assert types["Founded"] == "date" and types["SeenAt"] == "timestamp" and types["Budget"] == "bigint"


@pytest.mark.parametrize(
    "report,expected",
    [
        ("top_countries_gold", [["Norland", 10], ["Estmark", 9], ["Sudria", 9], ["Westoria", -1]]),
        ("participants_per_country", [["NA", 1], ["Norland", 3], ["Sudria", 2]]),
        ("number_of_disciplines", [["Judo"], ["NA"], ["Rowing"]]),
        ("coaches_per_country", [["Norland", 1], ["Sudria", 2]]),
        ("medals_per_country", [["Estmark", 9], ["Norland", 21], ["Sudria", 30], ["Westoria", 2]]),
        ("participants_per_discipline", [["Judo", 3], ["NA", 1], ["Rowing", 2]]),
        (
            "male_and_female_per_discipline",
            [["Fencing", 0, 0], ["Judo", 1, 3], ["Rowing", 5, 5], ["Sailing", -1, 4], ["Surfing", 2, 2]],
        ),
    ],
)
def test_gold_reports_in_order(spark, loaded, report, expected):
    ds, lake, _ = loaded
    assert rows(J.read_gold(spark, ds, lake, report)) == expected


def test_entries_shares_use_defaults_and_null_on_zero(spark, loaded):
    ds, lake, _ = loaded
    got = sorted(rows(J.read_gold(spark, ds, lake, "average_entries_by_gender").drop("CreatedDate", "ModifiedDate")))
    assert got == [
        ["Fencing", 0, 0, 0, None, None],
        ["Judo", 1, 3, 4, 0.25, 0.75],
        ["Rowing", 5, 5, 10, 0.5, 0.5],
        ["Sailing", -1, 4, 4, -0.25, 1.0],
        ["Surfing", 2, 2, -1, -2.0, -2.0],
    ]


def test_same_batch_id_is_refused(spark, loaded):
    ds, lake, _ = loaded
    with pytest.raises(J.BatchExistsError):
        J.landing_to_bronze(spark, ds, lake, RUN_DATE, 1001, {t.name: lake.landing(t.name) for t in ds.tables})


def test_bad_arguments_fail_before_side_effects(spark, tmp_path):
    ds, lake = fresh(tmp_path, "checks")
    for bad in ("fl", "", "XL"):
        with pytest.raises(ValueError):
            J.run_pipeline(spark, ds, lake, bad, RUN_TS)
    with pytest.raises(ValueError):
        LakePaths(str(tmp_path), "a-b")
    with pytest.raises(ValueError):
        SAMPLE.renamed("a-b")
    assert not os.path.exists(tmp_path / "lake")
    assert not spark.catalog.databaseExists(lake.silver_db)


def _bronze_lake(spark, tmp_path, name, files=FILES, batch=2001, date=RUN_DATE):
    ds, lake = fresh(tmp_path, name)
    landing = write_landing(str(tmp_path / f"landing-{batch}"), files)
    J.landing_to_bronze(spark, ds, lake, date, batch, landing).collect()
    return ds, lake


def test_full_load_twice_and_incremental_rerun(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "reruns")
    bronze = J.lake_bronze(spark, ds, lake)
    J.bronze_to_silver(spark, ds, lake, bronze, "FL", RUN_DATE, RUN_TS, tables=["Athletes"]).collect()
    J.bronze_to_silver(spark, ds, lake, bronze, "FL", RUN_DATE, RUN_TS, tables=["Athletes"]).collect()
    assert spark.table(f"{lake.silver_db}.Athletes").count() == 6
    J.bronze_to_silver(spark, ds, lake, bronze, "IL", RUN_DATE, RUN_TS, tables=["Athletes"]).collect()
    assert spark.table(f"{lake.silver_db}.Athletes").count() == 12


def test_catalog_that_forgot_the_table_keeps_rows(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "forgot")
    bronze = J.lake_bronze(spark, ds, lake)
    J.bronze_to_silver(spark, ds, lake, bronze, "IL", RUN_DATE, RUN_TS, tables=["Athletes"]).collect()
    spark.sql(f"DROP TABLE {lake.silver_db}.Athletes")
    J.bronze_to_silver(spark, ds, lake, bronze, "IL", RUN_DATE, RUN_TS, tables=["Athletes"]).collect()
    assert spark.table(f"{lake.silver_db}.Athletes").count() == 12


def test_publish_twice_append_and_overwrite(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "publish")
    J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS).collect()
    J.silver_to_gold(spark, ds, lake, reports=["participants_per_country"]).collect()
    J.silver_to_gold(spark, ds, lake, reports=["participants_per_country"]).collect()
    assert J.read_gold(spark, ds, lake, "participants_per_country").count() == 6
    J.silver_to_gold(spark, ds, lake, "overwrite", reports=["participants_per_country"]).collect()
    assert J.read_gold(spark, ds, lake, "participants_per_country").count() == 3


def test_newest_batch_is_read_whole(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "twobatches")
    second = {
        "Athletes/a.csv": "PersonName;Country;Discipline\nZed;Norland;Judo\n",
        "Athletes/b.csv": "PersonName;Country;Discipline\nYan;Sudria;Judo\n",
    }
    landing = write_landing(str(tmp_path / "landing-second"), second)
    J.landing_to_bronze(spark, ds, lake, RUN_DATE, 2002, landing, ["Athletes"]).collect()
    out = J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS, tables=["Athletes"])
    assert out.collect()[0]["batch_id"] == 2002
    names = sorted(r[0] for r in spark.table(f"{lake.silver_db}.Athletes").select("PersonName").collect())
    assert names == ["Yan", "Zed"]


def test_empty_batch_is_chosen_and_loads_empty(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "emptybatch")
    landing = write_landing(str(tmp_path / "landing-empty"), {"Athletes/a.csv": "PersonName;Country;Discipline\n"})
    J.landing_to_bronze(spark, ds, lake, RUN_DATE, 2003, landing, ["Athletes"]).collect()
    out = J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS, tables=["Athletes"])
    r = out.collect()[0]
    assert (r["batch_id"], r["rows_read"], r["rows_written"]) == (2003, 0, 0)
    assert spark.table(f"{lake.silver_db}.Athletes").count() == 0


def test_missing_date_names_table_and_date(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "nodate")
    with pytest.raises(MissingBatchError, match="Athletes.*2021-07-24"):
        J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", "2021-07-24", RUN_TS)
    assert not spark.catalog.databaseExists(lake.silver_db)


def test_swapped_header_fails(spark, tmp_path):
    ds, lake = fresh(tmp_path, "swapped")
    files = {"Athletes/a.csv": "Country;PersonName;Discipline\nNorland;Ada;Judo\n"}
    landing = write_landing(str(tmp_path / "landing-swapped"), files)
    with pytest.raises(Exception):
        J.landing_to_bronze(spark, ds, lake, RUN_DATE, 3001, landing, ["Athletes"]).collect()


def test_schema_evolution_on_incremental_loads(spark, tmp_path):
    extra = TableSpec("Athletes", schema(("PersonName", S), ("Country", S), ("Discipline", S), ("Event", S)))
    narrow = TableSpec("Athletes", schema(("PersonName", S), ("Country", S)))
    conflict = TableSpec("Athletes", schema(("PersonName", S), ("Country", I)))
    base_ds, lake = _bronze_lake(spark, tmp_path, "evolve")
    J.bronze_to_silver(spark, base_ds, lake, J.lake_bronze(spark, base_ds, lake), "IL", RUN_DATE, RUN_TS,
                       tables=["Athletes"]).collect()

    def load(spec, files, batch, date):
        ds = DatasetSpec(base_ds.name, (spec,), (), SAMPLE.csv_options)
        landing = write_landing(str(tmp_path / f"landing-{batch}"), files)
        J.landing_to_bronze(spark, ds, lake, date, batch, landing).collect()
        return J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "IL", date, RUN_TS + dt.timedelta(seconds=batch),
                                  tables=["Athletes"]).collect()

    load(extra, {"Athletes/a.csv": "PersonName;Country;Discipline;Event\nGil;Norland;Judo;Open\n"}, 4001, "2021-07-24")
    table = spark.table(f"{lake.silver_db}.Athletes")
    assert "Event" in table.columns
    assert table.where(F.col("Event").isNull()).count() == 6
    load(narrow, {"Athletes/a.csv": "PersonName;Country\nHal;Sudria\n"}, 4002, "2021-07-25")
    hal = spark.table(f"{lake.silver_db}.Athletes").where("PersonName = 'Hal'").collect()[0]
    assert hal["Discipline"] is None and hal["Event"] is None
    before = spark.table(f"{lake.silver_db}.Athletes").count()
    with pytest.raises(SchemaConflictError):
        load(conflict, {"Athletes/a.csv": "PersonName;Country\nIda;7\n"}, 4003, "2021-07-26")
    assert spark.table(f"{lake.silver_db}.Athletes").count() == before


def test_newest_file_rule_reads_one_file(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "onefile")
    out = J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS,
                             tables=["Athletes"], latest="file").collect()
    assert out[0]["rows_read"] in (3, 5)


def test_results_ignore_how_a_batch_is_split_into_files(spark, tmp_path):
    lines = FILES["Athletes/part-1.csv"].splitlines()[1:] + FILES["Athletes/part-2.csv"].splitlines()[1:]
    header = "PersonName;Country;Discipline\n"
    one = {"Athletes/all.csv": header + "\n".join(lines) + "\n"}
    many = {f"Athletes/p{i}.csv": header + line + "\n" for i, line in enumerate(lines)}
    got = []
    for name, files in (("onefile", one), ("manyfiles", many)):
        ds, lake = fresh(tmp_path, name)
        landing = write_landing(str(tmp_path / f"landing-{name}"), files)
        J.landing_to_bronze(spark, ds, lake, RUN_DATE, 5001, landing, ["Athletes"]).collect()
        J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS, tables=["Athletes"]).collect()
        got.append(sorted(tuple(r) for r in spark.table(f"{lake.silver_db}.Athletes").collect()))
    assert got[0] == got[1] and len(got[0]) == 6


def test_publish_replay_after_lost_record_appends_once(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "replay")
    J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS).collect()
    report = "participants_per_country"
    J.silver_to_gold(spark, ds, lake, reports=[report], run_id="p1").collect()
    # Simulate a publish whose append committed but whose completion record was lost.
    import shutil

    shutil.rmtree(f"{lake.run_log('silver_to_gold')}/run_id=p1")
    out = J.silver_to_gold(spark, ds, lake, reports=[report], run_id="p1").collect()
    assert out[0]["rows_written"] == 3
    assert J.read_gold(spark, ds, lake, report).count() == 3


def test_default_run_date_is_the_latest_batch(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "latestdate", batch=6001, date="2021-07-25")
    late = write_landing(str(tmp_path / "landing-late"), {"Athletes/a.csv": "PersonName;Country;Discipline\nKai;Norland;Judo\n"})
    # A later run that backfills an earlier date: the default run date follows the batch, not the calendar.
    J.landing_to_bronze(spark, ds, lake, "2021-07-20", 6002, late, ["Athletes"]).collect()
    bronze = J.lake_bronze(spark, ds, lake)
    assert bronze.latest_run_date() == "2021-07-20"
    out = J.bronze_to_silver(spark, ds, lake, bronze, "FL", None, RUN_TS, tables=["Athletes"]).collect()
    assert (out[0]["process_date"], out[0]["batch_id"]) == ("2021-07-20", 6002)


def test_uncommitted_batch_folder_is_never_chosen(spark, tmp_path):
    ds, lake = _bronze_lake(spark, tmp_path, "crashed", batch=7001)
    # A stopped ingest of a later batch left rows in its folder but never committed.
    spark.createDataFrame([("Zoe", "Norland", "Judo")], "PersonName string, Country string, Discipline string").write.parquet(
        lake.bronze_batch("Athletes", RUN_DATE, 7002)
    )
    out = J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS, tables=["Athletes"])
    assert out.collect()[0]["batch_id"] == 7001
    assert spark.table(f"{lake.silver_db}.Athletes").where("PersonName = 'Zoe'").count() == 0


def test_appends_survive_shared_timestamps_and_lost_records(spark, tmp_path):
    import datetime
    import shutil

    ds, lake = _bronze_lake(spark, tmp_path, "stamps")

    def load(run_id, run_ts):
        bronze = J.lake_bronze(spark, ds, lake)
        J.bronze_to_silver(spark, ds, lake, bronze, "IL", RUN_DATE, run_ts, tables=["Athletes"], run_id=run_id).collect()
        return spark.table(f"{lake.silver_db}.Athletes").count()

    once = load("a", RUN_TS)
    assert load("b", RUN_TS) == 2 * once
    # A load whose append committed but whose completion record was lost, restarted later.
    shutil.rmtree(f"{lake.run_log('bronze_to_silver')}/run_id=b")
    assert load("b", RUN_TS + datetime.timedelta(hours=1)) == 2 * once


@pytest.mark.parametrize("appended", [False, True])
def test_other_publishes_between_stop_and_restart_keep_their_copies(spark, tmp_path, appended):
    import shutil

    ds, lake = _bronze_lake(spark, tmp_path, f"between_{appended}")
    J.bronze_to_silver(spark, ds, lake, J.lake_bronze(spark, ds, lake), "FL", RUN_DATE, RUN_TS).collect()
    report = "participants_per_country"
    if appended:
        # The first attempt committed its rows and stopped before it could record that.
        J.silver_to_gold(spark, ds, lake, reports=[report], run_id="p1").collect()
        shutil.rmtree(f"{lake.run_log('silver_to_gold')}/run_id=p1")
    J.silver_to_gold(spark, ds, lake, reports=[report]).collect()
    J.silver_to_gold(spark, ds, lake, reports=[report], run_id="p2").collect()
    done = J.silver_to_gold(spark, ds, lake, reports=[report], run_id="p1").collect()
    assert done[0]["rows_written"] == 3
    assert J.read_gold(spark, ds, lake, report).count() == 9
    assert spark.table(f"{lake.gold_db}.{report}").count() == 9


@pytest.mark.parametrize("stage", ["landing_to_bronze", "bronze_to_silver", "silver_to_gold"])
def test_restarted_run_loads_its_own_batch_and_keeps_its_date(spark, tmp_path, monkeypatch, stage):
    ds, lake = fresh(tmp_path, f"own_{stage}")
    landing = write_landing(str(tmp_path / "landing"))

    def run(run_ts):
        return J.run_pipeline(spark, ds, lake, "FL", run_ts, landing=landing, run_id="r1").collect()

    with monkeypatch.context() as m:
        m.setattr(J, stage, lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run(RUN_TS)
    # A smaller batch of the same date arrives before the restart, which comes a day later.
    fewer = write_landing(str(tmp_path / "later"), {**FILES, "Athletes/part-2.csv": "PersonName;Country;Discipline\n"})
    later = J.batch_id_of(RUN_TS) + 60_000
    J.landing_to_bronze(spark, ds, lake, J.run_date_of(RUN_TS), later, fewer).collect()
    run(RUN_TS + dt.timedelta(days=1))
    assert spark.table(f"{lake.silver_db}.Athletes").count() == 6
    batches = {(r[0], r[1]) for r in J.lake_bronze(spark, ds, lake).rows("Athletes").select("process_date", "batch_id").collect()}
    assert {d for d, _ in batches} == {J.run_date_of(RUN_TS)} and len(batches) == 2
    loaded = J.RunLog(spark, lake.run_log("bronze_to_silver")).committed("r1")
    assert loaded["Athletes"] == 6


def test_unfinished_batch_is_never_read(spark, tmp_path):
    ds, lake = fresh(tmp_path, "unfinished")
    rows = spark.createDataFrame([("Zed", "Norland", "Judo")], "PersonName string, Country string, Discipline string")
    rows.write.parquet(lake.bronze_batch("Athletes", RUN_DATE, 3001))
    bronze = J.lake_bronze(spark, ds, lake)
    with pytest.raises(MissingBatchError):
        J.bronze_to_silver(spark, ds, lake, bronze, "FL", RUN_DATE, RUN_TS, tables=["Athletes"])
    with pytest.raises(MissingBatchError):
        bronze.batch("Athletes", RUN_DATE, 3001)
    J.landing_to_bronze(spark, ds, lake, RUN_DATE, 3002, write_landing(str(tmp_path / "landing"))).collect()
    assert {r["batch_id"] for r in bronze.rows("Athletes").collect()} == {3002}
    assert J.lake_bronze(spark, ds, lake, logged=False).batch("Athletes", RUN_DATE, 3001).count() == 1


def test_whole_run_restarts_where_it_stopped(spark, tmp_path, monkeypatch):
    ds, lake = fresh(tmp_path, "restart")
    landing = write_landing(str(tmp_path / "landing"))

    def run(later):
        ts = RUN_TS + dt.timedelta(minutes=later)
        return J.run_pipeline(spark, ds, lake, "IL", ts, landing=landing, run_id="r1").collect()

    with monkeypatch.context() as m:
        m.setattr(J, "silver_to_gold", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            run(0)
    first, second = run(5), run(9)
    assert first == second
    assert spark.table(f"{lake.silver_db}.Athletes").count() == 6
    assert J.read_gold(spark, ds, lake, "participants_per_country").count() == 3


def test_reading_a_summary_starts_no_job(spark, tmp_path):
    ds, lake = fresh(tmp_path, "summary")
    landing = write_landing(str(tmp_path / "exports"), FILES)
    out = J.landing_to_bronze(spark, ds, lake, RUN_DATE, 7001, landing)
    spark.sparkContext.setJobGroup("summary", "reading a summary")
    try:
        assert {r["table_name"] for r in out.collect()} == {t.name for t in ds.tables}
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("summary")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_backlog_gathers_small_files_and_keeps_batches_apart(spark, tmp_path):
    ds, lake = fresh(tmp_path, "backlog")
    athletes = [f.name for f in ds.table("Athletes").schema.fields]
    backlog = []
    for b in range(7001, 7013):
        folder = str(tmp_path / "exports" / f"batch {b}")
        # Made-up names; the last batch has no rows, the others one more each, in files of their own.
        rows = [spark.createDataFrame([(f"P{b}-{i}",)], "PersonName string") for i in range(b - 7000 if b < 7012 else 0)]
        for i, row in enumerate(rows or [spark.createDataFrame([], "PersonName string")]):
            if i < 2 or b == 7012:
                full = row.select([F.col("PersonName") if c == "PersonName" else F.lit(None).cast("string").alias(c) for c in athletes])
                full.coalesce(1).write.options(**LANDING_CSV).csv(f"{folder}/{i}")
        backlog.append((RUN_DATE, b, {"Athletes": folder}))
    # A stopped attempt has left a row in the batches of most and of no rows.
    for b in (7011, 7012):
        spark.range(1).select(F.lit("left over").alias("PersonName")).write.parquet(lake.bronze_batch("Athletes", RUN_DATE, b))
    out = J.backlog_to_bronze(spark, ds, lake, backlog, ["Athletes"]).collect()
    written = {r["batch_id"]: r["rows_written"] for r in out}
    assert written == {b: min(b - 7000, 2) if b < 7012 else 0 for b in range(7001, 7013)}
    stored = J.lake_bronze(spark, ds, lake).rows("Athletes")
    assert sorted((r[0], r[1]) for r in stored.select("batch_id", "PersonName").collect()) == sorted(
        (b, f"P{b}-{i}") for b in range(7001, 7012) for i in range(min(b - 7000, 2))
    )
    files = {b: len([n for n in os.listdir(lake.bronze_batch("Athletes", RUN_DATE, b)) if n.endswith(".parquet")]) for b in written}
    assert files == dict.fromkeys(written, 1)
    with pytest.raises(J.BatchExistsError):
        J.backlog_to_bronze(spark, ds, lake, backlog[:1], ["Athletes"])


def test_faulty_batch_of_a_backlog_stops_only_itself_and_later_ones(spark, tmp_path):
    ds, lake = fresh(tmp_path, "faulty_backlog")
    columns = ds.table("Athletes").columns
    backlog = []
    for b in (7001, 7002, 7003):
        folder = tmp_path / "exports" / str(b)
        folder.mkdir(parents=True)
        # The second header is wrong on purpose.
        header = ";".join(columns if b != 7002 else columns[::-1])
        (folder / "a.csv").write_text(f"{header}\nP{b}" + ";" * (len(columns) - 1) + "\n")
        backlog.append((RUN_DATE, b, {"Athletes": str(folder)}))
    with pytest.raises(Exception, match="(?i)header"):
        J.backlog_to_bronze(spark, ds, lake, backlog, ["Athletes"])
    assert [r["batch_id"] for r in J.committed_batches(spark, lake).collect()] == [7001]

"""Runnable analyses and job runs over an exported lake snapshot.

A snapshot folder holds one Parquet table per landing table (``athletes``,
``coaches``, ``entries_gender``, ``medals``, ``teams``) whose rows carry the
bronze ``process_date``, ``batch_id`` and ``source_file``, plus
``bronze_files``, the listing of the bronze folders.  Every function here takes
``(spark, folder)`` and returns a DataFrame.

Functions that exercise a job (loads, publishes) write to a fresh lake under
the session's shared checkpoint directory and return what the job left there,
read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.datasets import GAMES, export_name
from zoneflow.operators import batches as B
from zoneflow.operators import quality as Q
from zoneflow.operators.cleaning import clean_rows, clean_batch
from zoneflow.operators.history import CHANGE, row_lineage, validity_intervals
from zoneflow.plans import jobs as J
from zoneflow.plans import reports as R
from zoneflow.session import fresh_lake_root, fresh_name
from zoneflow.sources.bronze import Bronze
from zoneflow.spec import BATCH_ID, PROCESS_DATE, LakePaths, run_instant

TABLES = [t.name for t in GAMES.tables]


def snapshot_bronze(spark: SparkSession, folder: str) -> Bronze:
    """Bronze of the ``GAMES`` dataset as exported tables in ``folder``."""
    paths = {t: f"{folder}/{export_name(t)}.parquet" for t in TABLES}
    return Bronze.from_tables(spark, GAMES, paths, f"{folder}/bronze_files.parquet")


def fresh_lake(spark: SparkSession):
    """A new dataset name and lake root: each call gets its own folders and databases."""
    ds = GAMES.renamed(fresh_name("games"))
    return ds, LakePaths(fresh_lake_root(spark), ds.name)


def silver_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    process_date: str | None = None,
    run_ts: _dt.datetime | None = None,
    keep_process_date: bool = False,
) -> DataFrame:
    """The silver rows a full load of ``table`` would write for the run date, without writing."""
    bronze = snapshot_bronze(spark, folder)
    listing = bronze.listing()
    if process_date is None:
        process_date = B.default_run_date(listing)
    batch_id = B.newest_batch(listing, table, process_date)
    return clean_batch(
        bronze.batch(table, process_date, batch_id), GAMES.table(table), run_instant(run_ts), keep_process_date
    )


# ---- bronze listing -----------------------------------------------------------------------


def bronze_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze data files with their modification times as timestamps, newest first."""
    return B.file_manifest(snapshot_bronze(spark, folder).listing())


def latest_batch_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and run date: the newest batch, its number of data files and bytes."""
    return B.newest_batch_per_date(snapshot_bronze(spark, folder).listing())


def latest_file_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and run date: the single newest data file (ties to the greatest name)."""
    return B.newest_file_per_date(snapshot_bronze(spark, folder).listing())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill batches: those that ran on a later UTC date than the date they carry."""
    return B.late_arrivals(snapshot_bronze(spark, folder).listing())


def newest_batch_athletes_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw athletes rows of each date's newest batch; older batches of a date are left out."""
    bronze = snapshot_bronze(spark, folder)
    newest = (
        B.newest_batch_per_date(bronze.listing())
        .where(F.col("table_name") == "Athletes")
        .select(PROCESS_DATE, BATCH_ID)
    )
    rows = bronze.rows("Athletes").drop("source_file")
    return rows.join(newest, [PROCESS_DATE, BATCH_ID], "left_semi").select(rows.columns)


# ---- landing-table quality ----------------------------------------------------------------


def batch_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and nulls of every landing column in every batch of the five tables."""
    bronze = snapshot_bronze(spark, folder)
    return Q.union_all([Q.null_profile(bronze.rows(t), t) for t in TABLES])


def schema_drift_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Landing columns that a batch never filled (null in all its rows)."""
    bronze = snapshot_bronze(spark, folder)
    return Q.union_all([Q.unfilled_columns(bronze.rows(t), t) for t in TABLES])


def batch_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and batch: rows, exact duplicates, and duplicates the cleaning removes."""
    bronze = snapshot_bronze(spark, folder)
    return Q.union_all([Q.duplicate_counts(bronze.rows(t), GAMES.table(t)) for t in TABLES])


def medals_gold_not_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Medal rows whose Gold text is present but not an integer."""
    return Q.gold_not_integer(snapshot_bronze(spark, folder).rows("Medals"))


def gold_type_corrections_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and batch: the stored values that a declared type correction turns into null, for owners of exports to fix."""
    bronze = snapshot_bronze(spark, folder)
    return Q.union_all([Q.values_lost_to_casts(bronze.rows(t.name), t) for t in GAMES.tables if t.casts])


def entries_gender_inconsistent(spark: SparkSession, folder: str) -> DataFrame:
    """Entries rows whose Female and Male counts do not add up to Total."""
    return Q.entries_not_adding_up(snapshot_bronze(spark, folder).rows("EntriesGender"))


def medal_total_inconsistent(spark: SparkSession, folder: str) -> DataFrame:
    """Medal rows whose Gold, Silver and Bronze do not add up to Total."""
    return Q.medals_not_adding_up(snapshot_bronze(spark, folder).rows("Medals"))


def athlete_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normal forms (NFC, lower case, collapsed white space) carried by two or more raw spellings.

    Rows are first counted per raw name, so the normalizing UDF sees each
    distinct name once; the second aggregation groups spellings by normal form.
    """
    from zoneflow.functions.text import normalize_name

    rows = snapshot_bronze(spark, folder).rows("Athletes")
    per_name = rows.where(F.col("PersonName").isNotNull()).groupBy("PersonName").agg(F.count("*").alias("n"))
    normal = per_name.withColumn("NormalizedName", normalize_name(F.col("PersonName")))
    return (
        normal.where(F.col("NormalizedName") != "")
        .groupBy("NormalizedName")
        .agg(F.count("*").alias("Spellings"), F.sum("n").alias("Rows"))
        .where(F.col("Spellings") >= 2)
        .select("NormalizedName", F.col("Spellings").cast("bigint"), F.col("Rows").cast("bigint"))
    )


# ---- silver rows (computed, not written) --------------------------------------------------


def participants_per_country_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Participants per country for every run date, each date's newest batch cleaned on its own.

    One plan for all dates: the newest batch per date (one small row per date)
    is broadcast behind a size check and joined to the rows; deduplication is
    keyed by date, so each batch is cleaned alone.
    """
    bronze = snapshot_bronze(spark, folder)
    newest = (
        B.newest_batch_per_date(bronze.listing())
        .where(F.col("table_name") == "Athletes")
        .select(PROCESS_DATE, BATCH_ID)
    )
    rows = bronze.rows("Athletes").join(newest, [PROCESS_DATE, BATCH_ID], "left_semi")
    cleaned = clean_rows(rows.withColumnRenamed(PROCESS_DATE, "_d"), GAMES.table("Athletes")).distinct()
    return (
        cleaned.groupBy(F.col("_d").alias(PROCESS_DATE), "Country")
        .agg(F.count("*").alias("NumberOfParticipants"))
        .orderBy(PROCESS_DATE, "Country")
    )


def top_ten_countries_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The ten silver medal rows with the most gold, ties by country."""
    return R.top_n_countries_gold(silver_rows(spark, folder, "Medals"), 10)


def discipline_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct disciplines the silver athletes enter."""
    return R.discipline_count(silver_rows(spark, folder, "Athletes"))


def disciplines_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct disciplines per country among silver athletes, by country."""
    return R.disciplines_per_country(silver_rows(spark, folder, "Athletes"))


def participants_per_country_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Athlete entries per country and discipline, sorted."""
    return R.participants_per_country_discipline(silver_rows(spark, folder, "Athletes"))


def teams_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct team names per country among silver teams, by country."""
    return R.teams_per_country(silver_rows(spark, folder, "Teams"))


def multi_discipline_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes (name and country) entered in two or more disciplines."""
    return R.multi_discipline_athletes(silver_rows(spark, folder, "Athletes"))


def coaches_and_participants_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Athlete entries and coaches side by side for every country in either table."""
    bronze = snapshot_bronze(spark, folder)
    d = B.default_run_date(bronze.listing())
    return R.coaches_and_participants_by_country(
        silver_rows(spark, folder, "Athletes", d), silver_rows(spark, folder, "Coaches", d)
    )


def disciplines_and_medals_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per athletes' country: distinct disciplines and the medal total."""
    bronze = snapshot_bronze(spark, folder)
    d = B.default_run_date(bronze.listing())
    return R.disciplines_and_medals_per_country(
        silver_rows(spark, folder, "Athletes", d), silver_rows(spark, folder, "Medals", d)
    )


def delegation_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One line per country, whatever its spelling: people, coaches, teams and medals in silver."""
    d = B.default_run_date(snapshot_bronze(spark, folder).listing())
    return R.delegation_overview(*[silver_rows(spark, folder, t, d) for t in ("Athletes", "Coaches", "Teams", "Medals")])


def approx_distinct_athletes_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct athlete names per country (HyperLogLog++)."""
    return R.approx_distinct_persons_per_country(silver_rows(spark, folder, "Athletes"))


def approx_median_team_budget_per_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median team budget per discipline (Greenwald-Khanna)."""
    return R.approx_median_budget_per_discipline(silver_rows(spark, folder, "Teams"))


# ---- full loads into silver (written, read back) ------------------------------------------


def _full_load_one(spark: SparkSession, folder: str, table: str, keep_process_date: bool = False, latest: str = "batch"):
    ds, lake = fresh_lake(spark)
    J.bronze_to_silver(
        spark, ds, lake, snapshot_bronze(spark, folder), "FL", tables=[table],
        keep_process_date=keep_process_date, latest=latest, count_read=False,
    ).collect()
    return ds, lake


def _silver_table(spark: SparkSession, lake: LakePaths, table: str) -> DataFrame:
    return spark.table(f"`{lake.silver_db}`.`{table}`")


def silver_athletes_full(spark: SparkSession, folder: str) -> DataFrame:
    """Silver athletes after a full load of the run date's newest batch, read back from the catalog."""
    _, lake = _full_load_one(spark, folder, "Athletes")
    return _silver_table(spark, lake, "Athletes")


def silver_coaches_full(spark: SparkSession, folder: str) -> DataFrame:
    """Silver coaches after a full load of the run date's newest batch."""
    _, lake = _full_load_one(spark, folder, "Coaches")
    return _silver_table(spark, lake, "Coaches")


def silver_entries_gender_full(spark: SparkSession, folder: str) -> DataFrame:
    """Silver entries by gender after a full load of the run date's newest batch."""
    _, lake = _full_load_one(spark, folder, "EntriesGender")
    return _silver_table(spark, lake, "EntriesGender")


def silver_medals_full(spark: SparkSession, folder: str) -> DataFrame:
    """Silver medals after a full load, Gold corrected to an integer before null defaults."""
    _, lake = _full_load_one(spark, folder, "Medals")
    return _silver_table(spark, lake, "Medals")


def silver_teams_full(spark: SparkSession, folder: str) -> DataFrame:
    """Silver teams after a full load, with type-aware null defaults."""
    _, lake = _full_load_one(spark, folder, "Teams")
    return _silver_table(spark, lake, "Teams")


def silver_teams_with_process_date(spark: SparkSession, folder: str) -> DataFrame:
    """Silver teams after a full load that keeps the run date as a date column."""
    _, lake = _full_load_one(spark, folder, "Teams", keep_process_date=True)
    return _silver_table(spark, lake, "Teams")


def silver_athletes_newest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Silver athletes from only the single newest data file of the run date."""
    _, lake = _full_load_one(spark, folder, "Athletes", latest="file")
    return _silver_table(spark, lake, "Athletes")


def bronze_to_silver_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of all five tables; per table the batch chosen, rows read and rows loaded."""
    ds, lake = fresh_lake(spark)
    out = J.bronze_to_silver(spark, ds, lake, snapshot_bronze(spark, folder), "FL")
    return out.select("table_name", BATCH_ID, "rows_read", F.col("rows_written").alias("rows_loaded"))


# ---- gold reports (silver written, report published, gold read back) ---------------------


def _published(spark: SparkSession, folder: str, report: str) -> DataFrame:
    spec = GAMES.report(report)
    ds, lake = _full_load_one(spark, folder, spec.source)
    J.silver_to_gold(spark, ds, lake, "append", reports=[report]).collect()
    return J.read_gold(spark, ds, lake, report)


def top_countries_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: every medal row's country and gold count, most gold first, read back from gold."""
    return _published(spark, folder, "top_countries_gold")


def average_entries_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: each entries row with its female and male shares of the total."""
    return _published(spark, folder, "average_entries_by_gender")


def participants_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: athlete entries per country, by country."""
    return _published(spark, folder, "participants_per_country")


def number_of_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: the sorted list of distinct disciplines."""
    return _published(spark, folder, "number_of_disciplines")


def coaches_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: coach rows per country, by country."""
    return _published(spark, folder, "coaches_per_country")


def medals_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: each medal row's total, by country."""
    return _published(spark, folder, "medals_per_country")


def participants_per_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: athlete entries per discipline, by discipline."""
    return _published(spark, folder, "participants_per_discipline")


def male_and_female_per_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Gold report: female and male counts per entries row, by discipline."""
    return _published(spark, folder, "male_and_female_per_discipline")


# ---- runs over every date -----------------------------------------------------------------


def _schedule(bronze: Bronze, table: str | None = None):
    """Run dates in ascending order with each table's newest batch, and one run time per date.

    Run timestamps are whole seconds, strictly increasing from now, one per date.
    """
    newest = B.newest_batches(bronze.listing(), table)
    dates = sorted({d for (_, d) in newest})
    start = run_instant()
    times = {d: start + _dt.timedelta(seconds=i) for i, d in enumerate(dates)}
    per_date = {d: {t: b for (t, dd), b in newest.items() if dd == d} for d in dates}
    return dates, per_date, times


def _run_dates(spark, folder, load_type, table=None, merge_keys=None, ds_lake=None, **options):
    bronze = snapshot_bronze(spark, folder)
    ds, lake = ds_lake or fresh_lake(spark)
    dates, per_date, times = _schedule(bronze, table)
    summaries = []
    for d in dates:
        s = J.bronze_to_silver(
            spark, ds, lake, bronze, load_type, d, times[d], tables=sorted(per_date[d]),
            batches=per_date[d], merge_keys=merge_keys, **{"count_read": False, **options},
        )
        summaries.extend(s.collect())
    return ds, lake, summaries, (bronze, dates, per_date, times)


def backfill_full_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Full loads of every run date in ascending order; each replaces the silver tables."""
    _, _, rows, _ = _run_dates(spark, folder, "FL")
    out = [(r["table_name"], r[PROCESS_DATE], r[BATCH_ID], r["rows_written"]) for r in rows]
    return spark.createDataFrame(out, "table_name string, process_date string, batch_id bigint, rows_loaded bigint")


def bronze_to_silver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental loads of every run date in ascending order, appending to silver."""
    _, _, rows, _ = _run_dates(spark, folder, "IL")
    out = [(r["table_name"], r[PROCESS_DATE], r[BATCH_ID], r["rows_written"]) for r in rows]
    return spark.createDataFrame(
        out, "table_name string, process_date string, batch_id bigint, rows_appended bigint"
    )


def silver_athletes_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Silver athletes after an incremental load of every run date in turn."""
    _, lake, _, _ = _run_dates(spark, folder, "IL", table="Athletes")
    return _silver_table(spark, lake, "Athletes")


ATHLETE_KEYS = ["PersonName", "Country", "Discipline"]


def silver_athletes_idempotent_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun-safe incremental loads: each run appends only rows silver does not hold yet.

    After all dates, the last date is run once more, which must append nothing.
    """
    ds, lake, _, (bronze, dates, per_date, times) = _run_dates(
        spark, folder, "IL", table="Athletes", merge_keys=ATHLETE_KEYS
    )
    if dates:
        last = dates[-1]
        J.bronze_to_silver(
            spark, ds, lake, bronze, "IL", last, times[last] + _dt.timedelta(seconds=len(dates)),
            tables=["Athletes"], batches=per_date[last], merge_keys=ATHLETE_KEYS,
        ).collect()
    return _silver_table(spark, lake, "Athletes")


def resume_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """An incremental load of the latest date stopped after two tables committed, then restarted.

    Silver first holds the incremental loads of every earlier date.  The
    restart uses the same run id and run time; tables the stopped attempt
    committed are not appended again.
    """
    bronze = snapshot_bronze(spark, folder)
    ds, lake = fresh_lake(spark)
    dates, per_date, times = _schedule(bronze)
    target = B.default_run_date(bronze.listing())
    for d in dates:
        if d < target:
            J.bronze_to_silver(spark, ds, lake, bronze, "IL", d, times[d], tables=sorted(per_date[d]),
                               batches=per_date[d]).collect()
    run_ts = times.get(target, run_instant())
    tables = sorted(per_date.get(target, {})) or TABLES
    run_id = f"IL-{target}"
    # The first attempt stops after its first two tables commit.
    J.bronze_to_silver(spark, ds, lake, bronze, "IL", target, run_ts, tables=tables[:2], run_id=run_id,
                       batches=per_date.get(target)).collect()
    done = J.bronze_to_silver(spark, ds, lake, bronze, "IL", target, run_ts, tables=tables, run_id=run_id,
                              batches=per_date.get(target)).collect()
    out = [
        (r["table_name"], r[BATCH_ID], r["rows_written"], _silver_table(spark, lake, r["table_name"]).count())
        for r in done
    ]
    return spark.createDataFrame(out, "table_name string, batch_id bigint, rows_appended bigint, silver_rows bigint")


# ---- gold publishes -----------------------------------------------------------------------


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of every table for the run date, then all eight reports published once."""
    ds, lake = fresh_lake(spark)
    J.bronze_to_silver(spark, ds, lake, snapshot_bronze(spark, folder), "FL").collect()
    return J.silver_to_gold(spark, ds, lake, "append")


def _forget_gold(spark: SparkSession, lake: LakePaths, reports) -> None:
    """Drop the catalog entries of gold tables, keeping their folders (a catalog that lost them)."""
    for r in reports:
        spark.sql(f"DROP TABLE IF EXISTS `{lake.gold_db}`.`{r}`")


def _republish(spark: SparkSession, folder: str, second_mode: str) -> DataFrame:
    report = "participants_per_country"
    ds, lake = _full_load_one(spark, folder, "Athletes")
    J.silver_to_gold(spark, ds, lake, "append", reports=[report]).collect()
    _forget_gold(spark, lake, [report])
    J.silver_to_gold(spark, ds, lake, second_mode, reports=[report]).collect()
    return J.read_gold(spark, ds, lake, report)


def republish_gold_append(spark: SparkSession, folder: str) -> DataFrame:
    """A report appended twice, the second time after the catalog forgot the gold table."""
    return _republish(spark, folder, "append")


def republish_gold_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """A report published again in overwrite mode: exactly one copy remains."""
    return _republish(spark, folder, "overwrite")


def resume_silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """A gold publish stopped after three reports, restarted after the catalog forgot the gold tables."""
    ds, lake = fresh_lake(spark)
    J.bronze_to_silver(spark, ds, lake, snapshot_bronze(spark, folder), "FL").collect()
    names = [r.name for r in ds.reports]
    run_id = "publish-1"
    J.silver_to_gold(spark, ds, lake, "append", reports=names[:3], run_id=run_id).collect()
    _forget_gold(spark, lake, names)
    done = J.silver_to_gold(spark, ds, lake, "append", run_id=run_id).collect()
    out = [
        (r["report_name"], r["rows_written"], J.read_gold(spark, ds, lake, r["report_name"]).count())
        for r in done
    ]
    return spark.createDataFrame(out, "report_name string, rows_written bigint, gold_rows bigint")


# ---- further lake analyses ----------------------------------------------------------------

COUNTRY_COLUMNS = {"Athletes": "Country", "Coaches": "Country", "Teams": "Country", "Medals": "Team_Country"}


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country names that arrive in several spellings differing only in case, white space or Unicode form.

    Reports group by the exact country text, so each extra spelling splits a
    country's counts.  Over every batch of the four tables that carry a
    country: per non-empty normal form with two or more raw spellings, the
    spellings, the rows carrying any of them, and the tables they occur in.
    """
    from zoneflow.functions.text import normalize_name

    bronze = snapshot_bronze(spark, folder)
    raw = Q.union_all(
        [
            bronze.rows(t).select(F.col(c).alias("Country"), F.lit(t).alias("table_name")).where(F.col("Country").isNotNull())
            for t, c in COUNTRY_COLUMNS.items()
        ]
    )
    per_spelling = raw.groupBy("Country", "table_name").agg(F.count("*").alias("n"))
    spellings = per_spelling.groupBy("Country").agg(
        F.sum("n").alias("n"), F.collect_set("table_name").alias("tables")
    )
    normal = spellings.withColumn("NormalizedCountry", normalize_name(F.col("Country")))
    return (
        normal.where(F.col("NormalizedCountry") != "")
        .groupBy("NormalizedCountry")
        .agg(
            F.count("*").alias("Spellings"),
            F.sum("n").alias("Rows"),
            F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("tables")))), ",").alias("Tables"),
        )
        .where(F.col("Spellings") >= 2)
        .select("NormalizedCountry", F.col("Spellings").cast("bigint"), F.col("Rows").cast("bigint"), "Tables")
    )


def batch_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and table: when the batch ran, its data files and bytes, last file write, and landing rows.

    Listing statistics and row counts are each aggregated to one row per
    (table, batch) before they are joined, so the join sees only small inputs.
    """
    bronze = snapshot_bronze(spark, folder)
    files = (
        B.data_files(bronze.listing())
        .groupBy("table_name", BATCH_ID, PROCESS_DATE)
        .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"), F.max("modificationTime").alias("_last"))
    )
    rows = Q.union_all(
        [bronze.rows(t).groupBy(BATCH_ID).agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(t)) for t in TABLES]
    )
    return files.join(rows, ["table_name", BATCH_ID], "left").select(
        "table_name",
        BATCH_ID,
        PROCESS_DATE,
        F.timestamp_millis(F.col(BATCH_ID)).alias("arrived_at"),
        F.timestamp_millis(F.col("_last")).alias("last_write"),
        "files",
        F.col("bytes").cast("bigint").alias("bytes"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


# ---- single steps over the snapshot ---------------------------------------------------------


def newest_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw athletes rows of the run date's newest batch (every file of it), as read for a load."""
    bronze = snapshot_bronze(spark, folder)
    d = B.default_run_date(bronze.listing())
    b = B.newest_batch(bronze.listing(d), "Athletes", d)
    return bronze.batch("Athletes", d, b)


def bronze_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows that are data files (names ending in '.parquet', case-sensitive)."""
    return B.data_files(snapshot_bronze(spark, folder).listing())


def athletes_without_bookkeeping(spark: SparkSession, folder: str) -> DataFrame:
    """Every athletes row without the source-system bookkeeping columns (matched ignoring case)."""
    from zoneflow.operators.cleaning import drop_columns

    return drop_columns(snapshot_bronze(spark, folder).rows("Athletes"), GAMES.table("Athletes").drop)


def teams_with_null_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Every teams row with nulls replaced by type: text 'NA', int -1, date and timestamp 1900-01-01."""
    from zoneflow.operators.cleaning import fill_nulls_by_type

    rows = snapshot_bronze(spark, folder).rows("Teams")
    return fill_nulls_by_type(rows, skip=[PROCESS_DATE, BATCH_ID, "source_file"])


def medals_gold_as_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Every medals row with Gold given its declared integer type (unreadable text becomes null)."""
    from zoneflow.operators.cleaning import correct_types

    return correct_types(snapshot_bronze(spark, folder).rows("Medals"), GAMES.table("Medals").casts)


def zone_databases(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog tables a full load and a publish leave: (zone, table_name) in the silver and gold databases."""
    ds, lake = fresh_lake(spark)
    J.bronze_to_silver(spark, ds, lake, snapshot_bronze(spark, folder), "FL").collect()
    J.silver_to_gold(spark, ds, lake).collect()
    rows = [("silver", t.name) for t in spark.catalog.listTables(lake.silver_db)] + [
        ("gold", t.name) for t in spark.catalog.listTables(lake.gold_db)
    ]
    return spark.createDataFrame(rows, "zone string, table_name string")


def silver_athletes_by_path(spark: SparkSession, folder: str) -> DataFrame:
    """Silver athletes after a full load, read back from its folder rather than the catalog."""
    from zoneflow.sources.files import table_scan

    _, lake = _full_load_one(spark, folder, "Athletes")
    return table_scan(spark, lake.silver("Athletes"))


# ---- history, lineage and quarantine ------------------------------------------------------


def medals_history_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of each country's medal counts, with the batches between which it was valid."""
    medals = clean_rows(snapshot_bronze(spark, folder).rows("Medals"), GAMES.table("Medals"), keep_batch_id=True)
    found = validity_intervals(medals, "Team_Country", BATCH_ID, ["Total", "Gold", "Silver", "Bronze"])
    return found.select("Team_Country", "Gold", "Silver", "Bronze", "Total", "valid_from", "valid_to")


def silver_row_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze files that carried each silver row of the run date's full load, over all five tables."""
    bronze = snapshot_bronze(spark, folder)
    listing = bronze.listing()
    date = B.default_run_date(listing)
    chosen = B.newest_batches_of_date(listing, TABLES, date)
    found = None
    for t in TABLES:
        rows = row_lineage(bronze.batch(t, date, chosen[t]), GAMES.table(t)).withColumn("table_name", F.lit(t))
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found.select(
        "table_name", "PersonName", "Name", "TeamName", "Team_Country", "Country", "Discipline", "Event", "Female", "Male",
        "Gold", "Silver", "Bronze", "Total", "Size", "Budget", "Rating", "Active", "Founded", "SeenAt", BATCH_ID,
        "source_file", "source_rows",
    )


def silver_changes_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the full load of every run date added to, removed from and kept in each silver table."""
    _, lake, loads, _ = _run_dates(spark, folder, "FL", record_changes=True)
    counts = Q.union_all(
        [
            spark.read.parquet(lake.changes(t)).groupBy(F.col(PROCESS_DATE).cast("string").alias(PROCESS_DATE))
            .agg(F.count_if(F.col(CHANGE) == "added").alias("rows_added"), F.count_if(F.col(CHANGE) == "removed").alias("rows_removed"))
            .withColumn("table_name", F.lit(t))
            for t in sorted({r["table_name"] for r in loads})
        ]
    )
    loaded = spark.createDataFrame(
        [(r["table_name"], r[PROCESS_DATE], r["rows_written"]) for r in loads], "table_name string, process_date string, loaded bigint"
    )
    added, removed = (F.coalesce(c, F.lit(0)) for c in ("rows_added", "rows_removed"))
    return loaded.join(counts, ["table_name", PROCESS_DATE], "left").select(
        "table_name", PROCESS_DATE, added.alias("rows_added"), removed.alias("rows_removed"), (F.col("loaded") - added).alias("rows_kept")
    )


def full_load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Full loads of every run date that set aside medal and entries rows whose counts can't be right."""
    ds, lake, loads, _ = _run_dates(spark, folder, "FL", quarantine=True, count_read=True)
    aside = Q.union_all(
        [
            spark.read.parquet(lake.quarantine(t.name)).groupBy(BATCH_ID).agg(F.count(F.lit(1)).alias("aside"))
            .withColumn("table_name", F.lit(t.name))
            for t in ds.tables
            if t.checks
        ]
    )
    loaded = spark.createDataFrame(
        [tuple(r) for r in loads], "table_name string, process_date string, batch_id bigint, rows_read bigint, rows_loaded bigint"
    )
    return loaded.join(aside, ["table_name", BATCH_ID], "left").select(
        "table_name", PROCESS_DATE, BATCH_ID, "rows_read", F.coalesce("aside", F.lit(0)).alias("rows_quarantined"), "rows_loaded"
    )


def participants_trend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that every incremental run appended per country, with the change since the run before."""
    _, lake, _, (_, dates, _, times) = _run_dates(spark, folder, "IL", table="Athletes")
    silver = _silver_table(spark, lake, "Athletes")
    appended = silver.groupBy("Country", F.unix_seconds("CreatedDate").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    # Every country meets every run, also those that appended nothing: one array of runs, one row per pair.
    runs = F.array(*[F.struct(F.lit(int(times[d].timestamp())).cast("bigint").alias("at"), F.lit(d).alias(PROCESS_DATE)) for d in dates])
    grid = silver.select("Country").distinct().select("Country", F.explode(runs).alias("run")).select("Country", "run.*")
    found = grid.join(appended, ["Country", "at"], "left").withColumn("NumberOfParticipants", F.coalesce("n", F.lit(0)))
    before = F.lag("NumberOfParticipants").over(Window.partitionBy("Country").orderBy(PROCESS_DATE))
    return found.select(
        "Country", PROCESS_DATE, "NumberOfParticipants", (F.col("NumberOfParticipants") - before).alias("Change")
    ).orderBy("Country", PROCESS_DATE)

"""The pipeline jobs: landing → bronze → silver → gold, and the three in one run.

Each job validates its arguments before any side effect, handles the tables
of a dataset one after another, and returns a small summary DataFrame (one row
per table written).  Multi-table runs record each committed table in a run
log, so a restart with the same ``run_id`` writes only what is missing.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from zoneflow.operators.batches import MissingBatchError, default_run_date, newest_batches_of_date, newest_file
from zoneflow.operators.cleaning import clean_batch
from zoneflow.operators.history import row_changes
from zoneflow.operators.quality import failed_checks
from zoneflow.session import fresh_lake_root, shared_dir
from zoneflow.sinks.runlog import RunLog
from zoneflow.sinks.tables import counted, ensure_database, observed_rows, full_load, incremental_load, publish_table, register_existing, rows_tagged
from zoneflow.sources.bronze import Bronze
from zoneflow.sources.files import csv_scan, file_names, list_files, path_exists, plain_path, stored_bytes, table_scan
from zoneflow.spec import (
    BATCH_ID,
    CREATED_DATE,
    MODIFIED_DATE,
    PROCESS_DATE,
    SOURCE_FILE,
    DatasetSpec,
    LakePaths,
    TableSpec,
    batch_id_of,
    run_date_of,
    run_instant,
    validate_dataset_name,
    validate_load_type,
)

AUDIT_COLUMNS = (CREATED_DATE, MODIFIED_DATE)

LOAD_SUMMARY = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField(PROCESS_DATE, StringType(), False),
        StructField(BATCH_ID, LongType(), True),
        StructField("rows_read", LongType(), True),
        StructField("rows_written", LongType(), True),
    ]
)
PUBLISH_SUMMARY = StructType(
    [StructField("report_name", StringType(), False), StructField("rows_written", LongType(), True)]
)
ZONE_SUMMARY = StructType(
    [
        StructField("zone", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("rows_written", LongType(), True),
    ]
)


#: Landing bytes of a batch that go to one bronze file when a backlog is ingested.
TASK_BYTES = 128 << 20
_FOLDER, _PART, _PARTS = "_landing_folder", "_part", "_parts"
_STAMPS = StructType(
    [
        StructField(_FOLDER, StringType()),
        StructField(PROCESS_DATE, StringType()),
        StructField(BATCH_ID, LongType()),
        StructField(_PARTS, LongType()),
    ]
)


class BatchExistsError(ValueError):
    """An ingest was asked to write a batch id that bronze already holds."""


def _qualified(db: str, table: str) -> str:
    return f"`{db}`.`{table}`"


# ---- landing → bronze ---------------------------------------------------------------------


def landing_to_bronze(
    spark: SparkSession,
    dataset: DatasetSpec,
    lake: LakePaths,
    process_date: str,
    batch_id: int,
    landing: Mapping[str, str] | None = None,
    tables: Sequence[str] | None = None,
    parallelism: int = 4,
    resume: bool = False,
) -> DataFrame:
    """Ingest the landing CSV files of every table as one bronze batch.

    ``landing`` maps a table to its landing folder (default: the lake's landing
    zone).  Each table's files are read with its declared schema (headers are
    checked), stamped with ``process_date`` and ``batch_id`` by the folder they
    are written to, ``<Table>/process_date=<d>/batch_id=<b>/``.  A batch
    without rows still gets one schema-only file.

    A batch id that bronze already holds (as recorded in the ingest log) is
    refused.  A batch that was stopped part-way is not in the log: running it
    again replaces whatever the stopped attempt left in its folder.  With
    ``resume``, a batch that is complete already is reported instead of refused.
    """
    validate_dataset_name(dataset.name)
    log = RunLog(spark, lake.run_log("landing_to_bronze"))
    done = log.committed(str(batch_id))
    names = list(tables) if tables else [t.name for t in dataset.tables]
    if not resume and all(n in done for n in names):
        raise BatchExistsError(f"batch {batch_id} is already in bronze")
    def ingest(name: str) -> tuple:
        if name in done:
            return (name, process_date, batch_id, None, done[name])
        spec = dataset.table(name)
        src = (landing or {}).get(name, lake.landing(name))
        rows = csv_scan(spark, src, spec.schema, dataset.csv_options)
        # One write per batch folder; overwrite replaces the leftovers of a stopped attempt.
        written = _write_batch(rows, lake.bronze_batch(name, process_date, batch_id))
        log.record(str(batch_id), name, written)
        return (name, process_date, batch_id, written, written)

    return _summary(spark, in_parallel(ingest, names, parallelism), LOAD_SUMMARY)


def backlog_to_bronze(
    spark: SparkSession,
    dataset: DatasetSpec,
    lake: LakePaths,
    backlog: Sequence[tuple[str, int, Mapping[str, str]]],
    tables: Sequence[str] | None = None,
    parallelism: int = 5,
    resume: bool = False,
) -> DataFrame:
    """Ingest all batches that wait, each as :func:`landing_to_bronze` ingests one.

    ``backlog`` holds the process date, the batch id and the landing folder of each table, per batch.  Every
    batch keeps its own date, folder and record, and a batch that bronze already holds is refused before anything
    is written.  The batches of a table share one read and one write, and small landing files of a batch are
    gathered in one bronze file, so a long backlog costs what its rows take.  Where loads must tell the newest landing
    file of a date apart (``latest="file"``), ingest batch by batch.  If that write fails, for example over the header of one file, the batches
    are ingested one by one in ascending order: those before the faulty one arrive, and it raises.
    """
    validate_dataset_name(dataset.name)
    log = RunLog(spark, lake.run_log("landing_to_bronze"))
    backlog = sorted(backlog, key=lambda batch: batch[1])
    names = list(tables) if tables else [t.name for t in dataset.tables]
    done = {b: log.committed(str(b)) for _, b, _ in backlog}
    if len(done) < len(backlog):
        raise ValueError("a batch id occurs twice in the backlog")
    for b, items in done.items():
        if not resume and all(n in items for n in names):
            raise BatchExistsError(f"batch {b} is already in bronze")

    def ingest(name: str) -> list[tuple]:
        waiting = [(d, b, landing.get(name, lake.landing(name))) for d, b, landing in backlog if name not in done[b]]
        try:
            stored = _write_batches(spark, dataset, lake, name, waiting)
        except (PySparkException, Py4JJavaError):
            stored = {}
        out = [(name, d, b, None, done[b][name]) for d, b, _ in backlog if name in done[b]]
        for d, b, folder in waiting:
            if b in stored:
                log.record(str(b), name, stored[b])
                out.append((name, d, b, stored[b], stored[b]))
            else:
                out += map(tuple, landing_to_bronze(spark, dataset, lake, d, b, {name: folder}, [name]).collect())
        return out

    found = in_parallel(ingest, names, parallelism)
    return _summary(spark, sorted((r for rows in found for r in rows), key=lambda r: (r[2], names.index(r[0]))), LOAD_SUMMARY)


def _write_batches(
    spark: SparkSession, dataset: DatasetSpec, lake: LakePaths, name: str, waiting: Sequence[tuple[str, int, str]]
) -> dict[int, int]:
    """Write the batches of a table that have rows to their bronze folders in one job; rows written by batch id.

    The folder that a file lies in tells its batch.  Where folders can't (a pattern, one folder for several batches,
    folders of different depths), nothing is written.
    """
    folders = [plain_path(spark, folder) for _, _, folder in waiting]
    depths = {f.count("/") + 1 for f in folders}
    if len(waiting) < 2 or len(set(folders)) < len(folders) or len(depths) > 1 or any(set(f) & set("*?[{") for _, _, f in waiting):
        return {}
    parts = [stored_bytes(spark, f) // TASK_BYTES + 1 for _, _, f in waiting]
    stamps = _summary(spark, [(f, d, b, n) for f, (d, b, _), n in zip(folders, waiting, parts, strict=True)], _STAMPS)
    spec = dataset.table(name)
    rows = csv_scan(spark, [folder for _, _, folder in waiting], spec.schema, dataset.csv_options)
    rows = rows.withColumns({
        _FOLDER: F.substring_index(F.regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?(?=/)", ""), "/", depths.pop()),
        _PART: F.hash("_metadata.file_path", "_metadata.file_block_start"),
    })
    # The stamps have as many rows as batches wait, a few bytes each.
    rows = rows.join(F.broadcast(stamps), _FOLDER)
    # Small batches are gathered in one file each, large ones in several.  Tasks are dealt batches, not bytes alone:
    # thousands of tiny batches would else end in a single task.
    tasks = max(sum(parts) - len(parts), min(len(parts), 4 * spark.sparkContext.defaultParallelism))
    rows = rows.repartition(tasks, BATCH_ID, F.pmod(_PART, _PARTS)).select(*spec.columns, PROCESS_DATE, BATCH_ID)
    tag = f"batches-{uuid.uuid4().hex}"
    (
        # Only folders of batches with rows are replaced.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.output.basename", tag)
        .partitionBy(PROCESS_DATE, BATCH_ID)
        .parquet(lake.bronze(name))
    )
    paths = [p for p in (lake.bronze_batch(name, d, b) for d, b, _ in waiting) if path_exists(spark, p)]
    if not paths:
        return {}
    # Counted from the footers of the files just written, not from what a stopped attempt left.
    reader = spark.read.schema(spec.bronze_schema()).option("basePath", lake.bronze(name)).option("pathGlobFilter", f"{tag}-*")
    return {r[0]: r[1] for r in reader.parquet(*paths).groupBy(BATCH_ID).count().collect()}


def _summary(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A few rows of texts and longs as a table that is read without starting tasks or Python workers."""
    kinds = [(f.name, pa.int64() if f.dataType == LongType() else pa.string()) for f in schema.fields]
    columns = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)]
    return spark.createDataFrame(pa.table(columns, pa.schema(kinds)), schema)


def _write_batch(df: DataFrame, path: str) -> int:
    rows, obs = counted(df, "bronze")
    rows.write.mode("overwrite").parquet(path)
    return observed_rows(obs)


def committed_batches(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """(table_name, batch_id) of every bronze batch whose ingest committed."""
    path = lake.run_log("landing_to_bronze")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "table_name string, batch_id bigint")
    return spark.read.schema("item string, run_id string").parquet(path).select(
        F.col("item").alias("table_name"), F.col("run_id").cast("bigint").alias(BATCH_ID)
    )


def list_files_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Files matching a path glob; none if nothing matches."""
    try:
        return list_files(spark, pattern)
    except AnalysisException:
        return spark.createDataFrame([], "path string, name string, size bigint, modificationTime bigint")


def lake_bronze(spark: SparkSession, dataset: DatasetSpec, lake: LakePaths, logged: bool = True) -> Bronze:
    """The lake's bronze folders, without batches whose ingest has not committed.

    ``logged=False`` takes every folder as complete.  It is for a bronze zone that
    something other than :func:`landing_to_bronze` writes, such as a stream.
    """
    raw = Bronze.from_lake(spark, dataset, lake)
    if not logged:
        return raw
    plain_listing = raw.listing
    log = RunLog(spark, lake.run_log("landing_to_bronze"))

    def done_on(process_date: str) -> DataFrame:
        """(table_name, batch_id) of the date's complete batches, from their own records alone."""
        folders = [(t.name, n) for t in dataset.tables for n in file_names(spark, f"{lake.bronze(t.name)}/{PROCESS_DATE}={process_date}")]
        found = [(t, n.removeprefix(f"{BATCH_ID}=")) for t, n in folders if n.startswith(f"{BATCH_ID}=")]
        done = {b: log.committed(b) for b in {b for _, b in found}}
        return spark.createDataFrame([(t, int(b)) for t, b in found if t in done[b]], f"table_name string, {BATCH_ID} bigint")

    def listing(process_date: str | None = None) -> DataFrame:
        done = committed_batches(spark, lake) if process_date is None else done_on(process_date)
        return plain_listing(process_date).join(done, ["table_name", BATCH_ID], "left_semi")

    def done_of(table: str) -> DataFrame:
        return committed_batches(spark, lake).where(F.col("table_name") == table).select(BATCH_ID)

    def rows(table: str) -> DataFrame:
        found = raw.rows(table)
        return found.join(done_of(table), BATCH_ID, "left_semi").select(found.columns)

    def batch(table: str, process_date: str, batch_id: int) -> DataFrame:
        if table not in log.committed(str(batch_id)):
            raise MissingBatchError(f"{table}: batch {batch_id} of {process_date} is not complete in bronze")
        return raw.batch(table, process_date, batch_id)

    def latest_run_date() -> str:
        # The ingest log knows the latest batch; list only that batch's folders.
        latest = committed_batches(spark, lake).agg(F.max(BATCH_ID)).first()[0]
        for t in dataset.tables:
            found = [
                r[0]
                for r in list_files_glob(spark, f"{lake.bronze(t.name)}/{PROCESS_DATE}=*/{BATCH_ID}={latest}")
                .select(F.regexp_extract("path", r"/process_date=([^/]+)/", 1))
                .limit(1)
                .collect()
            ]
            if found:
                return found[0]
        return default_run_date(listing())

    return Bronze(dataset, rows, listing, batch, raw.file_rows, latest_run_date)


# ---- bronze → silver ----------------------------------------------------------------------


def bronze_to_silver(
    spark: SparkSession,
    dataset: DatasetSpec,
    lake: LakePaths,
    bronze: Bronze,
    load_type: str,
    process_date: str | None = None,
    run_ts: _dt.datetime | None = None,
    tables: Sequence[str] | None = None,
    run_id: str | None = None,
    latest: str = "batch",
    keep_process_date: bool = False,
    fmt: str = "parquet",
    batches: Mapping[str, int] | None = None,
    merge_keys: Sequence[str] | None = None,
    parallelism: int = 4,
    count_read: bool = True,
    quarantine: bool = False,
    record_changes: bool = False,
) -> DataFrame:
    """Clean each table's newest bronze batch of the run date and load it into silver.

    ``FL`` replaces each silver table, ``IL`` appends to it (evolving its
    schema).  ``latest="file"`` reads only the single newest data file of the
    date instead of the whole newest batch.  The run date defaults to the date
    of the latest batch; the run timestamp (audit columns) to now, the same for
    every table.

    With a ``run_id``, tables already committed by an earlier attempt of the
    same run are not loaded again.  ``batches`` (table → batch id) skips the
    batch choice when a caller already knows it.  With ``merge_keys`` an
    incremental load appends only rows whose keys silver does not hold yet,
    so running a date again changes nothing.  ``count_read=False`` leaves
    ``rows_read`` empty and saves its count job.

    With ``quarantine``, stored rows that fail one of their table's checks go to
    ``lake.quarantine`` instead of silver.  With ``record_changes``, a full load writes the
    rows it adds to and removes from silver to ``lake.changes``.
    """
    validate_dataset_name(dataset.name)
    validate_load_type(load_type)
    if latest not in ("batch", "file"):
        raise ValueError(f"invalid latest rule {latest!r}")
    run_ts = run_instant(run_ts)
    names = list(tables) if tables else [t.name for t in dataset.tables]
    for n in names:
        dataset.table(n)
    if process_date is None:
        process_date = bronze.latest_run_date()
    listing = bronze.listing(process_date)
    # Choose every table's batch first: a missing batch fails the run before any write.
    chosen = {}
    if latest == "batch":
        known = dict(batches or {})
        unknown = [n for n in names if n not in known]
        if unknown:
            known.update(newest_batches_of_date(listing, unknown, process_date))
        for n in names:
            chosen[n] = (known[n], bronze.batch(n, process_date, known[n]))
    else:
        for n in names:
            b, fname, fpath = newest_file(listing, n, process_date)
            chosen[n] = (b, bronze.file_rows(n, process_date, b, fname, fpath))
    db = ensure_database(spark, lake.silver_db, lake.catalog_location(lake.silver_db))
    log = RunLog(spark, lake.run_log("bronze_to_silver")) if run_id else None
    done = log.committed(run_id) if log else {}

    def load(n: str) -> tuple:
        batch_id, rows = chosen[n]
        table, path = _qualified(db, n), lake.silver(n)
        if n in done:
            return (n, process_date, batch_id, None, done[n])
        stamp = run_ts
        if load_type == "IL" and log:
            stamp, begun = _load_stamp(spark, log, run_id, n, table, path, fmt, run_ts)
            written = _rows_stamped(spark, table, path, fmt, stamp) if begun else 0
            if written:
                log.record(run_id, n, written)
                return (n, process_date, batch_id, None, written)
        # A plain count: an observation below the shuffle could count twice if a map
        # stage is re-run after a lost executor.  On a batch folder it reads only footers.
        read = rows.count() if count_read else None
        if quarantine and dataset.table(n).checks:
            rows = _set_aside(rows, dataset.table(n), f"{lake.quarantine(n)}/{PROCESS_DATE}={process_date}/{BATCH_ID}={batch_id}")
        cleaned = clean_batch(rows, dataset.table(n), stamp, keep_process_date)
        if load_type == "FL":
            # Once silver is replaced, a restart can't see the changes any more: they are recorded apart.
            if record_changes and not (log and n in log.committed(f"{run_id}.changes")):
                _write_changes(spark, cleaned, table, path, fmt, f"{lake.changes(n)}/{PROCESS_DATE}={process_date}")
                if log:
                    log.record(f"{run_id}.changes", n, None)
            written = full_load(cleaned, table, path, fmt)
        else:
            if merge_keys and register_existing(spark, table, path, fmt):
                # The cleaned batch feeds a size check, a broadcast and an anti-join:
                # materialize it once in the shared checkpoint folder instead of three times.
                shared_dir(spark)
                cleaned = _new_keys_only(spark.table(table), cleaned.checkpoint(), list(merge_keys))
            written = incremental_load(spark, cleaned, table, path, fmt)
        if log:
            log.record(run_id, n, written)
        return (n, process_date, batch_id, read, written)

    return _summary(spark, in_parallel(load, names, parallelism), LOAD_SUMMARY)


def _set_aside(rows: DataFrame, table: TableSpec, path: str) -> DataFrame:
    """Write the rows that fail a check as stored, with their file and the failed checks, and return the others."""
    failed = failed_checks(table)
    if SOURCE_FILE not in rows.columns:
        failed_rows = rows.withColumn(SOURCE_FILE, F.element_at(F.split(F.input_file_name(), "/"), -1))
    else:
        failed_rows = rows
    failed_rows = failed_rows.withColumn("failed_checks", failed).where(F.col("failed_checks") != "")
    failed_rows.drop(PROCESS_DATE, BATCH_ID).write.mode("overwrite").parquet(path)
    return rows.where(failed == "")


def _write_changes(spark: SparkSession, cleaned: DataFrame, table: str, path: str, fmt: str, changes: str) -> None:
    """Write how a full load changes its silver table, audit columns aside; every row is new to a missing table."""
    after = cleaned.drop(*AUDIT_COLUMNS)
    before = spark.table(table) if register_existing(spark, table, path, fmt) else after.limit(0)
    row_changes(before, after).write.mode("overwrite").parquet(changes)


def in_parallel(work, items: Sequence, parallelism: int) -> list:
    """``[work(i) for i in items]``, running up to ``parallelism`` items as concurrent Spark jobs.

    Tables of one run are independent, so small ones need not wait for large
    ones; the cluster's scheduler shares executors between the jobs.  The
    first failure is raised after the running items finish.
    """
    if parallelism <= 1 or len(items) <= 1:
        return [work(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        futures = [pool.submit(work, i) for i in items]
        return [f.result() for f in futures]


def _new_keys_only(silver: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose keys ``silver`` does not hold.

    Silver grows with every run while a batch is one day's data, so silver is
    joined on its key columns alone: they are first reduced to the keys that the
    batch holds too, and only those take part in the final anti-join.  The
    batch's keys are written first, so that Spark knows their size in bytes and
    broadcasts them where that allows it.
    """
    path = f"{fresh_lake_root(silver.sparkSession)}/merge-keys"
    batch.select(*keys).write.parquet(path)
    batch_keys = silver.sparkSession.read.schema(batch.select(*keys).schema).parquet(path)
    held = silver.select(*keys).join(batch_keys, keys, "left_semi")
    return batch.join(held, keys, "left_anti").select(batch.columns)


def _load_stamp(
    spark: SparkSession, log: RunLog, run_id: str, name: str, table: str, path: str, fmt: str, run_ts: _dt.datetime
) -> tuple[_dt.datetime, bool]:
    """The audit time of a run's append to a table, and whether an earlier attempt chose it.

    It is recorded before the append and reused by a restart, whatever the clock
    says then.  No two runs share one: it moves on by a second where another run
    has taken the run's own time.
    """
    begun = log.committed(f"{run_id}.stamp").get(name)
    second = int(run_ts.timestamp())
    if begun is not None:
        return run_ts + _dt.timedelta(seconds=begun - second), True
    taken, stamp = log.claimed(".stamp", name), run_ts
    while int(stamp.timestamp()) in taken or _rows_stamped(spark, table, path, fmt, stamp):
        stamp += _dt.timedelta(seconds=1)
    log.record(f"{run_id}.stamp", name, int(stamp.timestamp()))
    return stamp, False


def _rows_stamped(spark: SparkSession, table: str, path: str, fmt: str, stamp: _dt.datetime) -> int:
    """Rows of a silver table with this audit time."""
    if not register_existing(spark, table, path, fmt):
        return 0
    return spark.table(table).where(F.col(CREATED_DATE) == F.lit(stamp)).count()


# ---- silver → gold ------------------------------------------------------------------------


def silver_to_gold(
    spark: SparkSession,
    dataset: DatasetSpec,
    lake: LakePaths,
    mode: str = "append",
    reports: Sequence[str] | None = None,
    run_id: str | None = None,
    fmt: str = "parquet",
    parallelism: int = 4,
) -> DataFrame:
    """Compute each report once from the silver tables and publish it to its gold table.

    ``append`` adds another copy of each report per run; ``overwrite`` keeps
    one.  With a ``run_id``, reports already published by an earlier attempt of
    the same run are skipped, whatever else was published meanwhile.
    """
    validate_dataset_name(dataset.name)
    if mode not in ("append", "overwrite"):
        raise ValueError(f"invalid publish mode {mode!r}")
    if not dataset.reports:
        raise ValueError(f"dataset {dataset.name!r} declares no reports")
    specs = [dataset.report(r) for r in reports] if reports else list(dataset.reports)
    db = ensure_database(spark, lake.gold_db, lake.catalog_location(lake.gold_db))
    log = RunLog(spark, lake.run_log("silver_to_gold")) if run_id else None
    done = log.committed(run_id) if log else {}
    silver = {src: _silver_source(spark, lake, src, fmt) for src in {s for r in specs if r.name not in done for s in r.sources}}

    def publish(r) -> tuple:
        if r.name in done:
            return (r.name, done[r.name])
        table, path = _qualified(db, r.name), lake.gold(r.folder)
        tag = f"run-{hashlib.sha1(run_id.encode()).hexdigest()[:16]}" if log and mode == "append" and fmt == "parquet" else None
        # An append that committed before its record was lost left files with the run's own name.
        written = rows_tagged(spark, path, tag) if tag else None
        if written is None:
            written = publish_table(spark, r.build(*[silver[s] for s in r.sources]), table, path, mode, fmt, tag)
        if log:
            log.record(run_id, r.name, written)
        return (r.name, written)

    summary = in_parallel(publish, specs, parallelism)
    return _summary(spark, summary, PUBLISH_SUMMARY)


def _silver_source(spark: SparkSession, lake: LakePaths, table: str, fmt: str) -> DataFrame:
    """A silver table by its catalog name (registering a forgotten folder first), else by path."""
    name = _qualified(lake.silver_db, table)
    if spark.catalog.databaseExists(lake.silver_db) and register_existing(spark, name, lake.silver(table), fmt):
        return spark.table(name)
    return table_scan(spark, lake.silver(table), fmt)


def read_gold(spark: SparkSession, dataset: DatasetSpec, lake: LakePaths, report: str, fmt: str = "parquet") -> DataFrame:
    """A gold table read back from its folder, in the report's presentation order."""
    spec = dataset.report(report)
    df = table_scan(spark, lake.gold(spec.folder), fmt)
    return spec.order(df) if spec.order else df


# ---- all zones ----------------------------------------------------------------------------


def run_pipeline(
    spark: SparkSession,
    dataset: DatasetSpec,
    lake: LakePaths,
    load_type: str = "FL",
    run_ts: _dt.datetime | None = None,
    batch_id: int | None = None,
    process_date: str | None = None,
    landing: Mapping[str, str] | None = None,
    mode: str = "append",
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Ingest one batch, load it to silver and publish gold, with one run timestamp.

    The batch id defaults to the run timestamp in epoch milliseconds, the run
    timestamp to the time that the batch id states, if there is one, else to now, and
    the run date to its UTC date.  A failing stage raises and later stages do not run.

    A run with a ``run_id`` can be started again with the same arguments: it keeps
    its first timestamp, so also its batch, and does only what is not done yet.
    ``fmt`` is the table format of silver and gold.
    """
    validate_dataset_name(dataset.name)
    validate_load_type(load_type)
    if run_ts is None and batch_id is not None:
        run_ts = _dt.datetime.fromtimestamp(batch_id // 1000, _dt.timezone.utc)
    run_ts = run_instant(run_ts)
    if run_id:
        log = RunLog(spark, lake.run_log("run_pipeline"))
        started = log.committed(run_id).get("started")
        if started is None:
            log.record(run_id, "started", int(run_ts.timestamp() * 1000))
        else:
            run_ts = _dt.datetime.fromtimestamp(started / 1000, _dt.timezone.utc)
    if batch_id is None:
        batch_id = batch_id_of(run_ts)
    if process_date is None:
        process_date = run_date_of(run_ts)
    bronze = landing_to_bronze(
        spark, dataset, lake, process_date, batch_id, landing, resume=run_id is not None
    ).collect()
    # The batch just ingested, even if a later one of the same date has arrived since.
    own = {t.name: batch_id for t in dataset.tables}
    silver = bronze_to_silver(
        spark, dataset, lake, lake_bronze(spark, dataset, lake), load_type, process_date, run_ts,
        run_id=run_id, fmt=fmt, batches=own,
    ).collect()
    gold = silver_to_gold(spark, dataset, lake, mode, run_id=run_id, fmt=fmt).collect() if dataset.reports else []
    rows = (
        [("bronze", r["table_name"], r["rows_written"]) for r in bronze]
        + [("silver", r["table_name"], r["rows_written"]) for r in silver]
        + [("gold", r["report_name"], r["rows_written"]) for r in gold]
    )
    return _summary(spark, rows, ZONE_SUMMARY)

"""Choosing bronze batches and files from a listing of the bronze folders.

A listing has one row per file: ``table_name, process_date, batch_id, path,
name, size, modificationTime`` (epoch milliseconds).  Only names ending in
``.parquet`` are data files; ``_SUCCESS``, commit markers and ``.crc`` files
are not.

The newest *batch* of a date is the greatest ``batch_id`` among its data files;
every file of that batch counts.  The newest *file* by modification time is the
original, lossy rule (a batch usually spans several files) and is kept as an
option.  All selections are aggregations over the listing, which is small next
to the data: one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.columns import epoch_millis_to_timestamp, utc_date_of_epoch_millis
from zoneflow.spec import BATCH_ID, PROCESS_DATE

DATA_SUFFIX = ".parquet"


class MissingBatchError(LookupError):
    """A run date has no bronze data file for a table."""


def data_files(listing: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Listing rows that are data files (case-sensitive suffix test), one row per path.

    A listing assembled from several sources may repeat a file; counting it
    once keeps file counts and byte totals right.
    """
    return listing.where(F.col("name").endswith(suffix)).dropDuplicates(["path"])


def file_manifest(listing: DataFrame) -> DataFrame:
    """Data files with their modification time as a timestamp, newest first."""
    return (
        data_files(listing)
        .select(
            "table_name",
            PROCESS_DATE,
            BATCH_ID,
            "path",
            "name",
            "size",
            epoch_millis_to_timestamp(F.col("modificationTime")).alias("UpdatedTime"),
        )
        .orderBy(F.col("UpdatedTime").desc())
    )


def newest_batch_per_date(listing: DataFrame) -> DataFrame:
    """Per (table, run date): the greatest batch id, its number of data files and bytes.

    Two aggregations and no join: files and bytes per batch first (a partial
    aggregation on the map side), then the greatest batch per date.
    """
    per_batch = (
        data_files(listing)
        .groupBy("table_name", PROCESS_DATE, BATCH_ID)
        .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    )
    best = per_batch.groupBy("table_name", PROCESS_DATE).agg(
        F.max(F.struct(BATCH_ID, "files", "bytes")).alias("b")
    )
    return best.select("table_name", PROCESS_DATE, "b.batch_id", "b.files", "b.bytes")


def newest_file_per_date(listing: DataFrame) -> DataFrame:
    """Per (table, run date): the data file with the greatest mtime, ties to the greatest name."""
    best = (
        data_files(listing)
        .groupBy("table_name", PROCESS_DATE)
        .agg(F.max(F.struct("modificationTime", "name", BATCH_ID)).alias("f"))
    )
    return best.select(
        "table_name",
        PROCESS_DATE,
        F.col("f.batch_id").alias(BATCH_ID),
        F.col("f.name").alias("name"),
        epoch_millis_to_timestamp(F.col("f.modificationTime")).alias("UpdatedTime"),
    )


def late_arrivals(listing: DataFrame) -> DataFrame:
    """Batches that ran (batch id as epoch ms, UTC date) after the date they carry."""
    batches = listing.select(BATCH_ID, PROCESS_DATE).distinct()
    arrival = utc_date_of_epoch_millis(F.col(BATCH_ID))
    stamped = F.to_date(F.col(PROCESS_DATE), "yyyy-MM-dd")
    return (
        batches.select(BATCH_ID, PROCESS_DATE, arrival.alias("arrival_date"), stamped.alias("_d"))
        .where(F.col("arrival_date") > F.col("_d"))
        .select(BATCH_ID, PROCESS_DATE, "arrival_date", F.datediff("arrival_date", "_d").alias("days_late"))
    )


def default_run_date(listing: DataFrame) -> str:
    """The process date of the greatest batch id in the listing (the latest run)."""
    row = listing.agg(F.max_by(PROCESS_DATE, BATCH_ID).alias("d")).first()
    if row is None or row["d"] is None:
        raise MissingBatchError("the bronze listing is empty")
    return row["d"]


def newest_batch(listing: DataFrame, table: str, process_date: str) -> int:
    """The batch id a load of ``table`` for ``process_date`` reads; raises if there is none."""
    row = (
        data_files(listing)
        .where((F.col("table_name") == table) & (F.col(PROCESS_DATE) == process_date))
        .agg(F.max(BATCH_ID).alias("b"))
        .first()
    )
    if row is None or row["b"] is None:
        raise MissingBatchError(f"no bronze batch of table {table!r} for run date {process_date}")
    return int(row["b"])


def newest_batches_of_date(listing: DataFrame, tables, process_date: str) -> dict[str, int]:
    """{table: newest batch id} for one run date, in one aggregation; raises naming a table without one."""
    rows = (
        data_files(listing)
        .where(F.col("table_name").isin(list(tables)) & (F.col(PROCESS_DATE) == process_date))
        .groupBy("table_name")
        .agg(F.max(BATCH_ID).alias("b"))
        .collect()
    )
    found = {r["table_name"]: int(r["b"]) for r in rows}
    for t in tables:
        if t not in found:
            raise MissingBatchError(f"no bronze batch of table {t!r} for run date {process_date}")
    return found


def newest_file(listing: DataFrame, table: str, process_date: str) -> tuple[int, str, str]:
    """(batch id, file name, path) of the newest data file of a date; raises if there is none."""
    row = (
        data_files(listing)
        .where((F.col("table_name") == table) & (F.col(PROCESS_DATE) == process_date))
        .agg(F.max(F.struct("modificationTime", "name", BATCH_ID, "path")).alias("f"))
        .first()
    )
    if row is None or row["f"] is None:
        raise MissingBatchError(f"no bronze data file of table {table!r} for run date {process_date}")
    f = row["f"]
    return int(f[BATCH_ID]), f["name"], f["path"]


def run_dates(listing: DataFrame, table: str | None = None) -> list[str]:
    """Distinct run dates of the listing in ascending order (a job schedule, not data)."""
    df = listing if table is None else listing.where(F.col("table_name") == table)
    return [r[0] for r in df.select(PROCESS_DATE).distinct().orderBy(PROCESS_DATE).collect()]


def newest_batches(listing: DataFrame, table: str | None = None) -> dict[tuple[str, str], int]:
    """{(table, date): newest batch id} for every table and date: the schedule of a backfill."""
    df = newest_batch_per_date(listing)
    if table is not None:
        df = df.where(F.col("table_name") == table)
    return {(r["table_name"], r[PROCESS_DATE]): int(r[BATCH_ID]) for r in df.collect()}

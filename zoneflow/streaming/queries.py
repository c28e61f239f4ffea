"""Streaming queries of the lake, built from readStream / writeStream."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from zoneflow.functions.columns import col
from zoneflow.operators.cleaning import add_audit_columns, clean_rows, dedup_rows
from zoneflow.plans.jobs import in_parallel, landing_to_bronze
from zoneflow.sinks.runlog import RunLog
from zoneflow.sources.files import LANDING_CSV, path_has_data
from zoneflow.spec import BATCH_ID, CREATED_DATE, PROCESS_DATE, SOURCE_FILE, DatasetSpec, LakePaths, TableSpec, run_instant

#: Takes what has arrived and ends.
ARRIVED = {"availableNow": True}
#: Goes on with whatever arrives next.
RUNNING = {"processingTime": "0 seconds"}


@contextmanager
def few_state_partitions(spark: SparkSession, most: int = 8) -> Iterator[None]:
    """Queries started meanwhile keep their state in few partitions.

    Every micro-batch loads and commits each partition of the state, also empty ones.  The keys of
    the queries here are few (countries, run dates), however many rows arrive.  A restarted query
    keeps the number in its checkpoint.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class VersionedTable:
    """A small result table replaced as a whole, one version folder per commit.

    A version is written to ``<path>/version=<n>`` and then recorded in the
    table's log; readers take the greatest recorded version.  Writing version
    ``n`` again (a replayed epoch) replaces that folder, so commits are
    idempotent and a half-written version is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.log = RunLog(spark, f"{path}/_versions")
        # Known to the one query that writes the table, so that a commit does not read the records of all before it.
        self._written: set[int] | None = None

    def _versions(self) -> set[int]:
        return {int(v) for v in self.log.committed("versions")} if self._written is None else self._written

    def latest_version(self) -> int | None:
        return max(self._versions(), default=None)

    def read(self) -> DataFrame:
        v = self.latest_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={v}")

    def commit(self, df: DataFrame, version: int) -> None:
        self._written = self._versions()
        if version in self._written:
            return
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        self.log.record("versions", str(version), None)
        self._written.add(version)


def ingest_landing_stream(
    spark: SparkSession,
    table: TableSpec,
    landing_root: str,
    bronze_path: str,
    checkpoint: str,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    trigger: Mapping = ARRIVED,
) -> StreamingQuery:
    """Landing CSV files arriving under ``<landing_root>/process_date=<d>/batch_id=<b>/…`` → bronze.

    Files are read with the table's declared schema, and with ``options`` such as the
    dataset's ``csv_options``; the run date and batch come from the folder each file arrives in.  The Parquet file sink, with its
    checkpoint and commit log, takes every file exactly once across restarts.
    Read its output through ``bronze_path`` itself: the sink's ``_spark_metadata``
    log then lists committed files only, which a read of a single batch folder
    would not consult.
    """
    schema = StructType(
        list(table.schema.fields)
        + [
            StructField(PROCESS_DATE, StringType()),
            StructField(BATCH_ID, LongType()),
            StructField(SOURCE_FILE, StringType()),
        ]
    )
    opts = dict(LANDING_CSV)
    opts.update({"nullValue": "\u0001", "emptyValue": "", "enforceSchema": "false", "mode": "FAILFAST"})
    opts.update(options or {})
    reader = spark.readStream.schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(landing_root).drop(SOURCE_FILE)
    return (
        rows.writeStream.format("parquet")
        .partitionBy(PROCESS_DATE, BATCH_ID)
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
        .trigger(**trigger)
        .start()
    )


ARRIVALS = "process_date string, batch_id bigint, landing map<string, string>"


def ingest_announced_batches(
    spark: SparkSession,
    dataset: DatasetSpec,
    lake: LakePaths,
    announcements: str,
    checkpoint: str,
    trigger: Mapping = ARRIVED,
    parallelism: int = 4,
) -> StreamingQuery:
    """Ingest every batch as soon as its export is announced as complete.

    ``announcements`` is a folder of JSON files with one object per finished batch: process_date, batch_id and
    ``landing``, the landing folder of each table.  Each batch then goes through the same job as a scheduled ingest,
    with the same checks and the same record of completion, so loads treat both alike.  A batch that is still
    arriving has no announcement and is not read.  A micro-batch replayed after a stop skips what is complete.
    Batches announced meanwhile are begun in ascending order, up to ``parallelism`` at a time.
    """

    def ingest(batch: Row) -> None:
        landing_to_bronze(spark, dataset, lake, batch[PROCESS_DATE], batch[BATCH_ID], batch["landing"], resume=True)

    def ingest_all(arrived: DataFrame, epoch_id: int) -> None:
        in_parallel(ingest, arrived.orderBy(BATCH_ID).collect(), parallelism)

    return (
        spark.readStream.schema(ARRIVALS).option("mode", "FAILFAST").json(announcements)
        .writeStream.foreachBatch(ingest_all)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def clean_to_silver_stream(
    spark: SparkSession,
    bronze_stream: DataFrame,
    table: TableSpec,
    silver_path: str,
    checkpoint: str,
    trigger: Mapping = ARRIVED,
) -> StreamingQuery:
    """Clean every arriving bronze micro-batch and append it to silver, exactly once.

    Deduplication is within each bronze batch, also where several arrive at once; the audit columns hold the
    micro-batch's processing time in whole seconds, strictly increasing from
    one micro-batch to the next.  Before appending, the micro-batch records
    its stamp; after appending, that it is done.  A micro-batch replayed after
    a restart is skipped when it is done, or when silver already holds rows
    with its stamp (the append committed but the record did not).
    """
    log = RunLog(spark, f"{checkpoint}/_appended")
    # Read once per start: only this query adds to them.
    done, intents = log.committed("done"), log.committed("intent")

    def finish(epoch: str) -> None:
        log.record("done", epoch, None)
        done[epoch] = None

    def append(batch: DataFrame, epoch_id: int) -> None:
        epoch = str(epoch_id)
        if epoch in done:
            return
        if epoch in intents:
            stamp = _dt.datetime.fromtimestamp(intents[epoch], _dt.timezone.utc)
            if path_has_data(spark, silver_path) and (
                spark.read.parquet(silver_path).where(F.col(CREATED_DATE) == F.lit(stamp)).limit(1).count() > 0
            ):
                finish(epoch)
                return
        else:
            seconds = max(int(run_instant().timestamp()), max(intents.values(), default=0) + 1)
            stamp = _dt.datetime.fromtimestamp(seconds, _dt.timezone.utc)
            log.record("intent", epoch, seconds)
            intents[epoch] = seconds
        rows = dedup_rows(clean_rows(batch, table, keep_batch_id=True)).drop(BATCH_ID)
        add_audit_columns(rows, stamp).write.mode("append").parquet(silver_path)
        finish(epoch)

    return (
        bronze_stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def running_counts_stream(
    rows: DataFrame, key: str, alias: str, result: VersionedTable, checkpoint: str
) -> StreamingQuery:
    """Rows per ``key`` over everything appended so far, kept in ``result``.

    The counts live in the query's state store; each epoch replaces the result
    table with the complete counts (the key set is bounded, e.g. countries).
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        result.commit(batch, epoch_id)

    with few_state_partitions(rows.sparkSession):
        return (
            rows.groupBy(col(key)).agg(F.count(F.lit(1)).alias(alias))
            .writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


# Spark counts an event exactly at the watermark as late; dates are whole days,
# so a delay one second above two days drops exactly the dates that are more
# than two days before the latest date seen.
TWO_DAYS_LATE = "2 days 1 second"


def watermarked_counts_stream(
    rows: DataFrame, result: VersionedTable, checkpoint: str, delay: str = TWO_DAYS_LATE, trigger: Mapping = ARRIVED
) -> StreamingQuery:
    """Rows and distinct batches per run date, with a watermark on the run date.

    A micro-batch whose date is more than two days before the latest date of
    earlier micro-batches is dropped as late.  Changed dates are upserted into
    ``result``; state for dates behind the watermark is evicted.
    """
    timed = rows.withColumn("_event_time", F.to_timestamp(col(PROCESS_DATE), "yyyy-MM-dd")).withWatermark(
        "_event_time", delay
    )
    counts = timed.groupBy("_event_time", PROCESS_DATE).agg(
        F.count(F.lit(1)).alias("Rows"), F.size(F.collect_set(BATCH_ID)).cast("bigint").alias("Batches")
    )
    changed = counts.select(PROCESS_DATE, "Rows", "Batches")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        kept = result.read().join(batch.select(PROCESS_DATE), PROCESS_DATE, "left_anti")
        result.commit(kept.unionByName(batch), epoch_id)

    with few_state_partitions(rows.sparkSession):
        return (
            changed.writeStream.outputMode("update")
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def clean_rows_stream(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Per-row cleaning (drop, types, null defaults) of a stream, keeping the batch id."""
    return clean_rows(rows, table, keep_batch_id=True)


def bronze_stream(spark: SparkSession, table: TableSpec, bronze_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze Parquet folders of a table read as a stream (new batch folders are picked up)."""
    reader = spark.readStream.schema(table.bronze_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze_path)


def silver_stream(spark: SparkSession, schema: StructType, silver_path: str) -> DataFrame:
    """A silver table folder read as a stream of its appended files."""
    return spark.readStream.schema(schema).parquet(silver_path)

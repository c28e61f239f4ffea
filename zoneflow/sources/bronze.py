"""Bronze rows and the bronze file listing, from a lake folder or from exported tables.

Bronze holds every ingested batch at ``<Table>/process_date=<d>/batch_id=<b>/``.
Jobs only ever need three reads from it: the listing (to choose a batch), the
rows of one batch, and the rows of one file.  :class:`Bronze` offers those over
either layout:

* :meth:`Bronze.from_lake` reads the folders themselves; a batch is read from
  its own directory, with the schema its files carry, so batches whose columns
  drifted never get another batch's schema;
* :meth:`Bronze.from_tables` reads one Parquet table per landing table that
  carries ``process_date``, ``batch_id`` and ``source_file`` columns, plus a
  listing table; batch filters are pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from zoneflow.sources.files import list_files
from zoneflow.spec import BATCH_ID, PROCESS_DATE, SOURCE_FILE, DatasetSpec, LakePaths

LISTING_SCHEMA = (
    "table_name string, process_date string, batch_id bigint, path string, name string, size bigint, "
    "modificationTime bigint"
)
_LISTING_COLUMNS = ["table_name", PROCESS_DATE, BATCH_ID, "path", "name", "size", "modificationTime"]


class Bronze:
    def __init__(
        self,
        dataset: DatasetSpec,
        rows: Callable[[str], DataFrame],
        listing: Callable[[str | None], DataFrame],
        batch: Callable[[str, str, int], DataFrame],
        file_rows: Callable[[str, str, int, str, str], DataFrame],
        latest_run_date: Callable[[], str] | None = None,
    ):
        self.dataset = dataset
        self._latest_run_date = latest_run_date
        self._rows = rows
        self._listing = listing
        self._batch = batch
        self._file_rows = file_rows

    def rows(self, table: str) -> DataFrame:
        """All bronze rows of a table, with ``process_date`` and ``batch_id``."""
        return self._rows(table)

    def listing(self, process_date: str | None = None) -> DataFrame:
        """One row per bronze file: table_name, process_date, batch_id, path, name, size, modificationTime.

        With ``process_date``, only that run date's files: a lake lists just the
        date's folders, so a daily run does not list the whole history.
        """
        return self._listing(process_date)

    def latest_run_date(self) -> str:
        """The run date of the greatest batch id: the date a load defaults to."""
        if self._latest_run_date is not None:
            return self._latest_run_date()
        from zoneflow.operators.batches import default_run_date

        return default_run_date(self.listing())

    def batch(self, table: str, process_date: str, batch_id: int) -> DataFrame:
        """The rows of one batch (every file of it)."""
        return self._batch(table, process_date, batch_id)

    def file_rows(self, table: str, process_date: str, batch_id: int, name: str, path: str) -> DataFrame:
        """The rows of a single bronze file."""
        return self._file_rows(table, process_date, batch_id, name, path)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        dataset: DatasetSpec,
        table_paths: Mapping[str, str],
        listing_path: str,
    ) -> Bronze:
        """Bronze as exported tables: ``table_paths`` maps a folder name to a Parquet path."""

        def rows(table: str) -> DataFrame:
            return spark.read.parquet(table_paths[table])

        def batch(table: str, process_date: str, batch_id: int) -> DataFrame:
            return rows(table).where((F.col(PROCESS_DATE) == process_date) & (F.col(BATCH_ID) == batch_id))

        def file_rows(table, process_date, batch_id, name, path):
            return batch(table, process_date, batch_id).where(F.col(SOURCE_FILE) == name)

        def listing(process_date: str | None = None) -> DataFrame:
            files = spark.read.parquet(listing_path)
            return files if process_date is None else files.where(F.col(PROCESS_DATE) == process_date)

        return cls(dataset, rows, listing, batch, file_rows)

    @classmethod
    def from_lake(cls, spark: SparkSession, dataset: DatasetSpec, lake: LakePaths) -> Bronze:
        """Bronze as the partitioned folders an ingest writes."""

        def rows(table: str) -> DataFrame:
            spec = dataset.table(table)
            base = lake.bronze(table)
            return spark.read.schema(spec.bronze_schema()).option("basePath", base).parquet(base)

        def with_partition(df: DataFrame, process_date: str, batch_id: int) -> DataFrame:
            return df.withColumns(
                {PROCESS_DATE: F.lit(process_date), BATCH_ID: F.lit(batch_id).cast("bigint")}
            )

        def batch(table: str, process_date: str, batch_id: int) -> DataFrame:
            df = spark.read.parquet(lake.bronze_batch(table, process_date, batch_id))
            return with_partition(df, process_date, batch_id)

        def file_rows(table, process_date, batch_id, name, path):
            return with_partition(spark.read.parquet(path), process_date, batch_id)

        def listing(process_date: str | None = None) -> DataFrame:
            frames = []
            for t in dataset.tables:
                folder = lake.bronze(t.name)
                if process_date is not None:
                    folder = f"{folder}/{PROCESS_DATE}={process_date}"
                try:
                    files = list_files(spark, folder)
                except AnalysisException:
                    continue  # the table has no bronze folder yet
                frames.append(
                    files.select(
                        F.lit(t.name).alias("table_name"),
                        F.regexp_extract("path", r"/process_date=([^/]+)/", 1).alias(PROCESS_DATE)
                        if process_date is None
                        else F.lit(process_date).alias(PROCESS_DATE),
                        F.regexp_extract("path", r"/batch_id=([0-9]+)/", 1).cast("bigint").alias(BATCH_ID),
                        "path",
                        "name",
                        "size",
                        "modificationTime",
                    )
                )
            if not frames:
                return spark.createDataFrame([], LISTING_SCHEMA)
            out = frames[0]
            for f in frames[1:]:
                out = out.unionByName(f)
            return out.select(_LISTING_COLUMNS)

        return cls(dataset, rows, listing, batch, file_rows)

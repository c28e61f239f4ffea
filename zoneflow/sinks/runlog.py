"""A commit log for multi-table runs, so that a restarted run finishes without repeats.

A run writes several tables one after another; each write is all or nothing,
but the run as a whole is not.  After each table commits, one small record
(run id, item, rows) is added here.  A restart with the same run id skips
the items already recorded and writes only the rest.  Every run has a folder
of its own, ``run_id=<id>``, and every record is a small Parquet file in it,
written and read without a Spark job: what a run costs does not depend on how
many runs came before it.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from zoneflow.sources.files import file_names, path_has_data

_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("item", StringType(), False),
        StructField("rows", LongType(), True),
        StructField("committed_at", TimestampType(), False),
    ]
)
_RECORD = pa.schema([("item", pa.string()), ("rows", pa.int64()), ("committed_at", pa.timestamp("us", "UTC"))])


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # Records never change, so each file is read once.
        self._seen: dict[str, list[tuple[str, int | None]]] = {}

    def _folder(self, run_id: str) -> str:
        """The run's folder, its id escaped as Spark escapes partition values."""
        name = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", run_id)
        return f"{self.path}/run_id={name}"

    def _files(self, path: str):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def _records(self, file: str) -> list[tuple[str, int | None]]:
        if file not in self._seen:
            fs, path = self._files(file)
            stream = fs.open(path)
            try:
                data = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            finally:
                stream.close()
            found = pq.read_table(pa.BufferReader(bytes(data)), columns=["item", "rows"])
            self._seen[file] = list(zip(*(c.to_pylist() for c in found.columns), strict=True))
        return self._seen[file]

    def committed(self, run_id: str) -> dict[str, int]:
        """{item: rows} of everything recorded for ``run_id``."""
        folder = self._folder(run_id)
        files = [f"{folder}/{n}" for n in file_names(self.spark, folder) if n.endswith(".parquet")]
        return dict(r for f in files for r in self._records(f))

    def claimed(self, suffix: str, item: str) -> set[int]:
        """Values that any run has recorded for ``item`` under a run id with this suffix."""
        return {r["rows"] for r in self._all(item).where(F.col("run_id").endswith(suffix)).select("rows").collect()}

    def _all(self, item: str):
        if not path_has_data(self.spark, self.path):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.path).where(F.col("item") == item)

    def record(self, run_id: str, item: str, rows: int | None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc)
        data = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([{"item": item, "rows": rows, "committed_at": now}], _RECORD), data)
        folder, name = self._folder(run_id), f"{uuid.uuid4().hex}.parquet"
        fs, begun = self._files(f"{folder}/_{name}")
        stream = fs.create(begun)
        try:
            stream.write(data.getvalue().to_pybytes())
        finally:
            stream.close()
        # Readers pass over names with an underscore, so they never meet half a record.
        if not fs.rename(begun, self._files(f"{folder}/{name}")[1]):
            raise OSError(f"cannot record {item} of run {run_id} in {folder}")

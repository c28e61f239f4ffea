"""Written intermediate tables and row numbers, shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir


def saved(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written to a new folder that every executor reaches, and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    values that depend on row order (row numbers) stay as they were written.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    if _passing:
        _passing[-1].append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Removes the tables that :func:`saved` writes meanwhile, once the block is done.

    Yields their folders; those taken off the list stay.
    """
    _passing.append([])
    try:
        yield _passing[-1]
    finally:
        for folder in _passing.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def drop_old_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps now.

    It does so when garbage collection finds their plans unused, which an idle driver may not run
    for half an hour; a job of many steps would fill the executors' disks meanwhile.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 22) -> Iterator[None]:
    """While it lasts, jobs hand rows to Python in batches of about ``size`` bytes.

    An executor holds each batch several times over, in the JVM and in Python, for every task it runs.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


#: What a Python worker keeps between the tasks of one operator.
kept: dict = {}


def one_by_one(batches: Iterator[pa.RecordBatch], keep: bool = False) -> Iterator[pa.RecordBatch]:
    """The batches of a task; freed memory is given back to the system after each.

    Workers outlive their tasks and share an executor's memory, so what another operator's tasks
    left in this one is dropped first, unless this task is to ``keep`` it.
    """
    if kept and not keep:
        kept.clear()
        gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` saved with a unique long per row, so that repeated rows can be told apart.

    ``compression="zstd"`` suits texts that stay on disk for long: a third less space for some more time.
    """
    return saved(df.withColumn(name, F.monotonically_increasing_id()), compression)

"""Catalog tables backed by folders: full loads, incremental loads and report publishes.

Every table is *external*: its rows live in a folder of the lake and the
catalog only names it.  A catalog can forget a table whose files remain (a
new session with an in-memory catalog, a rebuilt metastore); before appending,
such a folder is registered again so its rows survive.  Writing to an
unregistered name would otherwise create a fresh table over the folder and
replace them.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneflow.functions.columns import col, quote
from zoneflow.sources.files import path_has_data


class SchemaConflictError(ValueError):
    """A batch carries a column whose type differs from the table's."""


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a catalog database if absent and return its name."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {quote(name)}"
    if location:
        stmt += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(stmt)
    return name


def register_existing(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> bool:
    """Register the folder ``path`` as ``table`` if the catalog does not know it.

    Returns True when the table is (now) registered over existing data.
    """
    if spark.catalog.tableExists(table):
        return True
    if not path_has_data(spark, path, fmt):
        return False
    options = {"mergeSchema": "true"} if fmt == "parquet" else {}
    spark.catalog.createTable(table, path=path, source=fmt, **options)
    return True


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count rows as they flow through a write, without a second pass over the data.

    Observe right before the write, so the counter sits in the write's result
    stage, whose updates Spark applies once per partition even when tasks are
    retried.  Each observation gets a unique name: a name is bound to one execution.
    """
    obs = Observation(f"{name}_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    """The row count an observation saw.

    When a stage produced no rows, adaptive execution replaces it by an empty
    relation and its observed metrics are never reported; the count is 0.
    """
    try:
        return int(obs.get["rows"])
    except Py4JJavaError as e:
        if "AssertionError" in str(e.java_exception.getClass().getName()) or "assertion failed" in str(e):
            return 0
        raise


def full_load(df: DataFrame, table: str, path: str, fmt: str = "parquet") -> int:
    """Replace all rows of ``table`` (folder ``path``) with ``df``; returns rows written."""
    out, obs = counted(df, "full_load")
    out.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(table)
    return observed_rows(obs)


def _conflicts(existing: StructType, incoming: StructType) -> list[str]:
    have = {f.name.lower(): f.dataType for f in existing.fields}
    return [
        f"{f.name}: table has {have[f.name.lower()].simpleString()}, batch has {f.dataType.simpleString()}"
        for f in incoming.fields
        if f.name.lower() in have and have[f.name.lower()] != f.dataType
    ]


def align_to_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Evolve ``table`` to accept ``df`` and return ``df`` in the table's column order.

    Columns the batch brings are added to the table (older rows read null);
    columns the batch lacks are filled with typed nulls.  A column whose type
    differs raises :class:`SchemaConflictError` before anything is written.
    """
    existing = spark.table(table).schema
    problems = _conflicts(existing, df.schema)
    if problems:
        raise SchemaConflictError(f"cannot append to {table}: " + "; ".join(problems))
    have = {f.name.lower() for f in existing.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    if new:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    incoming = {f.name.lower(): f.name for f in df.schema.fields}
    out = []
    for f in list(existing.fields) + new:
        src = incoming.get(f.name.lower())
        out.append(col(src).alias(f.name) if src else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(out)


def incremental_load(spark: SparkSession, df: DataFrame, table: str, path: str, fmt: str = "parquet") -> int:
    """Append ``df`` to ``table``, creating it on first use and evolving its schema.

    Rows already in the table are not compared; returns rows appended.
    """
    if register_existing(spark, table, path, fmt):
        df = align_to_table(spark, df, table)
    out, obs = counted(df, "incremental_load")
    out.write.mode("append").format(fmt).option("path", path).saveAsTable(table)
    return observed_rows(obs)


def rows_tagged(spark: SparkSession, path: str, tag: str) -> int | None:
    """Rows of the Parquet files that an append with this tag committed to a folder; None if it committed none."""
    try:
        return spark.read.option("pathGlobFilter", f"{tag}-*").parquet(path).count()
    except AnalysisException:
        return None


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    path: str,
    mode: str = "append",
    fmt: str = "parquet",
    tag: str | None = None,
) -> int:
    """Write a report to its gold table: ``append`` keeps earlier copies, ``overwrite`` replaces them.

    An append never merges schemas: a report whose columns changed fails.
    With a ``tag``, the names of the data files start with it, so that
    :func:`rows_tagged` can tell later whether this append committed.
    Returns rows written.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"invalid publish mode {mode!r}")
    if mode == "append" and register_existing(spark, table, path, fmt):
        existing = spark.table(table).schema
        if [f.name for f in existing.fields] != df.columns or _conflicts(existing, df.schema):
            raise SchemaConflictError(f"report columns {df.columns} do not match gold table {table}")
    out, obs = counted(df, "publish")
    if tag:
        # The name belongs to this write alone; saved through the table, it would stay with the table.
        out.write.mode(mode).format(fmt).option("mapreduce.output.basename", tag).save(path)
        if register_existing(spark, table, path, fmt):
            spark.catalog.refreshTable(table)
        return observed_rows(obs)
    out.write.mode(mode).format(fmt).option("path", path).saveAsTable(table)
    return observed_rows(obs)

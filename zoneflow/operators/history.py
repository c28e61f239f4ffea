"""What changed between versions of a table, since when a state holds, and which files a row came from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.columns import col
from zoneflow.operators.cleaning import clean_rows
from zoneflow.operators.upsert import latest_by_key
from zoneflow.spec import BATCH_ID, SOURCE_FILE, TableSpec

#: Column of a change table: whether the row was 'added' or 'removed'.
CHANGE = "Change"


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two versions holds, marked 'added' or 'removed'; both have the same columns.

    Rows are compared by value: null equals null, NaN equals NaN and -0.0 equals 0.0.  One
    aggregation with a map-side partial step compares the versions, so nothing is joined.
    """
    columns = after.columns
    old = before.select([col(c) for c in columns]).withColumn("_new", F.lit(False))
    both = old.union(after.withColumn("_new", F.lit(True)))
    sides = both.groupBy([col(c) for c in columns]).agg(F.min("_new").alias("_first"), F.max("_new").alias("_last"))
    marked = sides.where(F.col("_first") == F.col("_last"))
    return marked.select(*[col(c) for c in columns], F.when(F.col("_first"), "added").otherwise("removed").alias(CHANGE))


def validity_intervals(rows: DataFrame, key: str, version: str, values: Sequence[str]) -> DataFrame:
    """One row per key and unbroken run of equal states: the values, ``valid_from`` and ``valid_to``.

    A key's state in a version is its row there that is greatest by ``values``.  Versions without the key
    neither end nor split a run.  ``valid_to`` is the version where the next state starts, null for the current
    one.  A key has one row per version by then, so a window over a key stays small however many rows repeat.
    """
    states = latest_by_key(rows.select(key, version, *values), [key, version], list(values))
    state = F.struct(*[col(v) for v in values])
    in_order = Window.partitionBy(key).orderBy(version)
    starts = states.withColumn("_before", F.lag(state).over(in_order)).where(~F.col("_before").eqNullSafe(state))
    until = F.lead(version).over(in_order)
    return starts.select(key, *values, F.col(version).alias("valid_from"), until.alias("valid_to"))


def row_lineage(rows: DataFrame, table: TableSpec) -> DataFrame:
    """For every cleaned row of a batch and file that carried it: the stored rows that became it, ``source_rows``.

    The cleaned columns come first, then ``batch_id`` and ``source_file``.
    """
    cleaned = clean_rows(rows.withColumnRenamed(SOURCE_FILE, "_file"), table, keep_batch_id=True)
    data = [c for c in cleaned.columns if c not in (BATCH_ID, "_file")]
    counted = cleaned.groupBy([col(c) for c in [*data, BATCH_ID, "_file"]]).agg(F.count(F.lit(1)).alias("source_rows"))
    return counted.withColumnRenamed("_file", SOURCE_FILE)

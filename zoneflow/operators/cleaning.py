"""Bronze → silver cleaning of one batch.

The order is fixed: drop bookkeeping columns, correct declared types, replace
nulls by type, remove duplicate rows, stamp audit columns.  Rows that differ
only in a dropped column, or in a null against its default, therefore merge.

Each step is a single projection (or one aggregation for the deduplication),
so the whole cleaning is one scan, one shuffle and one write.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from zoneflow.functions.columns import col, null_default, strict_integer, timestamp_literal
from zoneflow.spec import ARRIVAL_COLUMNS, BATCH_ID, CREATED_DATE, MODIFIED_DATE, PROCESS_DATE, TableSpec

_INTEGRAL = {"int": IntegerType(), "integer": IntegerType(), "bigint": LongType(), "long": LongType()}


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name, ignoring case; absent names are ignored."""
    wanted = {n.lower() for n in names}
    return df.select([col(c) for c in df.columns if c.lower() not in wanted])


def correct_types(df: DataFrame, casts: Mapping[str, str]) -> DataFrame:
    """Give columns their declared types where they arrived wrongly typed.

    Text read as an integer must be an optional sign and digits (trimmed);
    any other conversion is a ``try_cast``.  Unreadable values become null, so
    the null default for the new type applies to them.
    """
    if not casts:
        return df
    lowered = {k.lower(): v for k, v in casts.items()}
    exprs = []
    for field in df.schema.fields:
        target = lowered.get(field.name.lower())
        c = col(field.name)
        if target is None:
            exprs.append(c)
        elif target.lower() in _INTEGRAL and isinstance(field.dataType, StringType):
            exprs.append(strict_integer(c, target.lower()).alias(field.name))
        else:
            exprs.append(c.try_cast(target).alias(field.name))
    return df.select(exprs)


def fill_nulls_by_type(
    df: DataFrame,
    defaults: Mapping[type, object] | None = None,
    skip: Iterable[str] = (),
) -> DataFrame:
    """Replace nulls with the default for each column's type, in one projection.

    Text → 'NA', 32-bit int → -1, date → 1900-01-01, timestamp → 1900-01-01
    00:00:00 UTC; bigint, double, boolean and decimal keep their nulls.
    ``defaults`` maps a Spark type class to a value and extends or overrides this.
    """
    skip = {s.lower() for s in skip}
    exprs = []
    for field in df.schema.fields:
        c = col(field.name)
        default = None if field.name.lower() in skip else _default_for(field.dataType, defaults)
        exprs.append(c if default is None else F.coalesce(c, default).alias(field.name))
    return df.select(exprs)


def _default_for(dtype: DataType, defaults: Mapping[type, object] | None):
    if defaults:
        for kind, value in defaults.items():
            if isinstance(dtype, kind):
                return F.lit(value).cast(dtype)
    return null_default(dtype)


def fill_column(df: DataFrame, name: str, value) -> DataFrame:
    """Replace nulls in one named column with ``value`` (cast to the column's type)."""
    dtype = df.schema[name].dataType
    return df.withColumn(name, F.coalesce(col(name), F.lit(value).cast(dtype)))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (null equals null, NaN equals NaN, -0.0 equals 0.0).

    Planned as a hash aggregation with a map-side partial step, so copies
    collapse before the shuffle even when one row repeats millions of times.
    """
    return df.dropDuplicates()


def add_audit_columns(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Stamp ``CreatedDate`` and ``ModifiedDate`` with the run time in whole seconds."""
    stamp = timestamp_literal(run_ts.replace(microsecond=0))
    return df.withColumns({CREATED_DATE: stamp, MODIFIED_DATE: stamp})


def cast_process_date(df: DataFrame) -> DataFrame:
    """Turn a ``process_date`` text column into a date, if present."""
    if PROCESS_DATE not in df.columns:
        return df
    return df.withColumn(PROCESS_DATE, F.to_date(col(PROCESS_DATE), "yyyy-MM-dd"))


def clean_rows(
    df: DataFrame, table: TableSpec, keep_process_date: bool = False, keep_batch_id: bool = False
) -> DataFrame:
    """Every cleaning step but the deduplication and the audit stamp.

    ``keep_batch_id`` keeps ``batch_id`` as is (for per-batch statistics);
    ``keep_process_date`` keeps the run date, as a date, after the landing columns.
    """
    keep = ({PROCESS_DATE} if keep_process_date else set()) | ({BATCH_ID} if keep_batch_id else set())
    kept = [c for c in df.columns if c in keep]
    df = df.select([col(c) for c in df.columns if c not in ARRIVAL_COLUMNS or c in keep])
    df = drop_columns(df, [d for d in table.drop if d not in keep])
    df = correct_types(df, table.casts)
    df = fill_nulls_by_type(df, table.defaults, skip=keep)
    if keep_process_date:
        df = cast_process_date(df)
    # Kept arrival columns sit after the landing columns, before any audit columns.
    return df.select([col(c) for c in df.columns if c not in kept] + [col(c) for c in kept])


def clean_batch(
    df: DataFrame,
    table: TableSpec,
    run_ts: _dt.datetime,
    keep_process_date: bool = False,
) -> DataFrame:
    """Clean the rows of one bronze batch into silver rows."""
    return add_audit_columns(dedup_rows(clean_rows(df, table, keep_process_date)), run_ts)

"""Grouped counts, distinct values and shares."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.columns import col


def count_by(df: DataFrame, keys: str | Sequence[str], counted: str, alias: str) -> DataFrame:
    """Non-null values of ``counted`` per key, as bigint (partial counts before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy([col(k) for k in keys]).agg(F.count(col(counted)).alias(alias))


def count_distinct_by(df: DataFrame, keys: str | Sequence[str], counted: str, alias: str) -> DataFrame:
    """Distinct non-null values of ``counted`` per key.

    Planned as a de-duplication on (keys, value) followed by a count, both with
    map-side partial aggregation, so a hot key never gathers its raw rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy([col(k) for k in keys]).agg(F.countDistinct(col(counted)).alias(alias))


def distinct_values(df: DataFrame, name: str) -> DataFrame:
    return df.select(col(name)).distinct()


def add_shares(df: DataFrame, parts: Iterable[tuple[str, str]], total: str) -> DataFrame:
    """Add ``alias = part / total`` as an unrounded double per (part, alias); a zero total gives null."""
    return df.withColumns(
        {alias: F.try_divide(col(part).cast("double"), col(total).cast("double")) for part, alias in parts}
    )

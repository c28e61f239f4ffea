"""Per-batch data-quality profiles and row validations of landing tables.

Profiles are one aggregation per table grouped by batch, with one null
counter per column, unpivoted afterwards: the data is scanned once whatever
the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.columns import col, is_strict_integer, strict_integer
from zoneflow.operators.cleaning import clean_rows, correct_types
from zoneflow.spec import ARRIVAL_COLUMNS, BATCH_ID, SOURCE_FILE, TableSpec


def landing_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ARRIVAL_COLUMNS]


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per (batch, landing column): the batch's rows and the rows where the column is null.

    NaN, empty text and the text 'NA' are values, not nulls.
    """
    cols = landing_columns(df)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.sum(col(c).isNull().cast("bigint")).alias(f"n{i}") for i, c in enumerate(cols)
    ]
    per_batch = df.groupBy(BATCH_ID).agg(*aggs)
    stacked = per_batch.select(
        BATCH_ID,
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])
        ).alias("p"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        BATCH_ID,
        F.col("p.column_name").alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("p.nulls").cast("bigint").alias("nulls"),
    )


def unfilled_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Landing columns a batch never filled: null in every row of the batch."""
    return (
        null_profile(df, table_name)
        .where(F.col("nulls") == F.col("rows"))
        .select("table_name", BATCH_ID, "column_name")
    )


def duplicate_counts(df: DataFrame, table: TableSpec) -> DataFrame:
    """Per batch: rows, exact duplicates as stored, and duplicates the silver cleaning removes.

    One scan and a chain of aggregations, each with a map-side partial step:
    distinct stored rows with their counts, then their cleaned images with
    how many stored rows and distinct stored rows each stands for, then per
    batch the totals.  Distinct cleaned rows of a batch are the distinct
    cleaned images of its distinct stored rows, so nothing is joined.
    """
    cols = landing_columns(df)
    stored = df.groupBy(BATCH_ID, *[col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    cleaned = clean_rows(stored, table, keep_batch_id=True)
    images = [c for c in cleaned.columns if c != "_n"]
    per_image = cleaned.groupBy(*[col(c) for c in images]).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_stored")
    )
    per_batch = per_image.groupBy(BATCH_ID).agg(
        F.sum("_n").alias("rows"), F.sum("_stored").alias("_distinct"), F.count(F.lit(1)).alias("_cleaned")
    )
    return per_batch.select(
        F.lit(table.name).alias("table_name"),
        BATCH_ID,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_duplicates"),
        (F.col("rows") - F.col("_cleaned")).cast("bigint").alias("cleaned_duplicates"),
    )


def unreadable_gold() -> Column:
    """True for Gold text that is present but not an integer."""
    return col("Gold").isNotNull() & ~is_strict_integer(col("Gold"))


def differs_from_total(*parts: Column) -> Column:
    """True where all counts are present and the parts don't add up to Total."""
    return F.coalesce(sum(part.cast("bigint") for part in parts) != col("Total"), F.lit(False))


def entries_off_total() -> Column:
    return differs_from_total(col("Female"), col("Male"))


def medals_off_total() -> Column:
    return differs_from_total(strict_integer(col("Gold")), col("Silver"), col("Bronze"))


def failed_checks(table: TableSpec) -> Column:
    """The names of the checks that a stored row fails, joined by commas; empty if it passes all."""
    return F.concat_ws(", ", *[F.when(check(), F.lit(name)) for name, check in table.checks.items()])


def values_lost_to_casts(df: DataFrame, table: TableSpec) -> DataFrame:
    """Per batch, corrected column and stored value: the rows whose value the type correction turns into null.

    Equal values are counted first, so each is converted once per batch.
    """
    found = []
    for name, target in table.casts.items():
        counted = df.where(col(name).isNotNull()).groupBy(BATCH_ID, col(name).alias("source_value")).agg(F.count(F.lit(1)).alias("rows"))
        read = correct_types(counted.withColumn("corrected", F.col("source_value")), {"corrected": target})
        found.append(
            read.where(F.col("corrected").isNull()).select(
                F.lit(table.name).alias("table_name"), BATCH_ID, F.lit(name).alias("column_name"),
                F.col("source_value").cast("string").alias("source_value"), "rows",
            )
        )
    return union_all(found)


def gold_not_integer(medals: DataFrame) -> DataFrame:
    """Medal rows whose Gold text is present but not an integer."""
    return medals.where(unreadable_gold()).select(
        "Team_Country", "Gold", BATCH_ID, SOURCE_FILE
    )


def entries_not_adding_up(entries: DataFrame) -> DataFrame:
    """Entries rows with all counts present where Female + Male differs from Total."""
    f, m, t = col("Female"), col("Male"), col("Total")
    return entries.where(
        f.isNotNull() & m.isNotNull() & t.isNotNull() & ((f.cast("bigint") + m) != t)
    ).select("Discipline", "Female", "Male", "Total", BATCH_ID)


def medals_not_adding_up(medals: DataFrame) -> DataFrame:
    """Medal rows with all counts present (Gold read as an integer) whose parts differ from Total."""
    g = strict_integer(col("Gold"))
    with_gold = medals.withColumn("Gold", g)
    gold, s, b, t = col("Gold"), col("Silver"), col("Bronze"), col("Total")
    return with_gold.where(
        gold.isNotNull() & s.isNotNull() & b.isNotNull() & t.isNotNull()
        & ((gold.cast("bigint") + s + b) != t)
    ).select("Team_Country", "Gold", "Silver", "Bronze", "Total", BATCH_ID)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Find documents with equal text by splitting them on successive bytes.

This is radix sorting from the most significant byte, in digits of growing
width: documents are grouped by their first bytes, each group by the bytes that
follow, and so on.  A document leaves as soon as its group has no other member,
so most leave after the first digit; only true copies are read to their end.
Texts are compared byte by byte and never by a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import drop_old_shuffles, free_name, numbered, passing_tables, saved

#: Bytes of the first digit; each later digit is WIDER times as wide.
FIRST_DIGIT = 64
WIDER = 16


def without_spaces(text: Column) -> Column:
    """UTF-8 bytes of the text without ASCII white space; null counts as empty."""
    left = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\v\f":
        left = F.replace(left, F.lit(space))
    return F.encode(left, "UTF-8")


def equal_texts(rows: DataFrame) -> DataFrame:
    """Copies among ``rows`` (row, doc_id, text): row, kept_row, keep_id, group_size.

    Only rows that have a copy are returned.  Of equal texts the one with the
    most code points in its original text stays, then the smallest doc_id (null
    last), then the first row.
    """
    bytes_ = without_spaces(F.col("text"))
    head = F.substring(bytes_, 1, FIRST_DIGIT)
    shared = rows.groupBy(head.alias("digit")).agg(F.count("*").alias("n"), F.min("row").alias("group")).where("n > 1")
    points = F.length(F.coalesce("text", F.lit(""))).alias("points")
    left = rows.select("row", "doc_id", points, bytes_.alias("bytes"), head.alias("digit"))
    left = saved(left.join(shared, "digit").select("group", "row", "doc_id", "points", *after(FIRST_DIGIT)))
    width, ended = FIRST_DIGIT, []
    while True:
        ended.append(left.where("done").drop("bytes", "done"))
        open_ = left.where("not done")
        if open_.isEmpty():
            break
        width *= WIDER
        keyed = open_.withColumn("digit", F.substring("bytes", 1, width)).withColumnRenamed("group", "outer")
        shared = keyed.groupBy("outer", "digit").agg(F.count("*").alias("n"), F.min("row").alias("group")).where("n > 1")
        left = saved(
            keyed.join(shared, ["outer", "digit"]).select("group", "row", "doc_id", "points", *after(width))
        )
    copies = ended[0]
    for more in ended[1:]:
        copies = copies.unionByName(more)
    first = F.min(F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))).alias("first")
    groups = copies.groupBy("group").agg(F.count("*").alias("group_size"), first)
    return copies.join(groups, "group").select(
        "row", F.col("first.row").alias("kept_row"), F.col("first.doc_id").alias("keep_id"), "group_size"
    )


def after(width: int) -> list[Column]:
    """What follows a digit, and whether the text ended within it."""
    rest = F.expr(f"substring(bytes, {width + 1})")
    return [rest.alias("bytes"), (F.length("digit") < width).alias("done")]


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match without their ASCII white space.  Null and
    empty texts are equal to each other; repeated rows are copies like any
    other.  ``text_sha256`` is there for readers and decides nothing.
    """
    rows = numbered(docs.select("doc_id", "text"), "row")
    copies = equal_texts(rows)
    listed = rows.select("row", "doc_id", F.sha2(without_spaces(F.col("text")), 256).alias("text_sha256"))
    return listed.join(copies, "row", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("kept_row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept."""
    row = free_name(docs, "row")
    rows = numbered(docs, row, "zstd")  # the result reads it
    with passing_tables(docs.sparkSession) as tables:
        copies = equal_texts(rows.select(F.col(row).alias("row"), "doc_id", "text"))
        dropped = saved(copies.where("row <> kept_row").select(F.col("row").alias(row)))
        tables.pop()  # the last one, which the result reads
    drop_old_shuffles(docs.sparkSession)
    return rows.join(dropped, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])

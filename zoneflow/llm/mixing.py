"""Mix document sources to target weights by weighted random order.

Every document gets an exponential random key divided by its quality weight
(Efraimidis and Spirakis), so that sorting a source by key draws it without
replacement, better documents earlier.  A source whose target exceeds its size
is first taken in complete epochs; the rest of its target is filled in key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import free_name, saved

#: Key ranges a source is cut into; only the range in which the target ends is sorted by key.
RANGES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Exponential key with rate ``quality``: the same for every run with the same seed."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(2.0**53)
    rate = F.when(quality > 0, quality.cast("double")).otherwise(F.lit(1e-6))
    return -F.log(unit) / F.coalesce(rate, F.lit(1.0))


def cycled_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``weight`` for each row of ``sources``: the cycle dealt out by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int")))


def with_targets(sources: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """Add ``target``: ``share`` of all words split by ``weight``, none above ``most_epochs`` times its size.

    What a full source can't take goes to the others by weight.  In order of
    the level at which they fill up, the highest level that any prefix of full
    sources leaves is the common one; the window holds one row per source.
    """
    limit = F.col("source_size") * F.lit(float(most_epochs))
    fills = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levelled = sources.withColumn("level", left / F.sum("weight").over(after))
    level = F.max("level").over(everything)
    return levelled.withColumn("target", F.least(limit, level * F.col("weight"))).drop("level")


def plan_mix(items: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per source: its complete ``epochs`` and the last key that is drawn once more.

    ``items`` holds source, size, key and doc_id; ``sources`` the targets.  Key
    ranges are summed first, so no task sorts a whole source.  The document in
    which the target ends is drawn if that brings the source nearer to it.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = sources.withColumn("epochs", epochs.cast("int")).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    ranged = items.withColumn("key_range", key_range(F.col("key")))
    sums = ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    upto = Window.partitionBy("source").orderBy("key_range")
    sums = sums.withColumn("before", F.sum("range_size").over(upto) - F.col("range_size")).alias("s")
    p = plan.select("source", "rest").alias("p")
    ends = (
        sums.join(p, F.col("s.source").eqNullSafe(F.col("p.source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("range_size")))
        .select(F.col("s.source"), "key_range", "before", "rest")
        .alias("e")
    )
    inside = ranged.alias("r").join(
        ends, F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.key_range") == F.col("e.key_range"))
    )
    drawn = Window.partitionBy(F.col("e.source"), F.col("e.key_range")).orderBy("key", "doc_id")
    cuts = (
        inside.select(
            F.col("e.source"),
            F.col("e.key_range"),
            "key",
            (F.col("before") + F.sum("size").over(drawn) - F.col("size") / 2 <= F.col("rest")).alias("drawn"),
        )
        .groupBy("source", "key_range")
        .agg(F.max(F.when(F.col("drawn"), F.col("key"))).alias("last_key"))
        .withColumnRenamed("key_range", "last_range")
        .alias("c")
    )
    plan = plan.alias("p").join(cuts, F.col("p.source").eqNullSafe(F.col("c.source")), "left")
    return plan.select("p.*", "last_range", "last_key")


def key_range(key: Column) -> Column:
    return F.least(F.floor((1 - F.exp(-key)) * RANGES), F.lit(RANGES - 1)).cast("int")


def times_taken(key: Column) -> Column:
    """How often a document with this key is in the mix, given its source's plan."""
    place = key_range(key)
    again = (place < F.col("last_range")) | ((place == F.col("last_range")) & (key <= F.col("last_key")))
    return F.col("epochs") + F.coalesce(again, F.lit(False)).cast("int")


def mix_sources(
    docs: DataFrame,
    cycle: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: int = 2,
    quality: DataFrame | None = None,
    seed: int = 17,
) -> DataFrame:
    """What a mix takes of every document: doc_id, source, size, source_size, target, key, times, taken.

    ``cycle`` weighs the sources in order of their names; ``quality`` holds a
    positive ``weight`` per doc_id (1 where it says nothing).  A null text has
    size 0, a null source is a source of its own, and rows sharing a doc_id are
    drawn together.  An empty table gives an empty mix.  Texts are read once;
    all later steps work on a few numbers per document.
    """
    items = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    items = with_quality(items, quality)
    items = saved(items.withColumn("key", draw_key(F.col("doc_id"), F.col("weight"), seed)).drop("weight"))
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = saved(plan_mix(items, with_targets(cycled_weights(sizes, cycle), share, most_epochs))).alias("p")
    return (
        items.alias("i")
        .join(plan, F.col("i.source").eqNullSafe(F.col("p.source")), "left")
        .select("i.*", "source_size", "target", times_taken(F.col("key")).alias("times"))
        .withColumn("taken", F.col("times") * F.col("size"))
    )


def with_quality(items: DataFrame, quality: DataFrame | None) -> DataFrame:
    if quality is None:
        return items.withColumn("weight", F.lit(1.0))
    best = quality.groupBy("doc_id").agg(F.max("weight").alias("weight"))
    return items.join(best, "doc_id", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a mix takes, each as often as the mix takes it."""
    times = free_name(docs, "times")
    taken = mix.where("times > 0").groupBy("doc_id").agg(F.max("times").alias(times))
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["doc_id"])).drop(taken["doc_id"])
    copies = F.explode(F.sequence(F.lit(1), F.col(times)))
    return rows.withColumn(times, copies).drop(times)


def label_quality(labels: DataFrame) -> DataFrame:
    """Draw weights from reviewers' labels: good documents 1.5, toxic or poor ones 0.5."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("quality is not null").select("doc_id", F.when(good, 1.5).otherwise(0.5).alias("weight"))

"""Join documents whose word n-grams overlap, by Jaccard similarity, without comparing all pairs.

A document's set holds the hashes of its runs of five words.  Two sets that are
similar enough must share something near the front of a common order, so only
that prefix is indexed.  Rare shingles come first in the order and are indexed
singly.  Frequent ones would gather many unrelated documents; documents made up
mostly of them get a longer prefix, in which frequent shingles are grouped by
hash and indexed as combinations.  Pairs that meet in the index are verified.

Exactly equal sets are joined beforehand.  Then each document is compared with
the most typical one of those it meets, which connects large groups of near
copies.  Last, all pairs that meet in the index and aren't connected yet are
compared.  So no link between different texts is lost: a pair that isn't
compared can't be similar or is connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .frames import drop_old_shuffles, free_name, numbered, one_by_one, passing_tables, saved, small_batches
from .text_hashes import mixed, shingles, slices, texts_of, words

SHINGLE = 5
#: Bytes of text hashed at once.
SLICE = 1 << 17
#: Counters of the frequency table, sent to every task as one bit each.
SLOTS = 1 << 18
#: Shingles of a set are also counted by hash in parts of about so many; the counts bound what two sets can share.
PART = 6
#: Bits that tell which sets are needed, sent to every task.
ROW_BITS = 1 << 23
#: Frequent shingles of smaller sets are indexed singly.
COMBINED = 96


def token_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The 64-bit tokens of every set of a column, without copying them."""
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        yield np.frombuffer(data, np.uint64, (end - start) // 8, start) if end > start else np.zeros(0, np.uint64)


def outline(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each part; the number of parts is a power of two."""
    parts = 1 << max(len(tokens) // PART, 1).bit_length()
    counts = np.bincount((tokens & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def room(x: bytes, y: bytes) -> int:
    """The most tokens that two outlined sets can share; parts of the finer outline are added up to match."""
    a, b = (np.frombuffer(side, dtype=np.uint8).astype(np.int64) for side in sorted((x, y), key=len))
    if a.max() == 255 or b.max() == 255:
        return 2**31
    return int(np.minimum(a, b.reshape(-1, len(a)).sum(axis=0)).sum())


def shingle_sets(batches):
    """Distinct sorted shingles of every text, with two sums that identify the set."""
    for batch in one_by_one(batches):
        data, offsets = texts_of(batch.column("text"))
        for first, last in slices(offsets, SLICE):
            hashes, ends = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            found, owner = shingles(hashes, ends, SHINGLE)
            order = np.lexsort((found, owner))
            found, owner = found[order], owner[order]
            fresh = np.ones(len(found), dtype=bool)
            fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            found, owner = found[fresh], owner[fresh]
            cuts = np.searchsorted(owner, np.arange(last - first + 1))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found + np.uint64(1)))])
            own = [found[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            cells = [
                batch.column("row")[first:last],
                batch.column("doc_id")[first:last],
                pa.array(np.diff(cuts)),
                pa.array((total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)),
                pa.array([tokens.tobytes() for tokens in own], pa.binary()),
                pa.array(list(map(outline, own)), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(cells, ["row", "doc_id", "n", "same", "tokens", "outline"])


def slot_counts(batches):
    """How often each counter's shingles occur in a part of the sets."""
    counts = np.zeros(SLOTS, dtype=np.int64)
    for batch in one_by_one(batches):
        for tokens in token_sets(batch.column("tokens")):
            np.add.at(counts, tokens & np.uint64(SLOTS - 1), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def frequent_slots(sets: DataFrame) -> np.ndarray:
    """One flag per counter: whether it holds a shingle far more frequent than chance fills it."""
    counts = saved(sets.select("tokens").mapInArrow(slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")))
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / SLOTS
    flags = np.zeros(SLOTS, dtype=bool)
    high = counts.where(F.col("n") > mean + 8 * np.sqrt(mean) + 24).select("slot").toArrow()
    flags[high.column("slot").to_numpy()] = True
    return flags


def index_entries(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which a set is indexed, and the place of each in the order of the set, rare ones first.

    Sets with Jaccard similarity 3/4 or more differ by at most a quarter of one
    set's own shingles and a third of its size altogether.  So one key more than
    that is shared for certain, as long as the set has that many.

    Combinations stand where the frequent shingles begin: sets that share a rare
    one meet there too, so those that only share a combination have no more than
    their frequent shingles in common.
    """
    n = len(tokens)
    often = frequent[tokens & np.uint64(SLOTS - 1)]
    rare = tokens[~often]
    if len(rare) > n // 4:
        return mixed(rare[: n // 4 + 1]), np.arange(n // 4 + 1)
    keys, places = [mixed(rare)], [np.arange(len(rare))]
    for level in {int(n).bit_length() - 1, int(n * 4 // 3).bit_length() - 1}:
        combined = combinations(tokens[often], level)[: n // 3 + 1 - len(rare)]
        keys.append(combined)
        places.append(np.full(len(combined), len(rare)))
    return np.concatenate(keys), np.concatenate(places)


def combinations(tokens: np.ndarray, level: int) -> np.ndarray:
    """Keys of frequent shingles grouped by hash; sets of similar size have a level, and so the groups, in common."""
    group = tokens >> np.uint64(64 - level - 1) if 1 << level >= COMBINED else tokens
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))[: len(tokens)]
    sums = np.add.reduceat(mixed(tokens + np.uint64(level + 1)), starts) if len(tokens) else np.zeros(0, np.uint64)
    return mixed(sums + np.uint64(level))


def entries_of(flags):
    def run(batches):
        frequent = np.unpackbits(flags.value).astype(bool)
        for batch in (whole.slice(at, 1000) for whole in one_by_one(batches) for at in range(0, whole.num_rows, 1000)):
            sizes = batch.column("n").to_numpy()
            found = [index_entries(tokens, frequent) for tokens in token_sets(batch.column("tokens"))]
            counts = [len(keys) for keys, _ in found]
            cells = [
                np.concatenate([np.zeros(0, np.uint64), *[keys for keys, _ in found]]).view(np.int64),
                np.repeat(batch.column("row").to_numpy(), counts),
                np.repeat(sizes, counts).astype(np.int32),
                np.concatenate([np.zeros(0, np.int64), *[places for _, places in found]]).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, cells)), ["key", "row", "n", "place"])

    return run


def meetings(batches):
    """The rows whose key another row has too; they come sorted by key, and only the last one waits for the next batch."""
    held, before = np.zeros((4, 0), dtype=np.int64), None
    for batch in chain(batches, [None]):
        part = [] if batch is None else [np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])]
        rows = np.concatenate([held, *part], axis=1)
        if not rows.shape[1]:
            continue
        same = rows[0, 1:] == rows[0, :-1]
        shared = np.append(same, False) | np.insert(same, 0, rows[0, 0] == before)
        end = rows.shape[1] - (batch is not None)
        before = rows[0, end - 1] if end else before
        rows, held, shared = rows[:, :end], rows[:, end:], shared[:end]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, rows[:, shared])), ["key", "row", "n", "place"])


def with_typical(met: DataFrame) -> DataFrame:
    """Adds to every key its most typical row, ``main``: the one that shares the largest part of its own keys."""
    typical = met.groupBy("row").agg((F.count("*") / F.first("n")).alias("part"))
    mains = met.select("key", "row").join(typical, "row").groupBy("key").agg(F.max(F.struct("part", "row"))["row"].alias("main"))
    return met.join(mains, "key")


def could_link(n: str, m: str, i: str, j: str) -> Column:
    """Whether sets of sizes n and m can reach 3/4 if the first thing they share is at places i and j."""
    return F.expr(f"7 * least({n} - {i}, {m} - {j}) >= 3 * ({n} + {m})")


def similar(batches):
    """Verify pairs on their whole sets: 100 * shared >= 75 * all."""
    for batch in one_by_one(batches):
        sides = (token_sets(batch.column(c)) for c in ("x", "y"))
        linked = []
        for x, y in zip(*sides, strict=True):
            every = np.sort(np.concatenate([x, y]))
            shared = int((every[1:] == every[:-1]).sum())
            linked.append(100 * shared >= 75 * (len(every) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def outlines_allow(batches):
    """Pairs whose counts per part leave room for enough shared shingles; full counters allow anything."""
    for batch in batches:
        most = [room(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
        sizes = batch.column("n").to_numpy() + batch.column("m").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array(7 * np.array(most, dtype=np.int64) >= 3 * sizes))


def needed(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets that occur in ``pairs``, and some more: a filter of fixed size picks them before any shuffle."""
    rows = pairs.select(F.col("a").alias("row")).union(pairs.select("b"))
    places = rows.select((F.xxhash64("row").bitwiseAND(ROW_BITS - 1)).alias("place")).distinct().toArrow()
    bits = np.zeros(ROW_BITS, dtype=bool)
    bits[places.column("place").to_numpy()] = True
    parts = np.packbits(bits).reshape(-1, 4096)
    rows = [(i, part.tobytes()) for i, part in enumerate(parts) if part.any()]
    table = F.broadcast(sets.sparkSession.createDataFrame(rows, "part long, bits binary"))
    place = F.xxhash64("row").bitwiseAND(ROW_BITS - 1)
    byte = F.substring("bits", F.shiftright(place, 3).cast("int") % 4096 + 1, F.lit(1))
    bit = F.element_at(F.array(*[F.lit(1 << 7 - k) for k in range(8)]), (place % 8).cast("int") + 1)
    found = sets.join(table, F.shiftright(place, 15) == F.col("part"))
    return found.where(F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(bit) > 0).select("row", "tokens")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar, tested on their outlines first and then on whole sets."""
    outlined = pairs.join(sets.select(F.col("row").alias("a"), "n", F.col("outline").alias("x")), "a").join(
        sets.select(F.col("row").alias("b"), F.col("n").alias("m"), F.col("outline").alias("y")), "b"
    )
    likely = saved(outlined.select("a", "b", "n", "m", "x", "y").mapInArrow(outlines_allow, "a long, b long"))
    few = needed(sets, likely)
    whole = likely.join(few.select(F.col("row").alias("a"), F.col("tokens").alias("x")), "a").join(
        few.select(F.col("row").alias("b"), F.col("tokens").alias("y")), "b"
    )
    return saved(whole.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))


def likely_pairs(met: DataFrame) -> DataFrame:
    """For every row the typical row that it shares most keys with, if these are enough to expect a link."""
    counts = met.where("row <> main").groupBy("row", "main", "n").agg(F.count("*").alias("keys")).where("16 * keys > n")
    best = counts.groupBy("row").agg(F.min(F.struct(-F.col("keys"), F.col("main")))["main"].alias("a"))
    return best.select("a", F.col("row").alias("b"))


def open_pairs(met: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs that share a key and aren't connected yet.

    One of the two is outside the component of the key's typical row, so only
    such rows are joined with the key's other members.
    """
    named = met.join(labels.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    mains = labels.select(F.col("node").alias("main"), F.col("root").alias("main_root"))
    named = saved(named.join(mains, "main", "left").withColumn("main_root", F.coalesce("main_root", "main")))
    strays = named.where("root <> main_root").select(
        "key", F.col("row").alias("s"), F.col("n").alias("m"), F.col("place").alias("at"), F.col("root").alias("other")
    )
    # What can't link to a set of its own size or less can't link to any: 3/4 of its size is the least.
    strays = strays.where("4 * (m - at) >= 3 * m")
    members = named.select("key", "row", "n", "place", "root").where("4 * (n - place) >= 3 * n")
    together = members.join(strays, "key").where("root <> other").where(could_link("n", "m", "place", "at"))
    return together.select(F.least("row", "s").alias("a"), F.greatest("row", "s").alias("b")).distinct()


def similar_documents(rows: DataFrame) -> DataFrame:
    """The component of every row: row, doc_id, n_shingles, root, component_id.

    ``rows`` holds a unique long ``row``, doc_id and text.  Words are separated by
    ASCII white space and compared with A-Z in lower case.  A text of fewer than
    five words is one shingle; null and empty texts have none and are linked with
    nothing.  ``component_id`` is the smallest doc_id that links can reach.
    """
    with small_batches(rows.sparkSession):
        return joined_documents(rows)


def joined_documents(rows: DataFrame) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n long, same long, tokens binary, outline binary"
    sets = saved(rows.select("row", "doc_id", "text").mapInArrow(shingle_sets, schema))
    equal = sets.where("n > 0").groupBy("n", "same").agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    copies = sets.select("row", "n", "same").join(equal.where("copies > 1"), ["n", "same"])
    copies = saved(copies.where("row <> first").select("row", "first"))
    drop_old_shuffles(rows.sparkSession)
    distinct = sets.where("n > 0").join(copies, "row", "left_anti")
    flags = rows.sparkSession.sparkContext.broadcast(np.packbits(frequent_slots(sets)))
    entries = distinct.select("row", "n", "tokens").mapInArrow(entries_of(flags), "key long, row long, n int, place int")
    met = entries.repartition("key").sortWithinPartitions("key", "row")
    met = saved(met.mapInArrow(meetings, "key long, row long, n long, place long"))
    drop_old_shuffles(rows.sparkSession)
    met = saved(with_typical(met))
    drop_old_shuffles(rows.sparkSession)
    links = verified(likely_pairs(met), sets)
    drop_old_shuffles(rows.sparkSession)
    links = links.union(verified(open_pairs(met, components(links)), sets))
    links = links.union(copies.select(F.col("first").alias("a"), F.col("row").alias("b")))
    named = sets.select("row", "doc_id", "n").join(components(links).withColumnRenamed("node", "row"), "row", "left")
    named = saved(named.withColumn("root", F.coalesce("root", "row")))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    return named.join(smallest, "root", "left").select(
        "row",
        "doc_id",
        F.col("n").alias("n_shingles"),
        "root",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest doc_id of every component, all columns kept; unlinked rows stay."""
    drop_old_shuffles(docs.sparkSession)
    row = free_name(docs, "row")
    rows = numbered(docs, row, "zstd")  # the result reads it
    with passing_tables(docs.sparkSession) as tables:
        found = saved(similar_documents(rows.select(F.col(row).alias("row"), "doc_id", "text")))
        place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
        first = found.groupBy("root").agg(F.min(place)["row"].alias("first"), F.count("*").alias("size")).where("size > 1")
        dropped = saved(found.join(first, "root").where("row <> first").select(F.col("row").alias(row)))
        tables.pop()  # the last one, which the result reads
    drop_old_shuffles(docs.sparkSession)
    return rows.join(dropped, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])

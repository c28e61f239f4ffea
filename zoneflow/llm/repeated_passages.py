"""Remove passages that an earlier document already holds, byte for byte.

This is a distributed form of building a suffix array by prefix doubling.  The
positions of all texts are ranked by the bytes that follow them, at growing
lengths, and leave as soon as their rank is unique.  To rank fewer positions,
each string of 50 bytes is represented by the smallest hash of the 18-byte
strings in it: equal strings have equal representatives, and neighbours mostly
share theirs.  A run of neighbours with one representative is one row.

Spark sorts the runs by representative and then by their whole span.  A run
whose span also occurs in an earlier document is repeated from end to end.  One
that shares only its representative is ranked at 34 bytes: those that end with
the representative and those that start with it, as any 50 bytes around it hold
one of the two.  Runs that still share a rank are opened: their positions are
ranked one by one, by the full 50 bytes.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import saved
from .text_hashes import Sums, mixed, slices, texts_of

#: Bytes of a passage, and of the strings that represent it.
LENGTH = 50
SHORT = 18
#: Bytes beside a representative that two passages around it share on one side at least.
BESIDE = (LENGTH - SHORT) // 2
#: Stands for a null doc_id, which sorts last.
LAST = 2**63 - 1

RUN = ["short", "span", "doc", "place"]
#: Bits of a run's place: its start, then its count (33 passages hold one representative at most), left and right.
COUNT_BITS, SIDE_BITS = 6, 13


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, from minima of half the width."""
    done, n = values, 1
    while 2 * n <= width:
        done, n = np.minimum(done[:-n], done[n:]), 2 * n
    return np.minimum(done[: len(values) - width + 1], done[width - n :]) if n < width else done


def runs(batches):
    """Runs of passages around one representative: short, span, doc, place.

    ``place`` holds start, count, left and right in one number, as there is a run for every few bytes of
    text and all of them are shuffled.  ``left`` and ``right`` hash the representative with the bytes before
    and after it.
    """
    for batch in batches:
        data, offsets = texts_of(batch.column("text"))
        docs = batch.column("doc").to_numpy()
        for first, last in slices(offsets):
            part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            if len(part) < LENGTH:
                continue
            sums = Sums(part)
            every = mixed(sums.all_of(SHORT))
            short = smallest_ahead(every, LENGTH - SHORT + 1)
            owner = np.repeat(np.arange(last - first), np.diff(own))[: len(short)]
            inside = np.arange(len(short)) + LENGTH <= own[1:][owner]
            # A run also ends where its representative is left behind, even if the same bytes follow again.
            passed = every[: len(short) - 1] == short[:-1]
            fresh = np.concatenate([[True], passed | (short[1:] != short[:-1]) | (owner[1:] != owner[:-1])])
            starts = np.flatnonzero(fresh & inside)
            after = np.append(np.flatnonzero(fresh), len(short))
            ends = np.minimum(after[np.searchsorted(after, starts, side="right")], own[1:][owner[starts]] - LENGTH + 1)
            span = mixed(sums.of(starts, ends + LENGTH - 1) + (ends - starts).astype(np.uint64))
            ahead = every[starts[:, None] + np.arange(LENGTH - SHORT + 1)] == short[starts][:, None]
            middle = starts + ahead.argmax(axis=1)
            left = sums.of(np.maximum(middle - BESIDE, own[owner[starts]]), middle + SHORT)
            right = sums.of(middle, np.minimum(middle + SHORT + BESIDE, own[1:][owner[starts]]))
            place = (starts - own[owner[starts]]).astype(np.int64) << COUNT_BITS | (ends - starts)
            for side in (left, right):
                place = place << SIDE_BITS | (mixed(side) >> np.uint64(64 - SIDE_BITS)).astype(np.int64)
            cells = [short[starts].view(np.int64), (span >> np.uint64(16)).view(np.int64), docs[first:last][owner[starts]], place]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, cells)), RUN)


def unpacked(batch: pa.RecordBatch) -> np.ndarray:
    """Short, span, doc, start, count, left and right of the runs, one line each."""
    *names, place = (c.to_numpy() for c in batch.columns)
    side, count = (1 << SIDE_BITS) - 1, (1 << COUNT_BITS) - 1
    counts = place >> 2 * SIDE_BITS
    return np.stack([*names, counts >> COUNT_BITS, counts & count, place >> SIDE_BITS & side, place & side])


def ranked(batches):
    """Sort runs into repeated and open ones; rows come sorted by short, span and doc.

    Between batches only the last span's first rows are kept, so a representative
    that occurs in most documents takes no more memory than any other.
    """
    held, several = np.zeros((7, 0), dtype=np.int64), False
    for batch in chain(batches, [None]):
        part = [] if batch is None else [unpacked(batch)]
        rows = np.concatenate([held, *part], axis=1)
        n = rows.shape[1]
        if not n:
            continue
        sent = np.arange(n) < (held.shape[1] if several else 0)
        new_short = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
        new_span = new_short | np.concatenate([[True], rows[1, 1:] != rows[1, :-1]])
        group, span = np.cumsum(new_short) - 1, np.cumsum(new_span) - 1
        span_starts = np.flatnonzero(new_span)
        repeated = rows[2] > rows[2, span_starts[span]]
        many = np.bincount(group[span_starts]) > 1
        many[0] |= several
        waits = np.zeros(n, dtype=bool)
        if batch is not None:
            several = bool(many[-1])
            waits = (span == span[-1]) & ~repeated if several else (group == group[-1]) & ~repeated
        opened = many[group] & ~repeated
        kept = (repeated | opened) & ~sent
        held = rows[:, waits][:, :1] if several else rows[:, waits]
        cells = [*rows[2:5, kept], opened[kept], *(rows[[0, 5, 6]] * opened)[:, kept]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, cells)), ["doc", "start", "count", "open", "short", "left", "right"])


def alike_beside(runs: DataFrame) -> DataFrame:
    """The runs that share the bytes on one side of their representative with another document's."""
    sides = F.explode(F.array(F.xxhash64("short", "left", F.lit(0)), F.xxhash64("short", "right", F.lit(1))))
    ranks = runs.select("doc", "start", "count", sides.alias("rank"))
    shared = ranks.groupBy("rank").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return ranks.join(shared, "rank").select("doc", "start", "count").distinct()


def places(ranges: DataFrame) -> DataFrame:
    """Ranges gathered per document; a document has fewer of them than bytes."""
    return ranges.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))


def passages(batches):
    """Hash, document and position of every passage in the open runs."""
    for batch in batches:
        for doc, text, starts, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            starts, counts = np.array(starts), np.array(counts)
            at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = at[at + LENGTH <= len(data)]
            full, first = np.unique(mixed(Sums(data).of(at, at + LENGTH)), return_inverse=True)
            cells = [full[first].view(np.int64), np.full(len(at), doc), at.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, cells)), ["full", "doc", "start"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of passages that start in an earlier document too: doc, start, count."""
    found = docs.mapInArrow(runs, "short long, span long, doc long, place long")
    found = found.repartition("short").sortWithinPartitions("short", "span", "doc")
    kinds = "doc long, start long, count long, open boolean, short long, left long, right long"
    found = saved(found.mapInArrow(ranked, kinds))
    opened = places(saved(alike_beside(found.where("open"))))
    full = docs.join(opened, "doc").select("doc", "text", "starts", "counts")
    full = saved(full.mapInArrow(passages, "full long, doc long, start int"))
    first = saved(full.groupBy("full").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last"))
    again = saved(full.join(first, "full").where("doc > first").select("doc", "start", F.lit(1).alias("count")))
    return found.where("not open").select("doc", "start", "count").unionByName(again)


def cut_texts(batches):
    """Drop the bytes that the ranges cover."""
    for batch in batches:
        rows = []
        for doc_id, text, starts, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            starts, counts = np.array(starts or [], dtype=int), np.array(counts or [], dtype=int)
            steps = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(steps, np.minimum(starts, len(data)), 1)
            np.add.at(steps, np.minimum(starts + counts + LENGTH - 1, len(data)), -1)
            covered = np.cumsum(steps[:-1]) > 0
            edges = int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum())
            rows.append((doc_id, len(data), int(covered.sum()), edges, data[~covered].tobytes()))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the bytes left).

    Every byte goes that is covered by a string of 50 bytes which also starts in
    a document with a smaller doc_id.  Matches never cross documents.  Null and
    empty texts have no bytes.  A doc_id names one document: rows that share one
    share their ranges.  Null ids sort last.  What is left may end within a character.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text")
    ranges = places(repeated_ranges(texts))
    rows = docs.select("doc_id", "text").join(ranges, F.coalesce("doc_id", F.lit(LAST)) == F.col("doc"), "left")
    return rows.select("doc_id", "text", "starts", "counts").mapInArrow(
        cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

"""Grade documents with an ordinal regression on hashed text.

All grades share one set of weights, and ordered thresholds cut the score into
grades (a cumulative-link model).  That gives every document an expected grade
and the probability of reaching the top grade.  Two kinds of features are hashed:
the distinct words of a text, each counting once however long the text is, and
the shares of its byte triples and of immediate word repeats, which show its style.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import one_by_one
from .text_hashes import slices, texts_of, words

WORD_BITS = 22
STYLE_BITS = 10
STYLES = (1 << STYLE_BITS) + 1


def style_shares(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text, the share of each hashed byte triple, then the share of words equal to the one before."""
    n = len(offsets) - 1
    table = np.zeros((n, STYLES), dtype=np.float32)
    codes = triples(data)
    for t in range(n):
        own = codes[offsets[t] : max(offsets[t + 1] - 2, offsets[t])]
        table[t, :-1] = np.bincount(own, minlength=STYLES - 1) / max(len(own), 1)
        table[t, -1] = repeats(hashes[ends[t] : ends[t + 1]])
    return table


def triples(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each position on."""
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    code = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - STYLE_BITS)


def repeats(hashes: np.ndarray) -> float:
    return float(np.mean(hashes[1:] == hashes[:-1])) if len(hashes) > 1 else 0.0


def text_features(batches):
    """Grade, distinct word buckets and style shares of labelled texts."""
    for batch in one_by_one(batches):
        data, offsets = texts_of(batch.column("text"))
        grades = batch.column("grade").to_numpy()
        for first, last in slices(offsets):
            part, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            hashes, ends = words(part, own)
            buckets = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
            distinct = [np.unique(buckets[ends[t] : ends[t + 1]]) for t in range(last - first)]
            styles = list(style_shares(part, own, hashes, ends))
            cells = [
                pa.array(grades[first:last], pa.int32()),
                pa.array(distinct, pa.list_(pa.int32())),
                pa.array(styles, pa.list_(pa.float32())),
            ]
            yield pa.RecordBatch.from_arrays(cells, ["grade", "words", "styles"])


@dataclass
class OrdinalModel:
    """Weights of hashed words and styles, and the rising thresholds between grades."""

    buckets: np.ndarray
    word_weights: np.ndarray
    style_weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Per text and grade above the lowest, the probability of that grade or more."""
        return logistic(scores[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(
    grades: np.ndarray, word_lists: list[np.ndarray], styles: np.ndarray, least_texts: int = 8, steps: int = 300
) -> OrdinalModel:
    """Fit by proximal gradient steps with per-weight rates; a lasso penalty drops idle words.

    Only words of ``least_texts`` or more texts get a weight.
    """
    lengths = np.array([len(w) for w in word_lists])
    flat = np.concatenate(word_lists) if len(word_lists) else np.zeros(0, np.int32)
    buckets, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    common = seen >= least_texts
    place = np.cumsum(common) - 1
    text = np.repeat(np.arange(len(grades)), lengths)[common[column]]
    column, buckets = place[column[common[column]]], buckets[common]
    top = max(int(grades.max(initial=1)), 1)
    above = grades[:, None] > np.arange(top)
    spread = np.maximum(styles.std(axis=0), 1e-4)
    scaled = styles / spread
    u, v = np.zeros(len(buckets)), np.zeros(styles.shape[1], dtype=np.float32)
    share = np.clip(above.mean(axis=0), 0.01, 0.99)
    cuts = -np.log(share / (1 - share))
    squares = [np.full(a.shape, 1e-8) for a in (u, v, cuts)]
    for step in range(steps):
        scores = np.bincount(text, u[column], len(grades)) + scaled @ v
        error = (logistic(scores[:, None] - cuts) - above) / len(grades)
        pull = error.sum(axis=1)
        slopes = [np.bincount(column, pull[text], len(u)), pull.astype(np.float32) @ scaled + 1e-4 * v, -error.sum(axis=0)]
        for weights, slope, square in zip((u, v, cuts), slopes, squares, strict=True):
            square *= 0.99
            square += 0.01 * slope**2
            rate = 0.05 / (1 + step / 100) / np.sqrt(square / (1 - 0.99 ** (step + 1)) + 1e-10)
            weights -= rate * slope
            if weights is u:
                u[:] = np.sign(u) * np.maximum(np.abs(u) - rate * 4e-4, 0)
        cuts.sort()
    kept = u != 0
    return OrdinalModel(buckets[kept], u[kept], v / spread, cuts)


def train_quality(docs: DataFrame, ratings: DataFrame, sample: int = 6000) -> OrdinalModel:
    """Fit on up to ``sample`` documents with a ``grade`` in ``ratings``, spread over the doc_ids by hash."""
    rated = ratings.where("grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
    table = texts.mapInArrow(text_features, "grade int, words array<int>, styles array<float>").toArrow()
    if table.num_rows == 0:
        raise ValueError("no document has a rating")
    table = table.combine_chunks()
    styles = table.column("styles").chunk(0).flatten().to_numpy().reshape(table.num_rows, STYLES)
    lists = table.column("words").chunk(0)
    word_lists = np.split(lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:-1] - lists.offsets[0].as_py())
    return fit_ordinal(table.column("grade").to_numpy(), word_lists, styles)


def text_scores(model: OrdinalModel, table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Score of each text; nan where it has no word.  ``table`` holds a weight per word bucket."""
    n = len(offsets) - 1
    hashes, ends = words(data, offsets)
    buckets = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    weighed = np.flatnonzero(table[buckets])
    pairs = np.unique(np.searchsorted(ends, weighed, side="right") - 1 << WORD_BITS | buckets[weighed])
    scores = np.bincount(pairs >> WORD_BITS, table[pairs & (1 << WORD_BITS) - 1], n).astype(np.float64)
    sums = np.concatenate([[0.0], np.cumsum(model.style_weights[triples(data)])])
    last = np.maximum(offsets[1:] - 2, offsets[:-1])
    scores += (sums[last] - sums[offsets[:-1]]) / np.maximum(last - offsets[:-1], 1)
    same = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[: len(hashes) + 1]
    counts = np.diff(ends)
    again = same[ends[1:]] - same[np.minimum(ends[:-1] + 1, ends[1:])]
    scores += model.style_weights[-1] * again / np.maximum(counts - 1, 1)
    return np.where(counts > 0, scores, np.nan)


def grade_documents(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with expected_grade, top_probability and accepted.

    A document is accepted if it reaches the top grade with probability
    ``least`` or more.  Null and empty texts get grade 0 and are not accepted.
    Texts are scored whole, in one pass without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["expected_grade", "top_probability", "accepted"]

    def grade(batches):
        model = shared.value
        table = np.zeros(1 << WORD_BITS, dtype=np.float32)
        table[model.buckets] = model.word_weights
        for batch in one_by_one(batches):
            data, offsets = texts_of(batch.column("text"))
            scores = [
                text_scores(model, table, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for a, b in slices(offsets)
            ]
            reach = model.reach(np.concatenate(scores)) if scores else np.zeros((0, 1))
            reach = np.nan_to_num(reach, nan=0.0)
            added = [reach.sum(axis=1), reach[:, -1], reach[:, -1] >= least]
            kept = batch.drop_columns(["text"]) if "text" not in returned else batch
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, added)], [*kept.schema.names, *names])

    returned = [c for c in docs.columns if c not in names]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in returned)
    return docs.select(*[F.col(f"`{c}`") for c in returned]).mapInArrow(
        grade, f"{kinds}, expected_grade double, top_probability double, accepted boolean"
    )


def label_ratings(labels: DataFrame) -> DataFrame:
    """Reviewers' labels as grades 0 to 2: one for good prose, one for not being toxic."""
    grade = F.col("quality") + 1 - F.coalesce("toxic", F.lit(0))
    return labels.where("quality is not null").select("doc_id", grade.cast("int").alias("grade"))


def accepted_documents(docs: DataFrame, model: OrdinalModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose texts reach the top grade with probability ``least`` or more, all columns as they were."""
    plain = docs.select(*[F.col(f"`{c}`").alias("text" if c == "text" else f"kept_{i}") for i, c in enumerate(docs.columns)])
    return grade_documents(plain, model, least).where("accepted").select(plain.columns).toDF(*docs.columns)

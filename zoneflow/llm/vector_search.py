"""Exact nearest vectors by inner product, summed one term at a time.

A vector's components are its terms.  Candidates are packed into blocks that
keep, per term, a posting list of rows and weights.  A query walks its own
non-zero terms and adds each posting list, times its weight, to a dense array
of scores; the best of each block are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and of queries: bounds a task's memory at any table size.
CANDIDATES = 1024
QUERIES = 256


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) for every component x, taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """False for a null vector and for one that holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def blocks(vectors: DataFrame, size: int, prefix: str) -> DataFrame:
    """Pack (id, vector) rows into blocks of up to ``size`` rows of a partition."""
    schema = f"{prefix}_ids array<long>, {prefix}_lengths array<int>, {prefix}_values array<long>"
    names = [f"{prefix}_ids", f"{prefix}_lengths", f"{prefix}_values"]

    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                lists = part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                cells = [part.column(0).to_pylist(), lengths, lists.flatten().to_numpy(zero_copy_only=False)]
                kinds = [pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c], pa.list_(k)) for c, k in zip(cells, kinds, strict=True)], names
                )

    return vectors.mapInArrow(pack, schema)


def dense_terms(lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Rows of weights, padded with zeros where a vector is shorter than the longest."""
    table = np.zeros((len(lengths), int(lengths.max(initial=0))), dtype=np.int64)
    table[np.arange(table.shape[1]) < lengths[:, None]] = values
    return table


def postings(table: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per term, the rows that have it and their weights; a slice where every row has it."""
    found = []
    for column in np.ascontiguousarray(table.T):
        rows = np.flatnonzero(column)
        found.append((slice(None), column) if len(rows) == len(column) else (rows, column[rows]))
    return found


def best_of_block(query: np.ndarray, terms: list, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's k best candidates, ties to the smaller id."""
    scores = np.zeros(len(ids), dtype=np.int64)
    for term in np.flatnonzero(query[: len(terms)]):
        rows, weights = terms[term]
        scores[rows] += query[term] * weights
    others = np.flatnonzero(ids != own)
    if len(others) > k:
        least = np.partition(scores[others], len(others) - k)[len(others) - k]
        others = others[scores[others] >= least]
    order = np.lexsort((ids[others], -scores[others]))[:k]
    return ids[others[order]], scores[others[order]]


def search(k: int):
    """Score pairs of a query block and a candidate block."""

    def run(batches):
        for batch in batches:
            for pair in range(batch.num_rows):
                q_ids, q_lengths, q_values, c_ids, c_lengths, c_values = (
                    column[pair].values.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                terms = postings(dense_terms(c_lengths, c_values))
                found = [
                    (own, *best_of_block(query, terms, c_ids, own, k))
                    for own, query in zip(q_ids, dense_terms(q_lengths, q_values), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(q_ids, [len(ids) for _, ids, _ in found])),
                        pa.array(np.concatenate([ids for _, ids, _ in found])),
                        pa.array(np.concatenate([scores for _, _, scores in found])),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k best candidates of every query: query_id, rank, vec_id, score.

    ``vectors`` holds vec_id and embedding; ``is_query`` picks the queries among
    its rows, and every row with another id is a candidate.  Vectors that are
    null or hold null or non-finite components take no part, nor do rows without
    an id.  Shorter vectors count as padded with zeros.  Repeated candidates are
    listed as often as they occur; a repeated query is answered once, by its
    smallest vector.  Scores are exact while they fit 64 bits.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    candidates = rows.select("vec_id", scaled(F.col("embedding"), scale).alias("vector"))
    asked = rows.where(is_query).select("vec_id", scaled(F.col("embedding"), scale).alias("vector"))
    asked = asked.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    pairs = blocks(asked, QUERIES, "q").crossJoin(blocks(candidates, CANDIDATES, "c"))
    found = pairs.mapInArrow(search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

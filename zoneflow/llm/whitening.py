"""Whiten embeddings: project them on their leading principal components, each scaled to unit variance.

The covariance matrix is never built.  All that is asked of the data is its product with
a few vectors, one pass over centred rows each.  From those products, the Jacobi-Davidson
method finds the leading eigenvectors: Rayleigh-Ritz picks the best approximations in a
small search space, a correction equation, solved roughly by MINRES, says how to widen
that space, and vectors that are exact to double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import saved

#: Products spent on a correction equation at most; it needs no exact solution.
INNER_STEPS = 8
#: Rounds after which the search is given up; a few are usual.
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


# ---- eigenvectors from products alone -----------------------------------------------------


def orthonormal(vectors: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the spaces of ``against``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for basis in against:
            vectors = vectors - basis @ (basis.T @ vectors)
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    fresh = left[:, sizes > 1e-10]
    for basis in against:
        fresh = fresh - basis @ (basis.T @ fresh)
    return np.linalg.qr(fresh)[0]


def minres(apply: Product, right: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Solve one symmetric system per column, all at once, until each residual fell to a hundredth.

    Paige and Saunders' recurrences; ``apply`` multiplies column j by the matrix of system j.
    """
    size = np.linalg.norm(right, axis=0)
    whole = np.maximum(size, np.finfo(float).tiny)
    found, step, older_step = (np.zeros_like(right) for _ in range(3))
    before, now, ahead = np.zeros_like(right), right, right
    beta, old_beta, bar, epsilon, left = whole, np.ones_like(whole), 0.0, 0.0, size
    cosine, sine = -1.0, 0.0
    for k in range(steps):
        direction = ahead / beta
        ahead = apply(direction)
        if k:
            ahead = ahead - beta / old_beta * before
        alpha = (direction * ahead).sum(axis=0)
        ahead = ahead - alpha / beta * now
        before, now = now, ahead
        old_beta, beta = beta, np.maximum(np.linalg.norm(ahead, axis=0), np.finfo(float).tiny)
        old_epsilon, delta = epsilon, cosine * bar + sine * alpha
        gamma_bar, epsilon, bar = sine * bar - cosine * alpha, sine * beta, -cosine * beta
        gamma = np.maximum(np.hypot(gamma_bar, beta), np.finfo(float).tiny)
        cosine, sine = gamma_bar / gamma, beta / gamma
        older_step, step = step, (direction - old_epsilon * older_step - delta * step) / gamma
        found = found + cosine * left * step
        left = sine * left
        if (left <= 0.01 * size).all():
            break
    return found


def leading_eigenpairs(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns."""
    precise = 32 * np.finfo(float).eps * np.sqrt(width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    search = orthonormal(np.random.default_rng(1).normal(size=(width, min(2 * count, width))))
    image = product(search)
    for _ in range(MOST_ROUNDS):
        inner = search.T @ image
        ritz, turns = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turns = ritz[::-1], turns[:, ::-1]
        wanted = count - len(values)
        vectors, images = search @ turns, image @ turns
        residuals = images[:, :wanted] - vectors[:, :wanted] * ritz[:wanted]
        residuals = residuals - locked @ (locked.T @ residuals)
        top = max([*values, ritz[0], np.finfo(float).tiny])
        exact = np.linalg.norm(residuals, axis=0) <= precise * top
        # Locked from the greatest on, so none is passed over.
        done = wanted if exact.all() else int(exact.argmin())
        if search.shape[1] + len(values) == width:
            done = wanted
        locked, values = np.hstack([locked, vectors[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        open_values, residuals = ritz[done:wanted], residuals[:, done:]
        search, image = vectors[:, done:], images[:, done:]
        if search.shape[1] > 5 * count:
            search, image = search[:, : 2 * count], image[:, : 2 * count]
        near = np.hstack([locked, search[:, : len(open_values)]])

        def across(columns: np.ndarray, near=near) -> np.ndarray:
            return columns - near @ (near.T @ columns)

        def shifted(columns: np.ndarray, open_values=open_values, across=across) -> np.ndarray:
            columns = across(columns)
            return across(product(columns) - columns * open_values)

        wider = orthonormal(minres(shifted, -across(residuals)), locked, search)
        if not wider.shape[1]:
            # Corrections below rounding: any new direction will do.
            wider = orthonormal(np.random.default_rng(2).normal(size=(width, 1)), locked, search)
        search, image = np.hstack([search, wider]), np.hstack([image, product(wider)])
    raise ArithmeticError(f"no {count} exact eigenvectors after {MOST_ROUNDS} rounds")


# ---- sums over distributed rows -----------------------------------------------------------


def summed(parts: DataFrame, kind: str) -> np.ndarray:
    """The sums of rows (cell, value) by cell, in the order of the cells."""
    sums = parts.groupBy("cell").agg(F.sum("value").cast(kind).alias("value")).toArrow().sort_by("cell")
    return sums.column("value").to_numpy()


def cells(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size, dtype=np.int64)), pa.array(values.ravel())], ["cell", "value"])


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column as rows, padded with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    table = np.zeros((len(column), width), dtype=np.int64)
    table[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return table


class Centred:
    """Distinct vectors, minus their mean, as blocks of doubles that every product passes over."""

    def __init__(self, vectors: DataFrame, width: int):
        distinct = saved(vectors.select("vector").distinct())
        self.width, self.n = width, distinct.count()

        def totals(batches):
            found = np.zeros(width, dtype=np.int64)
            for batch in batches:
                found += rows_of(batch.column(0), width).sum(axis=0)
            yield cells(found)

        self.sums = summed(distinct.mapInArrow(totals, "cell long, value long"), "long")
        n, sums = self.n, self.sums

        def centre(batches):
            for batch in batches:
                # Whole numbers until the last step, so a large common offset costs no digits.
                rows = (n * rows_of(batch.column(0), width) - sums) / n
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["rows"])

        self.blocks = saved(distinct.mapInArrow(centre, "rows binary"))

    def mean(self, work: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The sum of ``work`` over all blocks, divided by the number of vectors."""
        width = self.width

        def run(batches):
            found = np.zeros(shape)
            for batch in batches:
                for data in batch.column(0):
                    found += work(np.frombuffer(data.as_buffer(), dtype=np.float64).reshape(-1, width))
            yield cells(found)

        return summed(self.blocks.mapInArrow(run, "cell long, value double"), "double").reshape(shape) / self.n

    def product(self, columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times a few vectors."""
        return self.mean(lambda rows: rows.T @ (rows @ columns), columns.shape)

    def trace(self) -> float:
        return float(self.mean(lambda rows: np.array([np.vdot(rows, rows)]), (1,))[0])


# ---- whitening ----------------------------------------------------------------------------


def whiten(vectors: DataFrame, count: int = 16) -> DataFrame:
    """Every vector's coordinates on the ``count`` leading principal components, scaled to unit variance.

    ``vectors`` holds vec_id and ``vector``, an array of whole numbers (a quantised embedding).  Each
    distinct vector counts once in the fit.  The result has one row per vector and component: vec_id,
    component (from 1, by falling variance), ``n`` vectors fitted, ``deviation`` (n squared times the squared
    distance from the mean; null beyond 64 bits), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of the fitted result is from the identity).

    Null vectors are left out and shorter ones padded with zeros.  Components without variance can't be
    scaled and are left out, so equal vectors alone, like an empty table, give an empty result.
    """
    vectors = vectors.where("vector is not null").select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    schema = vectors.select("vec_id").schema.add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    fit = Centred(vectors, width) if width else None
    trace = fit.trace() if fit else 0.0
    if not trace:
        return vectors.sparkSession.createDataFrame([], schema)
    values, components = leading_eigenpairs(fit.product, width, min(count, width))
    varied = values > 1e-12 * values[0]
    values, scaled = values[varied], components[:, varied] / np.sqrt(values[varied])
    error = float(np.abs(scaled.T @ fit.product(scaled) - np.eye(len(values))).max())
    n, sums, explained = fit.n, fit.sums, values / trace

    def project(batches):
        for batch in batches:
            gaps = n * rows_of(batch.column("vector"), width) - sums
            fits = (gaps.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            rows, many = len(gaps), len(values)
            row = np.repeat(np.arange(rows), many)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * many, n)),
                    pa.array((gaps * gaps).sum(axis=1)[row], mask=~fits[row]),
                    pa.array((gaps / n @ scaled).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * many, error)),
                ],
                schema.names,
            )

    return vectors.mapInArrow(project, schema)

"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are whole numbers (embeddings in fixed point), so that sums over any
number of rows are exact and don't depend on their order.  Spark sums products
of centred entries; only one small matrix, dimensions by dimensions, comes to
the driver.  Its eigenvectors are first found in 32 bits.  Ogita and Aishima's
iteration then corrects them by matrix products in extended precision, and
eigenvalues too close for it get a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: Steps of fixed-point numbers in one unit of an embedding.
STEPS = 64
EXACT = np.longdouble


def fixed_point(vector: Column, steps: int = STEPS) -> Column:
    """Entries as whole numbers of steps, rounded down; null if the vector is null or has null or non-finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _close_groups(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Ranges of two or more sorted values, each within ``gap`` of the next."""
    cuts = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(values)], strict=True):
        if b - a > 1:
            yield slice(a, b)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = matrix.astype(EXACT)
    scale = np.abs(a).max(initial=0) or EXACT(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(EXACT)
    one, settled = np.eye(len(a), dtype=EXACT), 4 * len(a) * np.finfo(EXACT).eps
    change, last = 1.0, np.inf
    # Each round about doubles the correct digits, until rounding stops that.
    while settled < change < last / 2:
        r = one - x.T @ x
        s = x.T @ (a @ x)
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        gap = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float))) + settled
        apart = values[None, :] - values[:, None]
        far = np.abs(apart) > gap
        step = np.where(far, (s + values[None, :] * r) / np.where(far, apart, 1), r / 2)
        x = x + x @ step
        change, last = np.abs(step).max(), change if change < 1 else np.inf
        for near in _close_groups(values, gap):
            # The other eigenvalues play no part here, so small differences show in full.
            own = x[:, near]
            small = own.T @ (a @ own) - values[near].mean() * (own.T @ own)
            size = np.abs(small).max()
            if size > settled:
                turn = np.linalg.eigh((small / size).astype(float))[1][:, ::-1]
                x[:, near] = own @ turn.astype(EXACT)
                change = max(change, np.abs(small - np.diag(np.diag(small))).max() / size)
    x = x / np.sqrt((x * x).sum(0))
    # Of the two directions, the one whose largest entry is positive.
    return values * scale, x * np.sign(x[np.abs(x).argmax(0), np.arange(len(a))])


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its whitened components."""

    n: int
    #: Whole numbers near the mean, and n times what the mean has beyond them.
    centre: np.ndarray
    beyond: np.ndarray
    #: Eigenvectors as columns, over the roots of their eigenvalues.
    directions: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.centre - self.beyond / self.n) @ self.directions


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _product_sums(vectors: DataFrame, size: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over all rows of the products of any two entries of ``change(row)``, a one put before them."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = change(_rows(batch.column(0), size))
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            value = total[np.triu_indices(len(total))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(value))), pa.array(value)], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(summed, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    value = np.array([row.value for row in sums.orderBy("place").collect()])
    width = int((np.sqrt(8 * len(value) + 1) - 1) / 2)
    out = np.zeros((width, width))
    out[np.triu_indices(width)] = value
    return out + np.triu(out, 1).T


def _usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows with the commonest number of entries (of equally common ones, the largest), and that number."""
    size = F.size("vector")
    vectors = vectors.where(F.forall("vector", lambda x: x.isNotNull()))
    common = vectors.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = common.size if common else 0
    return vectors.where(size == width), width


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all rows of (vector), arrays of whole numbers of one size; null if nothing varies.

    Components without variance are left out.
    """
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    if not sums:
        return None
    n, total = sums[0].n, [row.total for row in sums]
    centre = np.array([round(t / n) for t in total])
    beyond = np.array([t - n * int(c) for t, c in zip(total, centre, strict=True)])
    products = _product_sums(vectors, len(total), lambda rows: (rows - centre).astype(float))[1:, 1:].astype(EXACT) / n
    rest = beyond.astype(EXACT) / n
    covariance = products - np.outer(rest, rest)
    values, directions = eigenvectors(covariance)
    kept = np.flatnonzero(values > len(values) * np.finfo(float).eps * max(values[0], 0))[:components]
    if not len(kept):
        return None
    scaled = (directions[:, kept] / np.sqrt(values[kept])).astype(float)
    return Whitening(n, centre, beyond, scaled, (values[kept] / np.trace(covariance)).astype(float))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of all whitened rows differs from the identity."""
    sums = _product_sums(vectors, len(model.centre), model.apply) / model.n
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of each row of (vec_id, vector), where vectors are arrays of whole numbers.

    Returns (vec_id, component, n, deviation, whitened, explained,
    identity_error), one row a component, numbered from 1 by falling variance.
    ``n`` is the number of rows learned from, which are all that are returned:
    null vectors, those with a null in them, and those whose size isn't the
    commonest are left out.
    ``deviation`` is n * n times the squared distance from the mean, exact, or
    null beyond the range of longs.  Rows that repeat count each time.  There
    is no row if nothing varies, as in an empty table.
    """
    usable, size = _usable(vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")))
    model = fit_whitening(usable, components)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1), size)
            far = model.n * (rows - model.centre) - model.beyond
            too_far = (far.astype(float) ** 2).sum(1) >= 2**63
            parts = model.apply(rows)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts.shape[1]), pa.array(parts.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((far * far).sum(1), mask=too_far), lists], ["vec_id", "deviation", "parts"])

    rows = usable.mapInArrow(whitened, "vec_id long, deviation long, parts array<double>")
    explained = F.lit([float(x) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("parts").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(identity_error(usable, model)).alias("identity_error"),
    )

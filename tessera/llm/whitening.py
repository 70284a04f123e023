"""Whitening of embeddings: uncorrelated coordinates of equal variance.

Vectors are first put on a grid of 1/256, so that all sums over them are whole
numbers and come out the same however the table is spread over the cluster.
Spark reduces the distinct vectors to one covariance matrix.  Its eigenvectors
are found in mixed precision:

1. an ordinary solver gives them in 32-bit floats;
2. Ogita-Aishima iterations correct them with nothing but matrix products, in
   double and then in extended precision; each about doubles the digits;
3. eigenvalues too close for that form clusters, whose vectors are turned by
   solving the small eigenproblem left inside the cluster.

The matrix has one row and column for each dimension, whatever the table's
size, and is the only thing that the driver solves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import staged
from tessera.tables import read_table

GRID = 256
LARGEST = 65_536.0  # of an entry; sums of squares stay whole numbers below it
SLICE_ROWS = 16_384
MOST_STEPS = 12


@dataclass
class Whitening:
    """``axes`` has one column for each component, by falling variance."""

    n: int  # distinct vectors it was fitted to
    sums: np.ndarray  # of each dimension over them
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, points: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid points."""
        return (points - self.sums / self.n) @ (self.axes / np.sqrt(self.variances))


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One Ogita-Aishima step: better eigenvectors, their eigenvalues and the size of the correction."""
    skew = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    inner = vectors.T @ matrix @ vectors
    values = np.diag(inner) / (1 - np.diag(skew))
    unsure = 2 * (np.linalg.norm(inner - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(skew))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= unsure
    change = np.where(close, skew / 2, (inner + values * skew) / np.where(close, 1, gaps))
    vectors = vectors + vectors @ change
    for cluster in _clusters(values, unsure):
        # shifting by the cluster's centre leaves only the differences within it
        own, centre = vectors[:, cluster], values[cluster].mean()
        rest = own.T @ (matrix @ own - centre * own)
        size = np.abs(rest).max()
        if size > 0:
            turn = np.linalg.eigh(((rest + rest.T) / (2 * size)).astype(np.float64))[1]
            vectors[:, cluster] = own @ turn.astype(matrix.dtype)
    return vectors, values, float(np.abs(change).max())


def _clusters(values: np.ndarray, unsure: float) -> list[np.ndarray]:
    """Groups of eigenvalues that cannot yet be told apart."""
    order = np.argsort(values)
    parts = np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1)
    return [p for p in parts if len(p) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues by falling size and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    ``matrix`` may be given in extended precision.  The largest entry of each vector is positive.
    """
    scale = float(np.abs(matrix).max()) or 1.0
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1]
    for kind, enough in ((np.float64, 1e-7), (np.longdouble, 1e-17)):
        exact, vectors = matrix.astype(kind), vectors.astype(kind)
        for _ in range(MOST_STEPS):
            vectors, _, change = refine(exact, vectors)
            if change < enough:
                break
    vectors /= np.sqrt((vectors**2).sum(axis=0))
    values = (vectors * (exact @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return (values * scale).astype(np.float64), vectors.astype(np.float64)


def grid_points(vector: Column) -> Column:
    """``floor(256 * entry)`` of every entry; null if one is missing, not finite or beyond ``LARGEST``."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    is_sound = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))  # NaN is larger than any number
    return F.when(is_sound, F.transform(entries, lambda c: F.floor(c * GRID).cast("bigint")))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.column("x").slice(at, SLICE_ROWS)
            yield part.flatten().to_numpy().reshape(len(part), -1)


def _summed(points: DataFrame, measure, dtype) -> np.ndarray:
    """The sum over all slices of ``points`` of a small matrix; its rows are summed apart from each other."""
    kind = pa.list_(pa.from_numpy_dtype(dtype))
    schema = f"i int, part array<{'bigint' if dtype == np.int64 else 'double'}>"

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _matrices(batches):
            found = measure(x).astype(dtype)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(list(total), kind)], ["i", "part"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.stack(rows["part"].to_pylist()).astype(dtype).sum(axis=0)
        return pa.table({"i": rows["i"][:1], "part": pa.array([total], kind)})

    rows = points.mapInArrow(parts, schema).groupBy("i").applyInArrow(add, schema).collect()
    return np.array([r["part"] for r in sorted(rows)], dtype)


def _gram(centre: np.ndarray):
    """Products of the centred dimensions; whole numbers below 2**53 are exact in doubles, which multiply faster."""

    def measure(x: np.ndarray) -> np.ndarray:
        x = (x - centre).astype(np.float64)
        rows = max(1, int(2**53 // max(1.0, np.abs(x).max() ** 2)))
        return sum((x[at : at + rows].T @ x[at : at + rows]).astype(np.int64) for at in range(0, len(x), rows))

    return measure


def fit(points: DataFrame, components: int) -> Whitening | None:
    """Whitening of the distinct vectors of ``points`` (x, all of one length); None without any spread."""
    distinct = staged(points.select("x").distinct(), "distinct-points")
    n = distinct.count()
    if n < 2:
        return None
    sums = _summed(distinct, lambda x: x.sum(axis=0, keepdims=True), np.int64)[0]
    centre = np.rint(sums / n).astype(np.int64)
    products = _summed(distinct, _gram(centre), np.int64).astype(object)
    left = (sums - n * centre).astype(object)  # what rounding the centre left of the mean
    covariance = (n * products - np.outer(left, left)).astype(np.longdouble) / np.longdouble(n) ** 2
    values, vectors = eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = np.flatnonzero(values > total * len(values) * np.finfo(np.float64).eps)[:components]
    found = Whitening(n, sums, values[kept], vectors[:, kept], total)

    def spread(x: np.ndarray) -> np.ndarray:
        z = found.project(x)
        return z.T @ z

    found.identity_error = float(np.abs(_summed(distinct, spread, np.float64) / n - np.eye(len(kept))).max())
    return found


def whiten(vectors: DataFrame, components: int = 4) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` (vec_id, embedding) in whitened coordinates, and the transformation.

    Returns ``vec_id``, ``whitened`` (one number for each component) and
    ``deviation``, the exact squared distance from the mean in units of the grid
    divided by n (null where it is beyond a long).  Left out are null vectors, those with a
    null, infinite or NaN entry or one of 65,536 or more, and those whose length is not the
    commonest one (the longest of several).  Repeated vectors count once in the fit.
    Directions without spread have no component, so equal vectors or an empty table
    give an empty result.
    """
    points = staged(vectors.select("vec_id", grid_points(F.col("embedding")).alias("x")).where("x IS NOT NULL"), "points")
    commonest = points.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = commonest["length"] if commonest else 0
    points = points.where(F.size("x") == length)
    found = fit(points, components) if length else None
    kind = "struct<deviation: bigint, whitened: array<double>>"
    if found is None:
        return points.limit(0).select("vec_id", F.lit(None).cast(kind).alias("made")).select("vec_id", "made.*"), None

    def place(xs: pa.Array) -> pa.Array:
        if not len(xs):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        x = xs.flatten().to_numpy().reshape(len(xs), -1)
        away = found.n * x - found.sums
        fits = ((found.n * x.astype(np.float64) - found.sums) ** 2).sum(axis=1) < 2**63 - 2**20
        deviation = pa.array((away**2).sum(axis=1), mask=~fits)
        return pa.StructArray.from_arrays([deviation, pa.array(list(found.project(x)), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return points.select("vec_id", F.arrow_udf(place, kind)("x").alias("made")).select("vec_id", "made.*"), found


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened coordinates of all ``embeddings``, one row for each.

    ``explained`` is the component's share of the total variance, and
    ``identity_error`` how far the covariance of the whitened vectors is from the identity.
    """
    whitened, found = whiten(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]))
    shares = (found.variances / found.total_variance).tolist() if found else [0.0]
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n if found else 0).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, shares)), F.col("place")).alias("explained"),
        F.lit(found.identity_error if found else 0.0).alias("identity_error"),
    )

"""Whiten vectors by their covariance, fitting and transforming each distinct vector once.

Rows with the same rounded vector are grouped.  The covariance is a sum of matrix
products of centred vectors, one per batch, weighted by one or by how often a
vector occurs.  Each distinct vector is whitened once, and rows get theirs by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.session import ensure_checkpoint_dir

#: Scaled components are below this size, so that whole numbers hold their sums.
LARGEST = 1 << 40

_SUMS = "part int, sums binary"


def whole_vectors(vectors: DataFrame, scale: int, shift: int, id_col: str, vector_col: str) -> DataFrame:
    """Usable rows with components scaled, rounded down and shifted."""
    column = F.col(vector_col)
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double") * scale) < LARGEST))
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * scale) + shift)
    return vectors.select(F.col(id_col).alias("id"), F.when(usable & (F.size(column) > 0), whole).alias("x")).where("x IS NOT NULL")


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return np.asarray(batch[column].flatten()).reshape(-1, width)


def _summed(rows: DataFrame, of_batch, number: type, height: int, width: int) -> np.ndarray:
    """Sum over all batches of what ``of_batch`` makes of one, ``height`` rows of ``width`` numbers.

    Tasks add up their own batches; their sums meet row by row, so no task holds
    more than one row from each other task.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width), number)
        for batch in batches:
            total += of_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(height), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], names=["part", "sums"])

    def joint(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, number) for row in table["sums"].to_pylist())
        return pa.table({"part": table["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    found = rows.mapInArrow(own, _SUMS).groupBy("part").applyInArrow(joint, _SUMS).toArrow().sort_by("part")
    return np.stack([np.frombuffer(row, number) for row in found["sums"].to_pylist()])


def covariance(rows: DataFrame, column: str, centred, width: int, total: int) -> np.ndarray:
    """Covariance of vectors after ``centred`` moved their mean to 0, by weight over ``total``."""

    def product(batch: pa.RecordBatch) -> np.ndarray:
        moved = centred(_matrix(batch, column, width))
        return (moved * batch["weight"].to_numpy()[:, None]).T @ moved

    return _summed(rows.select(column, "weight"), product, np.float64, width, width) / total


def principal_axes(variance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their unit vectors, as columns; without those that are 0 but for rounding."""
    values, axes = np.linalg.eigh(variance)
    order = np.argsort(-values)[:most]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    return values[order], axes[:, order]


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000, by_count: bool = False, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each row's vector along the main axes of all, scaled to variance 1 and free of correlation.

    Components are scaled, rounded down and shifted first, so that equal vectors
    are exactly equal.  The fit weighs each distinct vector once, or with ``by_count``
    as often as it occurs.  Returns per row: ``id_col``, ``whitened`` (array, from the axis with
    the largest variance on), ``explained`` (each axis's part of the variance), ``n`` (the fit's
    total weight), ``deviation`` (squared distance from the mean, times n squared, exact; NULL
    where it exceeds a long) and ``identity_error`` (how far the covariance of the whitened
    vectors is from the identity at most).

    Vectors that are NULL, empty, or hold a component that is NULL, non-finite or 2^40 or
    more after scaling are left out, and so are those of another length than most.  Axes without variance are left
    out too; with none, ``whitened`` is empty.  Rows may repeat an id; each is returned.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = whole_vectors(vectors, scale, shift, id_col, vector_col)
    width = rows.agg(F.mode(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == width)
    # copies meet as counts, so a vector that many rows share is no burden
    distinct = rows.groupBy("x").agg((F.count("*") if by_count else F.lit(1)).cast("bigint").alias("weight")).checkpoint()
    n = distinct.agg(F.sum("weight")).first()[0]
    result = "whitened array<double>, deviation bigint, x array<bigint>, weight bigint"
    if not n:
        empty = rows.join(spark.createDataFrame([], result), "x")
        return _returned(empty, id_col, [], 0, 0.0)

    def weighed(batch: pa.RecordBatch) -> np.ndarray:
        return (_matrix(batch, "x", width) * batch["weight"].to_numpy()[:, None]).sum(axis=0, keepdims=True)

    total = _summed(distinct, weighed, np.int64, 1, width)[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - total) / n  # whole until divided

    variance = covariance(distinct, "x", centred, width, n)
    values, axes = principal_axes(variance, components)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", width)
            moved = x * n - total
            exact = (moved.astype(np.float64) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((moved**2).sum(axis=1), mask=~exact)
            white = (centred(x) @ axes) / np.sqrt(values)
            ends = pa.array(np.arange(len(x) + 1) * len(values), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, white.ravel()), deviation, batch["x"], batch["weight"]], names=["whitened", "deviation", "x", "weight"])

    white = distinct.mapInArrow(whitened, result).checkpoint()
    error = 0.0
    if len(values):
        error = float(np.abs(covariance(white, "whitened", lambda y: y, len(values), n) - np.eye(len(values))).max())
    return _returned(rows.join(white, "x"), id_col, (values / np.trace(variance)).tolist(), n, error)


def _returned(rows: DataFrame, id_col: str, explained: list[float], n: int, error: float) -> DataFrame:
    parts = F.lit(explained).cast("array<double>") if explained else F.array().cast("array<double>")
    return rows.select(F.col("id").alias(id_col), "whitened", parts.alias("explained"), F.lit(n).cast("bigint").alias("n"), "deviation", F.lit(error).alias("identity_error"))

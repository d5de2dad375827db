"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Vectors are whole numbers (``fixed_point`` turns floats into such), so counts and sums are
exact in whatever order tasks finish. Repeated vectors count once, or a text with many
copies would set the components. The scatter is summed over vectors centred before they
are multiplied; only matrices of the vectors' dimension leave the tasks.

The scatter is factored by Cholesky with pivoting, which also shows its rank. Jacobi rotations
then make the columns of the triangular factor orthogonal. Their squared norms are the
eigenvalues and the columns, normalised, the components, both to full precision also
where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import saved

COMPONENTS = 16
#: Entries beyond this are cut to it, so that sums of squares stay exact for any row.
LARGEST = 1 << 26
#: Groups in which the matrices of all tasks are added up before the last sum.
GROUPS = 64


def fixed_point(vector: Column | str, scale: int) -> Column:
    """``floor(scale * entry)`` of every entry; null for vectors that are null or hold a null, NaN or infinity."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    limited = F.transform(vector, lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    return F.when(finite, limited)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T == matrix``, one column per rank, largest pivots first.

    Rows keep their order, so the factor is triangular up to a permutation of its rows.
    """
    rest, columns = np.array(matrix, dtype=float), []
    floor = rest.diagonal().max(initial=0) * len(rest) * np.finfo(float).eps
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= floor:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
    return np.array(columns).T.reshape(len(matrix), len(columns))


def _pairings(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``size`` (even) columns, in rounds of disjoint pairs."""
    order = np.arange(size)
    for _ in range(size - 1):
        yield order[:size // 2], order[:size // 2 - 1:-1]
        order = np.concatenate([order[:1], np.roll(order[1:], 1)])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, by one-sided Jacobi rotations."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2))).T.copy()
    for _ in range(sweeps):
        largest = 0.0
        for p, q in _pairings(len(columns)):
            a, b = columns[p], columns[q]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            size = np.sqrt(aa * bb)
            turn = np.abs(ab) > 1e-16 * size
            largest = max(largest, float(np.max(np.abs(ab[turn]) / size[turn], initial=0)))
            half = np.where(turn, (bb - aa) / np.where(turn, 2 * ab, 1), 1)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[p] = cosine[:, None] * a - sine[:, None] * b
            columns[q] = sine[:, None] * a + cosine[:, None] * b
        if largest < 1e-15 * len(columns):
            break
    return columns.T[:, :factor.shape[1]]


def principal_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance matrix, falling, and its unit eigenvectors as columns; zero ones are left out."""
    columns = orthogonal_columns(pivoted_cholesky(matrix))
    values = np.einsum("ij,ij->j", columns, columns)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers; entries that a shorter one lacks are zero."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return flat.reshape(len(vectors), size)
    out = np.zeros((len(vectors), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def _scatter(vectors: DataFrame, size: int, transformed: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of ``outer(y, y)`` over all vectors, ``y`` being the transformed vector of ``width`` entries."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = transformed(_matrix(batch.column(0), size))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * width)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])
    parts = vectors.mapInArrow(of_task, "part binary").repartition(GROUPS).mapInArrow(added, "part binary")
    # One matrix of fixed size from each group.
    return sum(np.frombuffer(r["part"]) for r in parts.collect()).reshape(width, width)


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: the vector's place on that component, in standard deviations.

    ``vector_col`` holds whole numbers; rows where it is null or holds a null are left out.
    A vector shorter than the longest counts as filled up with zeros. Columns: the id, ``component`` (from 1,
    by falling variance), ``n`` (distinct vectors), ``deviation`` (the exact sum over all
    dimensions of ``(n * x - sum of x) ** 2``), ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error``, by how much the covariance of the whitened distinct
    vectors differs from the identity at most. There are as many components as the vectors
    have independent directions, ``components`` at most: none for an empty table or when all
    vectors are equal. Other columns are ignored.
    """
    spark, kind = embeddings.sparkSession, embeddings.schema[id_col].dataType.simpleString()
    vectors = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("x")).filter(
        "x IS NOT NULL AND forall(x, c -> c IS NOT NULL)")
    distinct = saved(vectors.select("x").distinct(), "whitening")
    result = f"id {kind}, component int, n bigint, squares bigint, cross decimal(38,0), whitened double, explained double"

    # One row per dimension.
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).collect()
    n, size = distinct.count(), len(sums)
    total = [int(r["sum"]) for r in sorted(sums, key=lambda r: r["pos"])]
    middle = np.array([s // n for s in total], dtype=np.int64)
    # The mean is the whole number ``middle`` plus ``over / n``; both parts are exact.
    over = np.array([s % n for s in total], dtype=np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - over / n

    covariance = _scatter(distinct, size, centred, size) / n if size else np.zeros((0, 0))
    values, directions = principal_components(covariance)
    share, width = values / covariance.trace(), min(components, len(values))
    whitening = directions[:, :width] / np.sqrt(values[:width])
    error = 0.0
    if width:
        spread = _scatter(distinct, size, lambda x: centred(x) @ whitening, width) / n
        error = float(np.abs(spread - np.eye(width)).max())
    constant = sum(int(o) ** 2 for o in over)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            near = x - middle
            rows = np.repeat(np.arange(len(x)), width)
            squares = np.einsum("ij,ij->i", near, near)
            # ``over`` is cut in two, so that no product leaves 64 bits.
            high, low = near @ (over >> 24), near @ (over & 0xFFFFFF)
            cross = pa.array([(int(h) << 24) + int(v) for h, v in zip(high, low)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(squares[rows]), cross.take(pa.array(rows)),
                 pa.array((centred(x) @ whitening).ravel()), pa.array(np.tile(share[:width], len(x)))],
                [c.split()[0] for c in result.split(", ")])

    if not width:
        return spark.createDataFrame([], f"{id_col} {kind}, component int, n bigint, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double")
    count = F.lit(n).cast("decimal(19,0)")
    deviation = count * (count * F.col("squares") - 2 * F.col("cross")) + F.lit(constant).cast("decimal(38,0)")
    return vectors.mapInArrow(placed, result).select(
        F.col("id").alias(id_col), "component", "n", deviation.cast("decimal(38,0)").alias("deviation"), "whitened",
        "explained", F.lit(error).alias("identity_error"))

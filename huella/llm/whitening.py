"""Whitening embeddings: uncorrelated components of equal variance, largest first.

Spark sums up the vectors and their centred products; what is left is one matrix, as
wide as a vector is long. A Cholesky factorisation that takes the largest remaining
variance first gives a triangular factor, and rotating pairs of its columns until all
are at right angles gives the components: the columns' lengths are the roots of the
eigenvalues, their directions the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors whose products are summed up at once.
BLOCK = 4096
#: Components from this size on are not summed up exactly and don't take part.
_LARGEST = float(1 << 40)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, rows in the matrix's order; pivots in order of size
    make it triangular. It has a column for each independent dimension."""
    rest = matrix.astype(float)
    floor = np.trace(rest) * len(rest) * np.finfo(float).eps
    columns = []
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= floor:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot] = rest[:, pivot] = 0
    return np.array(columns).T.reshape(len(rest), len(columns))


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero of a covariance matrix, falling, and their unit vectors as
    columns, by one-sided Jacobi rotations of its triangular factor."""
    factor = pivoted_cholesky(matrix)
    width = factor.shape[1]
    order = np.arange(width + width % 2)  # an odd one out rests in each turn
    for _ in range(60):
        largest = 0.0
        for _ in range(len(order) - 1):
            one, other = order[:len(order) // 2], order[len(order) // 2:][::-1]
            pairs = (one < width) & (other < width)
            a, b = factor[:, one[pairs]], factor[:, other[pairs]]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            largest = max(largest, float((np.abs(ab) / np.sqrt(aa * bb)).max(initial=0)))
            apart = np.where(aa >= bb, 1, -1)
            turn = np.where(ab == 0, 0, 0.5 * np.arctan2(2 * ab * apart, np.abs(aa - bb)))
            factor[:, one[pairs]] = a * np.cos(turn) + b * np.sin(turn)
            factor[:, other[pairs]] = b * np.cos(turn) - a * np.sin(turn)
            order = np.concatenate((order[:1], np.roll(order[1:], 1)))
        if largest < 1e-15 * max(width, 1):
            break
    values = (factor * factor).sum(axis=0)
    falling = np.argsort(-values, kind="stable")
    return values[falling], factor[:, falling] / np.sqrt(values[falling])


def _whole_numbers(vectors: pa.Array, scale: int, shift: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows of a batch that hold a usable vector, their vectors as whole numbers (one after
    the other) and the commonest length."""
    sizes = np.nan_to_num(np.asarray(vectors.value_lengths().to_numpy(zero_copy_only=False),
                                     dtype=float)).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.floor(values * scale) + shift
        usable = np.abs(whole) < _LARGEST  # neither null, nor infinite, nor beyond exact numbers
    broken = np.concatenate(([0], np.cumsum(~usable)))
    ends = np.cumsum(sizes)
    good = (sizes > 0) & (broken[ends] == broken[ends - sizes])
    return good, np.where(np.repeat(good, sizes), whole, 0), sizes


def _blocks(batches: Iterator[pa.RecordBatch], width: int | None, scale: int,
            shift: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(ids, matrix of whole numbers) for the vectors with ``width`` components, or for
    those of each width."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            ids, vectors = batch.slice(start, BLOCK).columns
            good, values, sizes = _whole_numbers(vectors, scale, shift)
            begins = np.cumsum(sizes) - sizes
            for size in [width] if width else np.unique(sizes[good]).tolist():
                chosen = np.flatnonzero(good & (sizes == size))
                if len(chosen):
                    yield ids.take(pa.array(chosen)), values[begins[chosen][:, None] + np.arange(size)]


def _sums(rows: DataFrame, blocks: Callable, arrays_of: Callable[[np.ndarray], np.ndarray],
          kind: str = "double") -> dict[int, np.ndarray]:
    """Sums over all blocks of the array of numbers of a ``kind`` (long ones are summed up
    exactly) that ``arrays_of`` gives for each, by the width of the vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, matrix in blocks(batches):
            totals[matrix.shape[1]] = totals.get(matrix.shape[1], 0) + arrays_of(matrix)
        for width, total in totals.items():
            row, column = np.indices(total.shape, dtype=np.int32).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, width, dtype=np.int32)), pa.array(row),
                 pa.array(column), pa.array(total.ravel())], ["width", "row", "column", "value"])

    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else "value")
    found = rows.mapInArrow(add, "width int, row int, column int, value " + kind).groupBy(
        "width", "row", "column").agg(total.alias("value")).toPandas()
    return {width: own.pivot(index="row", columns="column", values="value").to_numpy()
            for width, own in found.groupby("width")}


def whitened(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000,
             id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Every vector on the first ``components`` principal axes, each scaled to variance 1:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Components are whole numbers, ``floor(scale * c) + shift``. ``n`` vectors take part;
    ``deviation`` is the sum over dimensions of ``(n * x - sum of all x)`` squared, null where
    a long can't hold it. ``explained`` is the component's share of all variance and
    ``identity_error`` the largest difference between the covariance of the whitened vectors
    and the identity matrix.

    Vectors that are null or empty, or hold null, non-finite or enormous (2^40 and more)
    components, take no part, nor do those of another length than most (of equally common
    ones the longest counts). Rows are taken as they come: repeated ids and rows without an id
    all count. There are fewer components where vectors vary in fewer dimensions, and no
    rows where all vectors are equal.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    blocks = partial(_blocks, width=None, scale=scale, shift=shift)

    def count(matrix: np.ndarray) -> np.ndarray:
        whole = matrix.astype(np.int64)
        return np.stack((whole.sum(axis=0), np.full(matrix.shape[1], len(matrix))))

    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    found = _sums(rows, blocks, count, "long")
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    width = int(max(found, key=lambda size: (found[size][1, 0], size)))
    blocks = partial(blocks, width=width)
    n = int(found[width][1, 0])
    sums = [int(s) for s in found[width][0]]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=float)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]  # n times the mean, centred

    scatter = _sums(rows, blocks, lambda m: (m - centre).T @ (m - centre))[width]
    mean = np.array([r / n for r in rest])
    covariance = scatter / n - np.outer(mean, mean)
    values, axes = principal_axes(covariance)
    values, axes = values[:components], axes[:, :components]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    explained = values / np.trace(covariance)
    turn = axes / np.sqrt(values)

    def project(matrix: np.ndarray) -> np.ndarray:
        return (matrix - centre - mean) @ turn

    spread = _sums(rows, blocks, lambda m: project(m).T @ project(m))[width] / n
    error = float(np.abs(spread - np.eye(len(values))).max())
    offsets = np.array(rest, dtype=object)

    def deviations(matrix: np.ndarray) -> pa.Array:
        centred = matrix - centre
        most = n * (np.abs(centred).max() + 1)
        if most * most * width < 2.0 ** 62:
            apart = n * centred.astype(np.int64) - offsets.astype(np.int64)
            return pa.array((apart * apart).sum(axis=1))
        exact = ((n * np.frompyfunc(int, 1, 1)(centred) - offsets) ** 2).sum(axis=1)
        return pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = len(values)
        for ids, matrix in blocks(batches):
            each = pa.array(np.repeat(np.arange(len(matrix)), kinds))
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                ids.take(each), pa.array(np.tile(np.arange(1, kinds + 1, dtype=np.int32), len(matrix))),
                pa.array(np.full(size, n)), deviations(matrix).take(each),
                pa.array(project(matrix).ravel()), pa.array(np.tile(explained, len(matrix))),
                pa.array(np.full(size, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whiten, schema)

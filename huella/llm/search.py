"""Exact search for the vectors with the highest inner products.

Vectors are kept in blocks, each with a vector-approximation file: one byte per
component that names the cell it lies in. For every query a scan of the cells
gives an upper bound of each score; exact vectors are then read in the order of
their bounds until the k-th best score found is above every bound that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huella.llm.tables import map_tasks, one_per_id, stored

#: Vectors in a block of the file, and queries that are compared with it at once.
BLOCK, QUERIES = 8192, 2048
#: Components, at most, of the vectors (or queries) that one task holds at a time, about.
PART = 1 << 25
_CELLS = 255


def _blocks(size: int, cells: bool):
    """Packs (id, components) rows into blocks of up to ``size``, one dimension each."""
    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        waiting: dict[int, list] = {}

        def block(dimension: int) -> tuple:
            ids, vectors = zip(*waiting.pop(dimension), strict=True)
            exact = np.array(vectors, dtype=np.int64).reshape(len(ids), dimension)
            low = exact.min(axis=0)
            width = np.maximum(exact.max(axis=0) - low, 1) / _CELLS
            near = np.rint((exact - low) / width).astype(np.uint8) if cells else np.empty(0)
            kind = np.result_type(*map(np.min_scalar_type, (exact.min(), exact.max())), np.int8)
            kind = kind if kind.kind == "i" else np.dtype(np.int64)
            return (dimension, np.array(ids, dtype=np.int64).tobytes(), kind.str,
                    exact.astype(kind).tobytes(), near.tobytes(), low.astype(float).tobytes(),
                    width.tobytes())

        for number, components in rows:
            values = np.floor(np.array(components, dtype=float) * 256)
            if np.isfinite(values).all():
                own = waiting.setdefault(len(values), [])
                own.append((number, values.astype(np.int64)))
                if len(own) == size:
                    yield block(len(values))
        for dimension in list(waiting):
            yield block(dimension)
    return pack


_BLOCK_SCHEMA = ("dimension int, ids binary, kind string, exact binary, cells binary, low binary, "
                 "width binary")


def _vectors(block: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(block["ids"], dtype=np.int64)
    return ids, np.frombuffer(block["exact"], dtype=block["kind"]).reshape(len(ids), -1)


def _improve(found: list[list], queries: tuple[np.ndarray, np.ndarray], block: dict, k: int) -> None:
    """Let the vectors of a block into ``found``: the k best (-score, id) of each query."""
    query_ids, wanted = queries
    ids, exact = _vectors(block)
    cells = np.frombuffer(block["cells"], dtype=np.uint8).reshape(exact.shape).astype(float)
    low, width = np.frombuffer(block["low"]), np.frombuffer(block["width"])
    scaled = wanted * width
    # A component is at most half a cell from the point its byte stands for.
    slack = np.abs(scaled).sum(axis=1) * 0.5 * (1 + 1e-6) + 1
    bounds = scaled @ cells.T + (wanted @ low + slack)[:, None]
    for i, (query, vector, bound, margin) in enumerate(
            zip(query_ids, wanted, bounds, slack, strict=True)):
        best = found[i]
        if len(best) == k:
            certain = -best[-1][0]
        elif len(ids) > k:
            certain = np.partition(bound, -k - 1)[-k - 1] - 2 * margin
        else:
            certain = -np.inf
        order = np.flatnonzero((bound >= certain) & (ids != query))
        order = order[np.argsort(-bound[order], kind="stable")]
        for start in range(0, len(order), 4 * k):
            if len(best) == k and -best[-1][0] > bound[order[start]]:
                break
            read = order[start:start + 4 * k]
            scores = exact[read].astype(np.int64) @ vector
            best = sorted([*best, *zip((-scores).tolist(), ids[read].tolist(), strict=True)])[:k]
        found[i] = best


def _best(k: int):
    """The k best of some vectors for each of some queries: (query_id, vec_id, score)."""
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        for number in range(queries.num_rows):
            ids, wanted = _vectors(queries.slice(number, 1).to_pylist()[0])
            found: list[list] = [[] for _ in ids]
            for place in range(vectors.num_rows):
                _improve(found, (ids, wanted.astype(np.int64)),
                         vectors.slice(place, 1).to_pylist()[0], k)
            rows += [(query, vector, -score) for query, best in zip(ids.tolist(), found, strict=True)
                     for score, vector in best]
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))
    return compare


def _parts(blocks: DataFrame) -> int:
    """Parts of about ``PART`` components that ``blocks`` are dealt into."""
    held = blocks.agg(F.sum(F.col("dimension") * F.length("ids") / 8)).first()[0]
    return 1 + int((held or 0) / PART)


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest
    score: ``query_id, rank, vec_id, score``.

    The score is the inner product of ``floor(256 * x)`` over all components x;
    ties go to the smaller id and a query is no candidate for itself. Vectors that
    are null or empty, or hold null or non-finite components, take no part; vectors
    of different dimension are not compared; rows that repeat an id are one vector,
    the least. Queries with no candidate give no row.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("long").alias("id"),
                         F.col(vector_column).cast("array<double>").alias("vector"))
        return one_per_id(rows, "id").filter(
            "size(vector) > 0 and not exists(vector, x -> x is null)")

    file = stored(map_tasks(usable(vectors), _blocks(BLOCK, True), _BLOCK_SCHEMA), "cells")
    asked = stored(map_tasks(usable(queries), _blocks(QUERIES, False), _BLOCK_SCHEMA), "queries")
    # Every part of the queries meets every part of the vectors in a group of its own. Both
    # have a bounded size, so more rows make more groups and never larger ones.
    asked_parts = _parts(asked)
    file_parts = max(_parts(file), 2 * vectors.sparkSession.sparkContext.defaultParallelism)

    def dealt(blocks: DataFrame, own: str, parts: int, other: str, others: int):
        return blocks.withColumns({
            own: F.pmod(F.hash("ids"), F.lit(parts)),
            other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}).groupBy(
            "dimension", "asked_part", "file_part")

    found = dealt(asked, "asked_part", asked_parts, "file_part", file_parts).cogroup(
        dealt(file, "file_part", file_parts, "asked_part", asked_parts)).applyInArrow(
        _best(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Ordered limits: top-k reports and the longest series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by ``tie_keys`` ascending.

    Planned as TakeOrderedAndProject: each task keeps its own top ``k``.
    """
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(c).asc() for c in tie_keys]).limit(k)


def rank_top(df: DataFrame, metric: str, k: int, tie_keys: Sequence[str],
             rank: str = "rango") -> DataFrame:
    """Like :func:`top_k`, with a 1-based rank column."""
    order = [F.col(metric).desc_nulls_last(), *[F.col(c).asc() for c in tie_keys]]
    w = Window.orderBy(*order)
    return top_k(df, metric, k, tie_keys).withColumn(rank, F.row_number().over(w))

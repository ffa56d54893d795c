"""Deduplication: distinct members, first row per key, first row per grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct candidate dimension rows (partial aggregation before the shuffle)."""
    return df.select(*cols).distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key in ``order``.

    For dimension-sized inputs. Spark plans this as a window group limit,
    so each key's rows are cut to one before the sort completes.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))


def first_per_grain(df: DataFrame, grain: Sequence[str], order: Sequence[str],
                    payload: Sequence[str], measure: str | None = None) -> DataFrame:
    """One row per grain: the payload of the row first in ``order``.

    Implemented as an aggregate of ``min(struct(order, payload))`` rather
    than a window, so every map task reduces its rows to one per grain
    before the shuffle: a grain holding a large share of the rows (a hot
    asset restated in every delivery) never lands whole in one task.

    Also returns ``_rows`` (rows offered for the grain) and, when
    ``measure`` is given, ``_measure_total`` (its sum over all those rows),
    from which collisions and the tonnes they carried follow.
    """
    pick = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    aggs = [pick.alias("_first"), F.count(F.lit(1)).alias("_rows")]
    if measure is not None:
        aggs.append(F.sum(measure).alias("_measure_total"))
    out = df.groupBy(*grain).agg(*aggs)
    extra = ["_rows"] + (["_measure_total"] if measure is not None else [])
    return out.select(*grain, *[F.col(f"_first.{c}").alias(c) for c in payload], *extra)

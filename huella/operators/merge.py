"""Merging members into stored dimensions and assigning surrogate keys.

Plain Parquet has no MERGE, so a merge computes the whole new dimension as
a DataFrame; :mod:`huella.sources.sinks` writes it as a new table version.
Dimensions are small (bounded by boundary files, crosswalks and the
calendar), so the key assignment's single ordered window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def assign_surrogate_keys(new: DataFrame, keys: Sequence[str], sk: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """Give each member an integer key, keeping the keys of stored members.

    New members are numbered after the largest stored key, in natural-key
    order, so the numbering does not depend on partitioning.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    if existing is None:
        w = Window.orderBy(*order)
        return new.select(F.row_number().over(w).cast("int").alias(sk), *new.columns)
    stored = existing.select(sk, *keys)
    matched = new.join(stored, list(keys), "left")
    base = existing.agg(F.max(sk)).first()[0] or 0
    fresh = matched.filter(F.col(sk).isNull()).drop(sk)
    w = Window.orderBy(*order)
    fresh = fresh.select((F.lit(base) + F.row_number().over(w)).cast("int").alias(sk),
                         *new.columns)
    kept = matched.filter(F.col(sk).isNotNull()).select(sk, *new.columns)
    return kept.unionByName(fresh)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], sk: str) -> DataFrame:
    """Type-1 merge: matched members take the source's attributes and keep
    their key; unmatched source members are inserted with new keys; stored
    members absent from the source stay as they are. Keys compare null-safe,
    and a matched marker (not key nullness) decides, so nulls can overwrite."""
    attrs = [c for c in source.columns if c not in keys]
    src = source.withColumn("_in_source", F.lit(True)).alias("s")
    tgt = target.alias("t")
    joined = tgt.join(src, _null_safe_on(tgt, src, keys), "full_outer")
    matched = F.col("s._in_source").isNotNull()
    updated = joined.filter(F.col(f"t.{sk}").isNotNull()).select(
        F.col(f"t.{sk}").alias(sk),
        *[F.col(f"t.{k}").alias(k) for k in keys],
        *[F.when(matched, F.col(f"s.{a}")).otherwise(F.col(f"t.{a}")).alias(a)
          for a in attrs])
    inserted = joined.filter(F.col(f"t.{sk}").isNull()).select(
        *[F.col(f"s.{c}").alias(c) for c in source.columns])
    return updated.unionByName(assign_surrogate_keys(inserted, keys, sk, existing=target))


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str],
                     sk: str) -> DataFrame:
    """Insert source members whose key is not stored; stored members never change."""
    fresh = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(assign_surrogate_keys(fresh, keys, sk, existing=target))

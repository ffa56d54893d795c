"""Lookups from fact rows into small, bounded tables.

Lookup tables here come from the sector crosswalk, the unit crosswalk, the
calendar and the boundary file: their size does not grow with the facts.
Each is counted once before it is broadcast; above the limit the join is
left to the planner (a shuffle join, with adaptive execution).
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huella.functions.text import clean_key, strip

# Largest lookup table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


_CHECKED: "weakref.WeakKeyDictionary[DataFrame, DataFrame]" = weakref.WeakKeyDictionary()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Above the limit the planner picks the join (a shuffle join under
    adaptive execution), so a lookup that outgrows memory still runs. The
    count runs once per DataFrame object; callers pass dimension-sized,
    usually checkpointed, tables.
    """
    if max_rows != BROADCAST_MAX_ROWS:
        return F.broadcast(df) if df.count() <= max_rows else df
    if df not in _CHECKED:
        _CHECKED[df] = F.broadcast(df) if df.count() <= max_rows else df
    return _CHECKED[df]


def lookup_key(df: DataFrame, dim: DataFrame, code_col: str, dim_code: str, sk: str,
               out: str | None = None) -> DataFrame:
    """Trimmed, case-sensitive code to surrogate key; unmatched rows get null.

    Blank codes never match. When several members trim to one code the
    largest key wins.
    """
    table = (dim.select(strip(F.col(dim_code)).alias("_code"), F.col(sk))
                .filter(F.col("_code") != "")
                .groupBy("_code").agg(F.max(sk).alias(out or sk)))
    return (df.withColumn("_code", strip(F.col(code_col)))
              .join(bounded_broadcast(table), "_code", "left").drop("_code"))


class SectorResolver:
    """Crosswalk from source sector names to unified sector members.

    Matching compares stripped, lower-cased names (null read as blank)
    against crosswalk rows of the row's source classification, in three
    tiers:

    1. a row with the same sector and subsector (largest ``map_order``);
    2. a row with the same sector and a blank subsector (largest ``map_order``);
    3. the row of that sector with the smallest ``map_order``.

    The first tier that has a crosswalk row decides. The chosen row's unified
    names select a member of the sector dimension (stripped, case-sensitive),
    falling back to the member with a blank subsector. All classifications
    resolve through two small tables -- one keyed by (classification, sector,
    subsector), one by (classification, sector) -- so resolving a fact row
    costs two broadcast lookups.
    """

    def __init__(self, crosswalk: DataFrame, dim_sector: DataFrame,
                 materialize=lambda df: df):
        rows = crosswalk.select(
            F.col("clasificacion_origen").alias("_o"),
            clean_key("sector_original", "lower").alias("_s"),
            clean_key("subsector_original", "lower").alias("_ss"),
            F.struct(strip(F.col("sector_unificado")).alias("us"),
                     clean_key("subsector_unificado").alias("uss")).alias("u"),
            F.col("map_order"))
        members = (dim_sector.groupBy(
                       F.col("clasificacion_origen").alias("_o"),
                       strip(F.col("sector")).alias("us"),
                       clean_key("subsector").alias("uss"))
                   .agg(F.max_by(F.struct("sector", "subsector"), "sector_sk").alias("m")))
        exact = members.select("_o", "us", "uss", F.col("m").alias("_m1"))
        blank = members.filter(F.col("uss") == "").select("_o", "us", F.col("m").alias("_m2"))

        def to_member(chosen: DataFrame, key: list[str], names: tuple[str, ...]) -> DataFrame:
            out = (chosen.select(*key, "_tier", "u.us", "u.uss")
                   .join(exact, ["_o", "us", "uss"], "left")
                   .join(blank, ["_o", "us"], "left"))
            m = F.coalesce(F.col("_m1"), F.col("_m2"))
            tier, sector, subsector = names
            return out.select(*key, F.when(m.isNotNull(), F.col("_tier")).alias(tier),
                              m.getField("sector").alias(sector),
                              m.getField("subsector").alias(subsector))

        tier1 = (rows.groupBy("_o", "_s", "_ss")
                 .agg(F.max_by("u", "map_order").alias("u"))
                 .select("_o", "_s", "_ss", F.lit(1).alias("_tier"), "u"))
        by_sector = (rows.groupBy("_o", "_s").agg(
            F.max_by(F.when(F.col("_ss") == "", F.col("u")),
                     F.when(F.col("_ss") == "", F.col("map_order"))).alias("u2"),
            F.min_by("u", "map_order").alias("u3")))
        by_sector = by_sector.select(
            "_o", "_s", F.when(F.col("u2").isNotNull(), F.lit(2)).otherwise(F.lit(3)).alias("_tier"),
            F.coalesce("u2", "u3").alias("u"))
        self.by_pair = bounded_broadcast(materialize(
            to_member(tier1, ["_o", "_s", "_ss"], ("_t1", "_sec1", "_sub1"))
            .withColumn("_c1", F.lit(True))))
        self.by_sector = bounded_broadcast(materialize(
            to_member(by_sector, ["_o", "_s"], ("_t2", "_sec2", "_sub2"))))

    def resolve(self, df: DataFrame, origin: str, sector: Column, subsector: Column,
                prefix: str = "") -> DataFrame:
        """Add ``{prefix}tier``, ``{prefix}sector`` and ``{prefix}subsector`` for
        names of the ``origin`` classification; all null when nothing matches."""
        out = (df.select("*", F.lit(origin).alias("_o"), clean_key(sector, "lower").alias("_s"),
                         clean_key(subsector, "lower").alias("_ss"))
                 .join(self.by_pair, ["_o", "_s", "_ss"], "left")
                 .join(self.by_sector, ["_o", "_s"], "left"))
        first = F.col("_c1").isNotNull()
        return out.select(
            *df.columns,
            F.when(first, F.col("_t1")).otherwise(F.col("_t2")).alias(f"{prefix}tier"),
            F.when(first, F.col("_sec1")).otherwise(F.col("_sec2")).alias(f"{prefix}sector"),
            F.when(first, F.col("_sub1")).otherwise(F.col("_sub2")).alias(f"{prefix}subsector"))


def code_set(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null codes of a small table, as a one-column lookup."""
    return df.select(F.col(col).alias("_member")).filter(F.col("_member").isNotNull()).distinct()


def has_member(df: DataFrame, codes: DataFrame, code: Column, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``code`` is one of ``codes`` (broadcast)."""
    table = codes.select(F.col("_member"), F.lit(True).alias("_found"))
    out = (df.select("*", code.alias("_probe"))
             .join(bounded_broadcast(table), F.col("_probe") == F.col("_member"), "left"))
    return out.select(*df.columns, F.coalesce(F.col("_found"), F.lit(False)).alias(flag))


def rank_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Row number of each row inside its key, in ``order`` (1 = first)."""
    return df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))

"""Nearest district of a point: within its province, or over the whole country.

The district list comes from the boundary file, whose size is fixed (one
row per district) and is checked before broadcast. Each point is compared
with its candidates inside one expression -- ``array_min`` over a
``transform`` of distances -- so the fact rows are never shuffled for the
spatial lookup and no point-district pairs are emitted as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huella.functions.geo import district_province, source_province
from huella.operators.lookups import bounded_broadcast

# Districts, at most, that travel to the points at once.
DISTRICTS_AT_ONCE = 200_000


def province_candidates(districts: DataFrame) -> DataFrame:
    """One row per province: its districts as an array sorted by code.

    ``districts`` has ``codigo_ubigeo``, ``lat`` and ``lon`` (the stored
    6-decimal point).
    """
    cand = F.struct(F.col("codigo_ubigeo").alias("code"),
                    F.col("lat").cast("double").alias("lat"),
                    F.col("lon").cast("double").alias("lon"))
    return (districts.select(district_province("codigo_ubigeo").alias("_province"), cand.alias("c"))
            .groupBy("_province").agg(F.array_sort(F.collect_list("c")).alias("_cands")))


def _distance(c: Column, lat: Column, lon: Column) -> Column:
    return (lat - c["lat"]) * (lat - c["lat"]) + (lon - c["lon"]) * (lon - c["lon"])


def _argmin(cands: Column, lat: Column, lon: Column) -> Column:
    """Distance and code of the candidate nearest to (lat, lon); ties go to the smallest code."""
    return F.array_min(F.transform(cands, lambda c: F.struct(
        _distance(c, lat, lon).alias("d"), c["code"].alias("code"))))


def _nearest_code(cands: Column, lat: Column, lon: Column) -> Column:
    """Code of the nearest of a few candidates, which are sorted by code.

    The distances are plain numbers, which costs less than a struct for each. A candidate
    without a point comes before all others, as it does in :func:`_argmin`.
    """
    distances = F.transform(cands, lambda c: F.coalesce(_distance(c, lat, lon), F.lit(-1.0)))
    place = F.transform(F.array(distances), lambda d: F.array_position(d, F.array_min(d)).cast("int"))
    return F.element_at(cands, place[0])["code"]


def nearest_in_province(df: DataFrame, candidates: DataFrame, geometry_ref: str,
                        lat: str, lon: str, out: str, national_code: str) -> DataFrame:
    """Add ``out``: the nearest district of the point's own province.

    A null, blank or unknown province gives ``national_code``; a missing or
    zero coordinate gives the province's district with the smallest code.
    Districts of other provinces are never chosen, even when nearer.
    """
    table = bounded_broadcast(candidates)
    la, lo = F.col(lat), F.col(lon)
    no_point = la.isNull() | lo.isNull() | (la == 0) | (lo == 0)
    joined = (df.select("*", source_province(F.col(geometry_ref)).alias("_province"))
                .join(table, "_province", "left"))
    code = (F.when(F.col("_cands").isNull(), F.lit(national_code))
             .when(no_point, F.col("_cands")[0]["code"])
             .otherwise(_nearest_code(F.col("_cands"), la, lo)))
    return joined.select(*df.columns, code.alias(out))


def nearest_overall(points: DataFrame, districts: DataFrame, lat: str = "lat",
                    lon: str = "lon", at_once: int = DISTRICTS_AT_ONCE) -> DataFrame:
    """Add ``codigo_ubigeo`` and ``distance_sq``: the nearest of all districts.

    Districts travel as an array in a one-row broadcast table joined on a
    constant, so each point is one row and its minimum is computed in place.
    More than ``at_once`` of them travel in several such tables, one after
    another, and each point keeps the best so far.
    """
    cand = F.struct(F.col("codigo_ubigeo").alias("code"),
                    F.col("lat").cast("double").alias("lat"),
                    F.col("lon").cast("double").alias("lon"))
    parts = max(1, -(-districts.count() // at_once))
    found = points.withColumns({"_one": F.lit(1),
                                "_best": F.lit(None).cast("struct<d:double,code:string>")})
    for part in range(parts):
        table = (districts.filter(F.pmod(F.hash("codigo_ubigeo"), F.lit(parts)) == part)
                 .agg(F.array_sort(F.collect_list(cand)).alias("_cands")).withColumn("_one", F.lit(1)))
        best = _argmin(F.col("_cands"), F.col(lat), F.col(lon))
        found = found.join(F.broadcast(table), "_one").withColumn(
            "_best", F.least("_best", best) if part else best).drop("_cands")
    return found.select(*points.columns,
                        F.col("_best.code").alias("codigo_ubigeo"),
                        F.col("_best.d").alias("distance_sq"))

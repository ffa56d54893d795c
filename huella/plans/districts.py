"""What the located emissions say about districts: national inventories spread over them,
and areas that emit more or less than the rest of the country.

Both start from the summed emissions fact. The boundary file bounds the number of
districts, so tables of them, and of close pairs, are small whatever the facts hold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huella import constants as K
from huella.operators.lookups import bounded_broadcast

EARTH_RADIUS_KM = 6371
#: Scores beyond this are significant at the five per cent level.
SIGNIFICANT = 1.96


def district_inventory(summed: DataFrame) -> DataFrame:
    """National totals per source, year, sector and gas, divided among districts.

    A district's part is its share of the Climate Trace tonnes of that sector and gas, over
    all periods; districts without tonnes above zero have none. Where no district has, the
    total stays whole at the national member.
    """
    tonnes = F.sum("cantidad_emisiones_co2eq")
    totals = summed.filter("fuente_datos_codigo <> 'CT'").groupBy(
        "fuente_datos_codigo", "anio", "sector", "gas_codigo").agg(tonnes.cast("double").alias("_total"))
    weights = summed.filter((F.col("fuente_datos_codigo") == "CT")
                            & (F.col("codigo_ubigeo") != K.NATIONAL_MEMBER[0])).groupBy(
        "sector", "gas_codigo", "codigo_ubigeo").agg(tonnes.alias("_w")).filter("_w > 0")
    sums = weights.groupBy("sector", "gas_codigo").agg(F.sum("_w").alias("_all"))
    shares = weights.join(sums, ["sector", "gas_codigo"]).select(
        "sector", "gas_codigo", "codigo_ubigeo",
        (F.col("_w").cast("double") / F.col("_all").cast("double")).alias("parte"))
    return totals.join(shares, ["sector", "gas_codigo"], "left").select(
        "fuente_datos_codigo", "anio",
        F.coalesce("codigo_ubigeo", F.lit(K.NATIONAL_MEMBER[0])).alias("codigo_ubigeo"),
        "sector", "gas_codigo", F.coalesce("parte", F.lit(1.0)).alias("parte"),
        (F.col("_total") * F.coalesce("parte", F.lit(1.0))).alias("toneladas_co2eq"))


def _kilometres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees (haversine)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def close_districts(districts: DataFrame, kilometres: float) -> DataFrame:
    """Each district with every district within ``kilometres``, itself included.

    Only districts in the same or the next band of latitude, as wide as that distance,
    are compared.
    """
    points = districts.select("codigo_ubigeo", F.col("lat").cast("double").alias("lat"),
                              F.col("lon").cast("double").alias("lon"))
    degrees = math.degrees(kilometres / EARTH_RADIUS_KM) * 1.001
    band = F.floor(F.col("lat") / degrees)
    here = points.withColumn("_band", band)
    there = points.select(F.col("codigo_ubigeo").alias("vecino"), F.col("lat").alias("_lat"),
                          F.col("lon").alias("_lon"),
                          F.explode(F.array(band - 1, band, band + 1)).alias("_band"))
    near = _kilometres(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= kilometres
    return here.join(there, "_band").filter(near).select("codigo_ubigeo", "vecino")


def emission_hotspots(summed: DataFrame, districts: DataFrame, kilometres: float = 50) -> DataFrame:
    """Getis-Ord Gi* score of every district's surroundings per year with Climate Trace rows:
    ``anio, codigo_ubigeo, toneladas_co2eq, vecinos, z, clase``.

    Districts without rows emit 0; rows at the national member don't count. ``z`` is null
    where all districts emit the same or all are neighbours.
    """
    located = summed.filter("fuente_datos_codigo = 'CT'")
    # The calendar bounds the years.
    years = sorted(r[0] for r in located.select("anio").distinct().collect())
    emitted = located.groupBy("anio", "codigo_ubigeo").agg(
        F.sum("cantidad_emisiones_co2eq").alias("_tonnes"))
    zero = F.lit(0).cast("decimal(38,6)")
    grid = districts.select("codigo_ubigeo", F.explode(F.array(*map(F.lit, years)).cast("array<int>"))
                            .alias("anio")).join(bounded_broadcast(emitted), ["anio", "codigo_ubigeo"], "left")
    grid = grid.select("anio", "codigo_ubigeo",
                       F.coalesce("_tonnes", zero).cast("decimal(38,6)").alias("toneladas_co2eq"))
    x = F.col("toneladas_co2eq").cast("double")
    country = grid.groupBy("anio").agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_m"),
                                       F.stddev_pop(x).alias("_s"))
    around = close_districts(districts, kilometres).join(
        grid.select("anio", F.col("codigo_ubigeo").alias("vecino"), x.alias("_x")), "vecino").groupBy(
        "anio", "codigo_ubigeo").agg(F.count(F.lit(1)).alias("vecinos"), F.sum("_x").alias("_sum"))
    n, k = F.col("_n"), F.col("vecinos")
    spread = F.when(n > 1, F.col("_s") * F.sqrt((n * k - k * k) / F.nullif(n - 1, F.lit(0))))
    scored = grid.join(around, ["anio", "codigo_ubigeo"]).join(F.broadcast(country), "anio").withColumn(
        "z", F.when(spread > 0, (F.col("_sum") - k * F.col("_m")) / spread))
    return scored.select(
        "anio", "codigo_ubigeo", "toneladas_co2eq", "vecinos", "z",
        F.when(F.col("z") >= SIGNIFICANT, "alto").when(F.col("z") <= -SIGNIFICANT, "bajo")
        .otherwise("normal").alias("clase"))

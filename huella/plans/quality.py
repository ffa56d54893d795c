"""What the warehouse leaves out or disagrees on, sized for those who can mend it.

Each report aggregates the observations that the loads work on, so its rows add up
with the reject account and the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella import constants as K
from huella.functions.text import parse_decimal, strip
from huella.plans import facts as FX
from huella.plans.context import Build
from huella.schemas import EMISSIONS_GRAIN

TONNES = "decimal(38,6)"
#: Why a row has no district: no reference, a blank one, or a province without districts.
UNPLACED = ("sin_referencia", "referencia_vacia", "provincia_desconocida")


def unplaced_by_reason(build: Build) -> DataFrame:
    """Accepted Climate Trace rows at the national member, by reason.

    ``filas`` and ``toneladas_co2eq`` cover all of them, ``filas_cargadas`` and
    ``toneladas_cargadas`` those that won their grain. One aggregate on the grain has
    the totals of every reason and the winning row, so the rows are shuffled once.
    """
    ref = F.col("geometry_ref")
    reason = (F.when(ref.isNull(), UNPLACED[0]).when(strip(ref) == "", UNPLACED[1])
              .otherwise(UNPLACED[2]))
    co2e = F.col("cantidad_emisiones_co2eq")
    rows = (FX.climate_trace_observations(build, extra=["geometry_ref"])
            .filter(F.col("reject_reason").isNull() & (F.col("codigo_ubigeo") == K.NATIONAL_MEMBER[0]))
            .withColumn("motivo", reason))
    grains = rows.groupBy(*EMISSIONS_GRAIN).agg(
        F.min(F.struct("_order", "motivo", co2e.alias("t"))).alias("first"),
        *[F.count_if(F.col("motivo") == m).alias(f"n_{m}") for m in UNPLACED],
        *[F.sum(F.when(F.col("motivo") == m, co2e)).alias(f"t_{m}") for m in UNPLACED])
    parts = grains.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("motivo"), F.col(f"n_{m}").alias("n"), F.col(f"t_{m}").alias("t"),
                 F.when(F.col("first.motivo") == m, F.col("first.t")).alias("won"))
        for m in UNPLACED])).alias("p")).select("p.*").filter("n > 0")
    return parts.groupBy("motivo").agg(
        F.sum("n").cast("bigint").alias("filas"), F.sum("t").cast(TONNES).alias("toneladas_co2eq"),
        F.count("won").cast("bigint").alias("filas_cargadas"),
        F.coalesce(F.sum("won"), F.lit(0)).cast(TONNES).alias("toneladas_cargadas"))


def unmapped_sectors(obs: DataFrame) -> DataFrame:
    """Rows rejected for their sector by the source's own names (trimmed, lower case),
    with the tonnes CO2e they would have brought."""
    return (obs.filter(F.col("reject_reason") == "sector")
            .groupBy("fuente_datos_codigo", "sector_original", "detalle_original")
            .agg(F.count(F.lit(1)).cast("bigint").alias("filas"),
                 F.sum("toneladas_sin_sector").cast(TONNES).alias("toneladas_co2eq")))


def emission_factor_check(build: Build) -> DataFrame:
    """Implied and stated emission factor per sector member, gas and activity unit.

    Takes the rows that both facts accept and whose activity and stated factor are
    above 0, collisions included. The implied factor is tonnes of the gas over
    activity; the stated one is the mean weighted by activity.
    """
    act, stated = F.col("_act"), F.col("_ef")
    rows = (FX.activity_rows(build)
            .withColumn("_value", parse_decimal("emissions_quantity"))
            .filter(F.col("reject_reason").isNull() & F.col("_value").isNotNull()
                    & (act > 0) & (stated > 0)))
    sums = rows.groupBy(
        F.col("_r_sector").alias("sector"), F.col("_r_subsector").alias("subsector"),
        F.col("_gas").alias("gas_codigo"), F.col("_aunit").alias("unidad_codigo")).agg(
        F.count(F.lit(1)).cast("bigint").alias("filas"),
        F.sum(act).cast("double").alias("actividad"),
        F.sum("_value").cast("double").alias("toneladas"),
        F.sum(act.cast("double") * stated.cast("double")).alias("weighted"))
    return sums.select(
        "sector", "subsector", "gas_codigo", "unidad_codigo", "filas", "actividad", "toneladas",
        (F.col("toneladas") / F.col("actividad")).alias("factor_implicito"),
        (F.col("weighted") / F.col("actividad")).alias("factor_declarado"))


def source_agreement(fact: DataFrame) -> DataFrame:
    """Totals, ratio and correlation of each pair of sources on a sector and gas, over
    the years that both report.

    The fact is reduced to yearly totals first. The sources of a year are paired
    within one row: there are as many as the warehouse has sources.
    """
    yearly = (fact.filter(F.col("sector").isNotNull())
              .groupBy("fuente_datos_codigo", "sector", "gas_codigo", "anio")
              .agg(F.sum("cantidad_emisiones_co2eq").cast(TONNES).alias("total")))
    together = yearly.groupBy("sector", "gas_codigo", "anio").agg(
        F.collect_list(F.struct("fuente_datos_codigo", "total")).alias("sources"))
    pairs = (together.select("*", F.explode("sources").alias("a"))
             .select("*", F.explode("sources").alias("b"))
             .filter("a.fuente_datos_codigo < b.fuente_datos_codigo")
             .select("sector", "gas_codigo", F.col("a.fuente_datos_codigo").alias("fuente_a"),
                     F.col("b.fuente_datos_codigo").alias("fuente_b"),
                     F.col("a.total").alias("a"), F.col("b.total").alias("b")))
    x, y = F.col("a").cast("double"), F.col("b").cast("double")
    compared = pairs.groupBy("sector", "gas_codigo", "fuente_a", "fuente_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("anios_comunes"),
        F.sum("a").cast(TONNES).alias("total_a"), F.sum("b").cast(TONNES).alias("total_b"),
        F.covar_pop(x, y).alias("together"),
        (F.stddev_pop(x) * F.stddev_pop(y)).alias("apart"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"))
    return compared.select(
        "sector", "gas_codigo", "fuente_a", "fuente_b", "anios_comunes", "total_a", "total_b",
        F.try_divide(F.col("total_a").cast("double"), F.col("total_b").cast("double")).alias("razon"),
        F.when(F.col("vary"), F.try_divide("together", "apart")).alias("correlacion"))

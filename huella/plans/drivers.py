"""What drives a change in emissions: more activity, or more emissions per unit of it.

The change of each group is split by the logarithmic mean Divisia index, which leaves
no remainder: both effects add up to the change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.functions.text import parse_decimal, strip
from huella.operators.lookups import bounded_broadcast
from huella.plans import facts as FX
from huella.plans.context import Build

GROUP = ("sector", "subsector", "gas_codigo", "unidad_codigo")


def yearly_activity(build: Build) -> DataFrame:
    """Activity and tonnes CO2e per sector, gas, activity unit and year.

    Of an asset's rows for a gas and period only the last counts, if it states an
    activity above 0 in a known unit.
    """
    rows = FX.climate_trace_observations(build, extra=["source_id", "activity", "activity_units"])
    last = rows.filter("reject_reason is null").groupBy("source_id", "anio", "mes", "gas_codigo").agg(
        F.max(F.struct("_order", "sector", "subsector", "activity", "activity_units",
                       "cantidad_emisiones_co2eq")).alias("_last"))
    units = bounded_broadcast(build.dim_unit.select("unidad_codigo"))
    return last.select("anio", "gas_codigo", "_last.*").withColumns({
        "unidad_codigo": strip("activity_units"), "_activity": parse_decimal("activity")}).filter(
        "_activity > 0").join(units, "unidad_codigo", "left_semi").groupBy(*GROUP, "anio").agg(
        F.sum("_activity").cast("double").alias("actividad"),
        F.sum("cantidad_emisiones_co2eq").cast("decimal(38,6)").alias("toneladas"))


def change_drivers(yearly: DataFrame) -> DataFrame:
    """Each group's change on the year before, split into ``efecto_actividad`` and
    ``efecto_intensidad``.

    A group without rows in one of the two years counts as 0 there, and its effects
    are null. Years without any row in the year before are left out. ``yearly`` (see
    :func:`yearly_activity`) is read twice.
    """
    # The calendar bounds the years.
    years = {r[0] for r in yearly.select("anio").distinct().collect()}
    compared = [y for y in years if y - 1 in years]

    def in_year(column: str, ago: int):
        return F.coalesce(F.max(F.when(F.col("_ago") == ago, F.col(column))), F.lit(0))

    both = (yearly.withColumn("_ago", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("anio", F.col("anio") + F.col("_ago")).filter(F.col("anio").isin(compared))
            .groupBy(*GROUP, "anio").agg(
                *(in_year(c, ago).alias(f"{c[0]}{1 - ago}") for c in ("actividad", "toneladas")
                  for ago in (0, 1))))
    change = (F.col("t1") - F.col("t0")).cast("decimal(38,6)")
    moved, before = change.cast("double"), F.col("t0").cast("double")
    # log1p keeps its digits where the two years hardly differ.
    mean = F.when(change == 0, before).otherwise(moved / F.log1p(moved / before))
    activity = F.when((F.least("t0", "t1") > 0) & (F.least("a0", "a1") > 0),
                      mean * F.log(F.col("a1") / F.col("a0")))
    return both.select(*GROUP, "anio", change.alias("cambio"),
                       activity.cast("decimal(38,3)").alias("efecto_actividad"),
                       (moved - activity).cast("decimal(38,3)").alias("efecto_intensidad"))

"""Time series drawn from the emissions fact, as forecast and mining input.

Series are long DataFrames ``(keys..., period, value)``; every step is an
aggregate or a window partitioned by the series key, so series are spread
over the cluster and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huella.operators.topk import rank_top

MONTHLY_KEY = ["gas_codigo", "sector"]
ANNUAL_KEY = ["fuente_datos_codigo", "gas_codigo", "sector", "subsector"]
SUM_TYPE = "decimal(38,6)"


def monthly_series(fact: DataFrame) -> DataFrame:
    """EDGAR CO2e by gas, unified sector name (subsectors pooled), year and month."""
    return (fact.filter((F.col("fuente_datos_codigo") == "EDGAR") & (F.col("mes") > 0))
            .groupBy(*MONTHLY_KEY, "anio", "mes")
            .agg(F.sum("cantidad_emisiones_co2eq").cast(SUM_TYPE).alias("co2eq")))


def annual_series(fact: DataFrame) -> DataFrame:
    """Climate Watch and FAOSTAT CO2e by source, gas, sector, subsector and year."""
    return (fact.filter(F.col("fuente_datos_codigo").isin("CW", "FAOSTAT"))
            .groupBy(*ANNUAL_KEY, "anio")
            .agg(F.sum("cantidad_emisiones_co2eq").cast(SUM_TYPE).alias("co2eq")))


def mining_series(fact: DataFrame) -> DataFrame:
    """Annual CO2e per source, gas, sector and year from annual fact rows only."""
    return (fact.filter(F.col("mes") == 0)
            .groupBy(*ANNUAL_KEY, "anio")
            .agg(F.sum("cantidad_emisiones_co2eq").cast(SUM_TYPE).alias("co2eq")))


def month_index(anio, mes):
    """Months since year 0: a linear index for month arithmetic."""
    return F.col(anio) * 12 + F.col(mes) - 1


def monthly_grid(series: DataFrame, keys=MONTHLY_KEY) -> DataFrame:
    """Each series on a regular month grid from its first to its last month.

    ``posicion`` is the 0-based offset from the first month; months without
    an observation have a null value.
    """
    indexed = series.select(*keys, month_index("anio", "mes").alias("_m"), "co2eq")
    span = indexed.groupBy(*keys).agg(F.min("_m").alias("_first"), F.max("_m").alias("_last"))
    grid = span.select(*keys, "_first",
                       F.explode(F.sequence("_first", "_last")).alias("_m"))
    out = grid.join(indexed, [*keys, "_m"], "left")
    return out.select(*keys, F.floor(F.col("_m") / 12).cast("int").alias("anio"),
                      (F.col("_m") % 12 + 1).cast("int").alias("mes"),
                      (F.col("_m") - F.col("_first")).cast("int").alias("posicion"),
                      "co2eq")


def with_positions(series: DataFrame, keys, period: str = "anio") -> DataFrame:
    """0-based position, length and last period of each series (W1)."""
    w = Window.partitionBy(*keys).orderBy(period)
    whole = Window.partitionBy(*keys)
    return series.select("*", (F.row_number().over(w) - 1).alias("posicion"),
                         F.count(F.lit(1)).over(whole).alias("n_puntos"),
                         F.max(period).over(whole).alias("ultimo"))


def longest_series(series: DataFrame, n: int = 5, keys=MONTHLY_KEY) -> DataFrame:
    """The ``n`` series with most observed periods; ties by key ascending."""
    counts = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_obs"))
    return rank_top(counts, "n_obs", n, keys).select(
        *keys, "n_obs", F.col("rango").cast("int").alias("rango"))

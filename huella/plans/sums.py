"""What the sources reported per asset or inventory line, and facts summed up from it.

A *reading* is what one Climate Trace asset, or one line of the EDGAR inventory, reports
for a gas and period. Later rows restate earlier ones, so of a reading's rows only the
last counts, even if it lies in another place or sector. Readings are kept by delivery:
each delivery adds its own last rows, which never change afterwards. Everything here
follows from them: the readings in force, the fact in which readings of one grain are
added up, and the versions that each reading went through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huella.plans import facts as FX
from huella.plans.context import Build
from huella.schemas import EMISSIONS_COLUMNS, EMISSIONS_GRAIN

#: Staging columns that, with gas and period, tell the readings of a source apart.
LINES = {"CT": ("source_id",), "EDGAR": ("codigo_fuente_emisora", "fossil_bio", "gas")}
#: What identifies a reading of any source.
READING = ("fuente_datos_codigo", "linea", "anio", "mes", "gas_codigo")
#: What a reading says.
CONTENT = ("codigo_ubigeo", "sector", "subsector", "tipo_emision_codigo", *FX.MEASURES)
TOTAL = "decimal(38,6)"


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    """The last row of each group, by delivery order."""
    columns = [c for c in ("_order", *CONTENT) if c not in keys]
    return rows.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_last")).select(*keys, "_last.*")


def delivered_readings(observations: DataFrame, source: str) -> DataFrame:
    """The last accepted row of each reading in each delivery, from observations that
    carry the columns in ``LINES`` (a national source is one delivery, number 0)."""
    first, *more = LINES[source]
    line = F.to_json(F.struct(first, *more)) if more else F.col(first).cast("string")
    accepted = observations.filter("reject_reason is null").select(
        "*", line.alias("linea"), F.col("_order.load_no").alias("load_no"))
    return _latest(accepted, *READING, "load_no")


def climate_trace_readings(build: Build, staging: DataFrame | None = None) -> DataFrame:
    """Climate Trace readings by delivery."""
    return delivered_readings(FX.climate_trace_observations(build, staging, LINES["CT"]), "CT")


def edgar_readings(build: Build) -> DataFrame:
    """Lines of the EDGAR inventory."""
    return delivered_readings(FX.edgar_observations(build, LINES["EDGAR"]), "EDGAR")


def in_force(readings: DataFrame) -> DataFrame:
    """What each reading says after all its deliveries."""
    return _latest(readings, *READING)


def summed(readings: DataFrame) -> DataFrame:
    """Readings in force of equal grain added up: one fact row per grain."""
    return readings.groupBy(*EMISSIONS_GRAIN).agg(
        F.min("unidad_codigo").alias("unidad_codigo"),
        *(F.sum(m).cast(TOTAL).alias(m) for m in EMISSIONS_COLUMNS[-2:]))


def annual_totals(build: Build) -> DataFrame:
    """Climate Watch and FAOSTAT rows, which report each grain once: as in the first-row fact."""
    settled = FX.settle(FX.observations(build, ("CW", "FAOSTAT")))
    return FX.loaded(settled).withColumns({m: F.col(m).cast(TOTAL) for m in EMISSIONS_COLUMNS[-2:]})


def _differs(columns: tuple[str, ...], over) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(over))
    return ~same


def reading_versions(readings: DataFrame) -> DataFrame:
    """The versions of each Climate Trace reading, with the delivery that opened each and the
    one that opened the next (null for the version in force).

    A delivery opens a version if it is the reading's first, or if its place, sector or
    quantity differs from the version before. A reading has one row per delivery at most,
    so none is too large for a task.
    """
    steps = Window.partitionBy(*READING).orderBy("load_no")
    opening = F.lag("load_no").over(steps).isNull() | _differs(
        ("codigo_ubigeo", "sector", "subsector", "cantidad_emisiones"), steps)
    opened = readings.select("*", opening.alias("_opens")).filter("_opens")
    return opened.select(
        F.col("linea").cast("bigint").alias("source_id"),
        "anio", "mes", "gas_codigo", F.col("load_no").alias("desde_carga"),
        F.lead("load_no").over(steps).alias("hasta_carga"),
        "codigo_ubigeo", "sector", "subsector", "cantidad_emisiones", "cantidad_emisiones_co2eq")


# -- summaries ------------------------------------------------------------------------

SUMMARY_KEYS = ("fuente_datos_codigo", "anio", "departamento_codigo", "sector", "subsector", "gas_codigo")
ACTIVITY_KEYS = (*SUMMARY_KEYS, "unidad_codigo")


def department(place: Column) -> Column:
    """The department of a place: its code up to the second dot."""
    return F.substring_index(place, ".", 2)


def emissions_by_delivery(fact: DataFrame) -> DataFrame:
    """Rows and tonnes that each delivery brought to the stored emissions fact, by source,
    year, department, sector and gas."""
    return fact.withColumn("departamento_codigo", department(F.col("codigo_ubigeo"))).groupBy(
        "load_no", *SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("cantidad_emisiones_co2eq").cast(TOTAL).alias("toneladas_co2eq"))


def activity_by_delivery(fact: DataFrame) -> DataFrame:
    """Rows, activity and capacity that each delivery brought to the stored activity fact, in
    base units, by unit and as :func:`emissions_by_delivery`."""
    return fact.withColumn("departamento_codigo", department(F.col("codigo_ubigeo"))).groupBy(
        "load_no", *ACTIVITY_KEYS).agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("cantidad_actividad_base").cast(TOTAL).alias("actividad_base"),
        F.sum("cantidad_capacidad_base").cast(TOTAL).alias("capacidad_base"))


def over_deliveries(summary: DataFrame) -> DataFrame:
    """A summary by delivery added up over all deliveries."""
    counts = [c for c in ("filas", "toneladas_co2eq", "actividad_base", "capacidad_base")
              if c in summary.columns]
    keys = [c for c in summary.columns if c not in ("load_no", *counts)]
    return summary.groupBy(*keys).agg(
        *(F.sum(c).cast("bigint" if c == "filas" else TOTAL).alias(c) for c in counts))

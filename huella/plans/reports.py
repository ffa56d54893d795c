"""Validation and ranking reports over the warehouse.

Every report is an aggregate over the fact (or a dimension) joined to
small dimensions by broadcast; sums are exact decimals rounded half-up to
2 decimals. Top-k reports order by the rounded total with a full tie order
so they repeat run after run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella import constants as K
from huella.operators.lookups import bounded_broadcast
from huella.operators.topk import top_k
from huella.plans.context import Build

MONEY = "decimal(38,2)"


def total(col: str, alias: str):
    """Exact sum rounded half-up to 2 decimals."""
    return F.round(F.sum(col), 2).cast(MONEY).alias(alias)


def attach_keys(fact: DataFrame, build: Build) -> DataFrame:
    """Add the surrogate key of each member a fact row refers to (null if none).

    Time, place, gas, source and sector members are bounded by the calendar,
    the boundary file, constants and the crosswalk, and are broadcast.
    """
    def small(df):
        return bounded_broadcast(df)

    b = build
    out = (fact
           .join(small(b.dim_time.select("anio", "mes", "id_tiempo")), ["anio", "mes"], "left")
           .join(small(b.dim_geography.select("codigo_ubigeo", "id_ubigeo")), "codigo_ubigeo", "left")
           .join(small(b.dim_gas.select("gas_codigo", "gas_sk")), "gas_codigo", "left")
           .join(small(b.dim_source.select("fuente_datos_codigo", "fuente_datos_sk")),
                 "fuente_datos_codigo", "left"))
    sectors = b.dim_sector.select(
        F.col("clasificacion_origen").alias("_origin"), "sector", "subsector", "sector_sk")
    origin = F.create_map(*[x for k, v in K.ORIGIN.items() for x in (F.lit(k), F.lit(v))])
    out = (out.withColumn("_origin", F.try_element_at(origin, F.col("fuente_datos_codigo")))
              .join(small(sectors), ["_origin", "sector", "subsector"], "left")
              .drop("_origin"))
    # Type and unit codes are free text from the data: their size is checked.
    if "tipo_emision_codigo" in fact.columns:
        types = b.dim_emission_type.select("tipo_emision_codigo", "tipo_emision_sk")
        out = out.join(bounded_broadcast(types), "tipo_emision_codigo", "left")
    units = b.dim_unit.select("unidad_codigo", "unidad_sk")
    out = out.join(bounded_broadcast(units), "unidad_codigo", "left")
    return out


# -- emissions fact reports ------------------------------------------------------

def emissions_row_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).cast("bigint").alias("filas"))


def rows_by_source(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fuente_datos_codigo").agg(F.count(F.lit(1)).cast("bigint").alias("filas"))


def emissions_null_profile(keyed: DataFrame) -> DataFrame:
    """Null member references and measures of the keyed emissions fact."""
    def nulls(c, alias):
        return F.count_if(F.col(c).isNull()).cast("bigint").alias(alias)

    return keyed.agg(
        nulls("id_tiempo", "null_tiempo"), nulls("id_ubigeo", "null_ubigeo"),
        nulls("gas_sk", "null_gas"), nulls("sector_sk", "null_sector"),
        nulls("fuente_datos_sk", "null_fuente"), nulls("tipo_emision_sk", "null_tipo_emision"),
        nulls("unidad_sk", "null_unidad"), nulls("cantidad_emisiones", "null_cantidad"),
        nulls("cantidad_emisiones_co2eq", "null_co2eq"))


def co2e_by_source(fact: DataFrame) -> DataFrame:
    return fact.groupBy("fuente_datos_codigo").agg(total("cantidad_emisiones_co2eq", "total_co2eq"))


def co2e_by_gas_and_source(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("gas_codigo", "fuente_datos_codigo")
            .agg(total("cantidad_emisiones_co2eq", "total_co2eq")))


def co2e_by_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("anio").agg(total("cantidad_emisiones_co2eq", "total_co2eq"))


def emissions_by_department(fact: DataFrame, dim_geography: DataFrame,
                            source: str = "CT") -> DataFrame:
    """Rows and tonnes CO2-equivalent of one source per department and year.

    Each fact row's district gives its department; rows placed at the
    national member (no usable province reference) have a null department,
    so the departments of a year add up to the source's total for it.
    """
    places = dim_geography.select("codigo_ubigeo", "departamento")
    rows = (fact.filter(F.col("fuente_datos_codigo") == source)
            .join(bounded_broadcast(places), "codigo_ubigeo", "left"))
    return rows.groupBy("departamento", "anio").agg(
        F.count(F.lit(1)).cast("bigint").alias("filas"),
        total("cantidad_emisiones_co2eq", "total_co2eq"))


def sector_share_by_year(fact: DataFrame) -> DataFrame:
    """Each unified sector's tonnes CO2e and share of its source's total per year.

    Sums are exact; the share divides them as doubles and is null when the
    year's total is zero. The window runs over the aggregated rows (sources x
    years x sectors), never over fact rows.
    """
    from pyspark.sql import Window
    sums = fact.groupBy("fuente_datos_codigo", "anio", "sector").agg(
        F.sum("cantidad_emisiones_co2eq").alias("_s"))
    year = F.sum("_s").over(Window.partitionBy("fuente_datos_codigo", "anio"))
    share = F.col("_s").cast("double") / year.cast("double")
    return sums.select("fuente_datos_codigo", "anio", "sector",
                       F.round(F.col("_s"), 2).cast(MONEY).alias("total_co2eq"),
                       F.when(year != 0, share).alias("participacion"))


def top_subsectors(fact: DataFrame, k: int = 10) -> DataFrame:
    rows = fact.filter(F.trim(F.coalesce(F.col("subsector"), F.lit(""))) != "")
    agg = rows.groupBy("sector", "subsector").agg(total("cantidad_emisiones_co2eq", "total_co2eq"))
    return top_k(agg, "total_co2eq", k, ["sector", "subsector"])


def top_emitters(fact: DataFrame, k: int = 10) -> DataFrame:
    agg = (fact.groupBy("fuente_datos_codigo", "sector", "gas_codigo")
           .agg(total("cantidad_emisiones_co2eq", "total_co2eq")))
    return top_k(agg, "total_co2eq", k, ["fuente_datos_codigo", "sector", "gas_codigo"])


def reconcile(staged: DataFrame, fact: DataFrame, source: str) -> DataFrame:
    """Staging rows against fact rows of one source."""
    s = staged.agg(F.count(F.lit(1)).alias("filas")).select(F.lit("staging").alias("capa"), "filas")
    f = (fact.filter(F.col("fuente_datos_codigo") == source)
         .agg(F.count(F.lit(1)).alias("filas")).select(F.lit("fact").alias("capa"), "filas"))
    return s.unionByName(f).withColumn("filas", F.col("filas").cast("bigint"))


def reconcile_climate_trace(build: Build, fact: DataFrame) -> DataFrame:
    return reconcile(build.stg_ct, fact, "CT")


def reconcile_edgar(build: Build, fact: DataFrame) -> DataFrame:
    """EDGAR staging for the country and three gases (not CO2bio) against the fact."""
    stg = build.stg_edgar.filter((F.col("codigo_pais") == K.COUNTRY)
                                 & F.col("gas").isin(*K.GWP100))
    return reconcile(stg, fact, "EDGAR")


def reconcile_climate_watch(build: Build, fact: DataFrame) -> DataFrame:
    return reconcile(build.stg_cw, fact, "CW")


def reconcile_faostat(build: Build, fact: DataFrame) -> DataFrame:
    return reconcile(build.stg_fao, fact, "FAOSTAT")


def list_emission_types(dim: DataFrame) -> DataFrame:
    return dim.orderBy("tipo_emision_sk").select("tipo_emision_codigo", "tipo_emision_nombre")


def sectors_by_origin(dim: DataFrame) -> DataFrame:
    return dim.groupBy("clasificacion_origen").agg(F.count(F.lit(1)).cast("bigint").alias("miembros"))


def places_by_level(dim: DataFrame) -> DataFrame:
    return dim.groupBy("nivel_geografico").agg(F.count(F.lit(1)).cast("bigint").alias("miembros"))


def _usage(fact: DataFrame, code: str, dim: DataFrame, attrs: list[str]) -> DataFrame:
    counts = fact.groupBy(code).agg(F.count(F.lit(1)).cast("bigint").alias("filas"))
    names = dim.select(code, *attrs).dropDuplicates([code])
    return counts.join(bounded_broadcast(names), code, "left").select(code, *attrs, "filas")


def unit_usage(fact: DataFrame, dim_unit: DataFrame) -> DataFrame:
    return _usage(fact, "unidad_codigo", dim_unit, ["unidad_nombre"])


def gas_usage(fact: DataFrame, dim_gas: DataFrame) -> DataFrame:
    return _usage(fact, "gas_codigo", dim_gas, ["gas_nombre"])


def emission_type_usage(fact: DataFrame, dim_type: DataFrame) -> DataFrame:
    return _usage(fact, "tipo_emision_codigo", dim_type, ["tipo_emision_nombre"])


# -- activity fact reports -----------------------------------------------------------

def activity_row_count(fact: DataFrame) -> DataFrame:
    return emissions_row_count(fact)


def activity_null_profile(keyed: DataFrame) -> DataFrame:
    def nulls(c, alias):
        return F.count_if(F.col(c).isNull()).cast("bigint").alias(alias)

    return keyed.agg(nulls("fuente_datos_sk", "null_fuente"), nulls("id_tiempo", "null_tiempo"),
                     nulls("id_ubigeo", "null_ubigeo"), nulls("gas_sk", "null_gas"),
                     nulls("sector_sk", "null_sector"), nulls("unidad_sk", "null_unidad"))


def activity_sample(fact: DataFrame, n: int = 5) -> DataFrame:
    order = ["anio", "mes", "codigo_ubigeo", "gas_codigo", "sector", "subsector", "unidad_codigo"]
    return fact.orderBy(*order).limit(n)


def top_activity(fact: DataFrame, k: int = 8) -> DataFrame:
    agg = fact.groupBy("sector", "subsector").agg(total("cantidad_actividad_base", "total_actividad"))
    return top_k(agg, "total_actividad", k, ["sector", "subsector"])


def top_capacity(fact: DataFrame, k: int = 8) -> DataFrame:
    agg = fact.groupBy("sector", "subsector").agg(total("cantidad_capacidad_base", "total_capacidad"))
    return top_k(agg, "total_capacidad", k, ["sector", "subsector"])


def activity_unit_usage(fact: DataFrame, dim_unit: DataFrame) -> DataFrame:
    return _usage(fact, "unidad_codigo", dim_unit,
                  ["unidad_nombre", "unidad_categoria", "unidad_base"])


def activity_by_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("anio").agg(total("cantidad_actividad_base", "total_actividad"))


"""Dimension builders.

Each builder returns the dimension's members in natural-key form; keys are
attached by :func:`huella.operators.merge.assign_surrogate_keys` (a fresh
build) or by a merge into the stored dimension (a load). Every dimension
is bounded by a fixed-size input -- the calendar, the boundary file, the
crosswalks -- or by the handful of distinct codes the sources use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huella import constants as K
from huella.functions.periods import calendar_fields, month_number, parse_period
from huella.functions.text import clean_key, strip
from huella.operators.dedup import keep_first
from huella.operators.merge import assign_surrogate_keys, insert_if_absent
from huella.operators.setops import union_all

TIME_KEY = ["anio", "mes"]


# -- time ------------------------------------------------------------------

def climate_trace_members(ct_staging: DataFrame) -> DataFrame:
    """Distinct combinations of what the time and unit dimensions read of Climate Trace
    rows: periods, and units of activity and of capacity above zero."""
    present = F.col("capacity") > 0
    return ct_staging.select("start_time", "temporal_granularity", "activity_units",
                             F.when(present, F.lit(1.0)).alias("capacity"),
                             F.when(present, F.col("capacity_units")).alias("capacity_units")).distinct()


def periods_climate_trace(ct_staging: DataFrame) -> DataFrame:
    """(anio, mes) of each staged Climate Trace row; null year when unparsable."""
    year, month = parse_period(F.col("start_time"), F.col("temporal_granularity"))
    return ct_staging.select(year.alias("anio"), month.alias("mes"))


def time_members(periods: DataFrame) -> DataFrame:
    """Calendar fields for distinct (anio, mes) periods."""
    return periods.select("anio", "mes", *calendar_fields(F.col("anio"), F.col("mes")))


def time_periods(ct_staging: DataFrame, edgar_staging: DataFrame, cw_staging: DataFrame,
                 fao_staging: DataFrame) -> DataFrame:
    """Distinct periods reported by the four sources; annual periods are month 0."""
    ct = periods_climate_trace(ct_staging).filter(F.col("anio").isNotNull())
    edgar = (edgar_staging.select(F.col("anio"), month_number(F.col("mes")).alias("mes"))
             .filter(F.col("anio").isNotNull() & F.col("mes").isNotNull()))
    cw = cw_staging.select("anio", F.lit(0).alias("mes")).filter(F.col("anio").isNotNull())
    fao = fao_staging.select("anio", F.lit(0).alias("mes")).filter(F.col("anio").isNotNull())
    return union_all(*(d.distinct() for d in (ct, edgar, cw, fao))).distinct()


def dim_time(ct_staging: DataFrame, edgar_staging: DataFrame, cw_staging: DataFrame,
             fao_staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Time dimension: every reported month and year, with calendar fields."""
    members = time_members(time_periods(ct_staging, edgar_staging, cw_staging, fao_staging))
    if existing is None:
        return assign_surrogate_keys(members, TIME_KEY, "id_tiempo")
    from huella.operators.merge import upsert
    return upsert(existing, members, TIME_KEY, "id_tiempo")


def calendar_extension(spark: SparkSession, first_year: int = K.CALENDAR_FIRST_YEAR,
                       years: int = K.CALENDAR_YEARS) -> DataFrame:
    """One annual and twelve monthly periods for each year of the range."""
    return (spark.range(first_year, first_year + years)
            .select(F.col("id").cast("int").alias("anio"))
            .select("anio", F.explode(F.sequence(F.lit(0), F.lit(12))).alias("mes")))


def extend_calendar(dim: DataFrame, periods: DataFrame) -> DataFrame:
    """Insert the absent ``periods`` into the time dimension; members keep their keys."""
    return insert_if_absent(dim, time_members(periods), TIME_KEY, "id_tiempo")


# -- geography ---------------------------------------------------------------

def district_points(gadm_staging: DataFrame) -> DataFrame:
    """One point per distinct district code with a first vertex.

    Features sharing a code: the first in file order supplies the values.
    Coordinates are rounded half-up to 6 decimals.
    """
    rows = gadm_staging.filter((clean_key("codigo_ubigeo") != "")
                               & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    order = [F.col(c) for c in ("_file", "_row") if c in gadm_staging.columns]
    first = keep_first(rows, ["codigo_ubigeo"], order or [F.col("codigo_ubigeo")])
    return first.select(
        "codigo_ubigeo", "departamento", "provincia", "distrito",
        F.round(F.col("lat").cast("decimal(30,18)"), 6).cast("decimal(18,6)").alias("lat"),
        F.round(F.col("lon").cast("decimal(30,18)"), 6).cast("decimal(18,6)").alias("lon"))


def geography_members(gadm_staging: DataFrame) -> DataFrame:
    """District members plus the national member."""
    spark = gadm_staging.sparkSession
    code, lat, lon, level, flag = K.NATIONAL_MEMBER
    districts = district_points(gadm_staging).select(
        "*", F.lit(K.DISTRICT_LEVEL).alias("nivel_geografico"),
        F.lit(1).alias("flag_detalle_geografico"))
    national = spark.createDataFrame(
        [(code, None, None, None, lat, lon, level, flag)],
        "codigo_ubigeo string, departamento string, provincia string, distrito string, "
        "lat double, lon double, nivel_geografico string, flag_detalle_geografico int")
    national = national.select(
        "codigo_ubigeo", "departamento", "provincia", "distrito",
        F.col("lat").cast("decimal(18,6)").alias("lat"),
        F.col("lon").cast("decimal(18,6)").alias("lon"),
        "nivel_geografico", "flag_detalle_geografico")
    national = national.join(districts.select("codigo_ubigeo"), "codigo_ubigeo", "left_anti")
    return districts.unionByName(national)


def dim_geography(gadm_staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Place dimension: districts from the boundary file and the national member."""
    members = geography_members(gadm_staging)
    if existing is None:
        return assign_surrogate_keys(members, ["codigo_ubigeo"], "id_ubigeo")
    from huella.operators.merge import upsert
    return upsert(existing, members, ["codigo_ubigeo"], "id_ubigeo")


# -- gas, source, emission type ---------------------------------------------

def dim_gas(spark: SparkSession) -> DataFrame:
    """The three gases with their 100- and 20-year warming potentials."""
    rows = [(i + 1, *g) for i, g in enumerate(K.GASES)]
    return spark.createDataFrame(
        rows, "gas_sk int, gas_codigo string, gas_nombre string, gwp int, gwp_20 int")


def dim_source(spark: SparkSession) -> DataFrame:
    """The four data sources with name, description, URL and periodicity."""
    rows = [(i + 1, *s) for i, s in enumerate(K.DATA_SOURCES)]
    return spark.createDataFrame(
        rows, "fuente_datos_sk int, fuente_datos_codigo string, fuente_datos_nombre string, "
              "fuente_datos_descripcion string, url_origen string, periodicidad string")


def emission_type_members(fao_staging: DataFrame) -> DataFrame:
    """Distinct non-blank element codes with their first name, plus the default type.

    The name is the first of the code's element names in case-insensitive
    order (exact text breaks ties).
    """
    spark = fao_staging.sparkSession
    name = F.col("nombre_tipo_emision")
    # A null name has no place in the order, so it is never chosen over a name.
    name_order = F.when(name.isNotNull(), F.struct(F.lower(name), name))
    named = (fao_staging.filter(clean_key("codigo_tipo_emision") != "")
             .groupBy(F.col("codigo_tipo_emision").alias("tipo_emision_codigo"))
             .agg(F.min_by(F.col("nombre_tipo_emision"), name_order).alias("tipo_emision_nombre")))
    default = spark.createDataFrame([K.DEFAULT_EMISSION_TYPE],
                                    "tipo_emision_codigo string, tipo_emision_nombre string")
    default = default.join(named.select("tipo_emision_codigo"), "tipo_emision_codigo", "left_anti")
    return named.unionByName(default)


def dim_emission_type(fao_staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Emission-type dimension; stored members never change."""
    members = emission_type_members(fao_staging)
    if existing is None:
        return assign_surrogate_keys(members, ["tipo_emision_codigo"], "tipo_emision_sk")
    return insert_if_absent(existing, members, ["tipo_emision_codigo"], "tipo_emision_sk")


# -- sector -------------------------------------------------------------------

def sector_members(crosswalk: DataFrame) -> DataFrame:
    """Distinct unified (classification, sector, subsector); first code by map order."""
    return (crosswalk
            .select("clasificacion_origen", F.col("sector_unificado").alias("sector"),
                    F.coalesce(F.col("subsector_unificado"), F.lit("")).alias("subsector"),
                    "codigo_origen", "map_order")
            .groupBy("clasificacion_origen", "sector", "subsector")
            .agg(F.min_by("codigo_origen", "map_order").alias("codigo_origen")))


def dim_sector(crosswalk: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Sector dimension from the crosswalk; one member per classification."""
    members = sector_members(crosswalk)
    keys = ["clasificacion_origen", "sector", "subsector"]
    if existing is None:
        return assign_surrogate_keys(members, keys, "sector_sk")
    from huella.operators.merge import upsert
    return upsert(existing, members, keys, "sector_sk")


# -- unit -----------------------------------------------------------------------

def unit_members(unit_map: DataFrame, ct_staging: DataFrame, edgar_staging: DataFrame,
                 cw_staging: DataFrame, fao_staging: DataFrame) -> DataFrame:
    """Mapped units with metadata, then every code the sources use.

    Codes are stripped and case-sensitive; blank codes are excluded. When two
    crosswalk rows strip to one code, the row that needed no stripping wins;
    a mapped code always wins over the same code observed in the data.
    """
    spark = unit_map.sparkSession
    mapped = (unit_map.select(strip(F.col("unidad_codigo")).alias("code"),
                              (strip(F.col("unidad_codigo")) != F.col("unidad_codigo"))
                              .cast("int").alias("_padded"),
                              "unidad_nombre", "unidad_categoria", "factor_conversion",
                              "unidad_base")
              .filter(F.col("code") != ""))
    mapped = keep_first(mapped, ["code"], [F.col("_padded"), F.col("unidad_nombre"),
                                           F.col("unidad_categoria")]).drop("_padded")
    ct_units = ct_staging.select(
        F.explode(F.array(
            F.lit(K.CT_UNIT),
            strip(F.col("activity_units")),
            F.when(F.col("capacity") > 0, strip(F.col("capacity_units"))))).alias("code"))
    # EDGAR's unit is a member as soon as EDGAR has any row.
    edgar_unit = edgar_staging.select(F.lit(K.EDGAR_UNIT).alias("code")).distinct()
    observed = union_all(
        ct_units.distinct(), edgar_unit,
        cw_staging.select(strip(F.col("unidad")).alias("code")).distinct(),
        fao_staging.select(strip(F.col("unidad")).alias("code")).distinct())
    observed = (observed.filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct()
                .join(mapped.select("code"), "code", "left_anti"))
    del spark
    nulls = [F.lit(None).cast("string").alias("unidad_nombre"),
             F.lit(None).cast("string").alias("unidad_categoria"),
             F.lit(None).cast("decimal(38,18)").alias("factor_conversion"),
             F.lit(None).cast("string").alias("unidad_base")]
    return (mapped.unionByName(observed.select("code", *nulls))
            .withColumnRenamed("code", "unidad_codigo"))


def dim_unit(unit_map: DataFrame, ct_staging: DataFrame, edgar_staging: DataFrame,
             cw_staging: DataFrame, fao_staging: DataFrame,
             existing: DataFrame | None = None) -> DataFrame:
    """Unit dimension keyed by the stripped, case-sensitive unit code."""
    members = unit_members(unit_map, ct_staging, edgar_staging, cw_staging, fao_staging)
    if existing is None:
        return assign_surrogate_keys(members, ["unidad_codigo"], "unidad_sk")
    from huella.operators.merge import upsert
    return upsert(existing, members, ["unidad_codigo"], "unidad_sk")

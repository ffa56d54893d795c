"""Fact loads: emissions from four sources and Climate Trace activity.

Every source is projected to one observation schema -- natural keys,
measures, a reject reason and an ordering key -- by a per-source function;
one function then settles all of them:

* a row is charged to the first check it fails, in the source's order;
* accepted rows keep, per grain, only the first row in delivery order
  (later rows are collisions: counted, with their tonnes, never summed).

Settling is one aggregation (``min`` of an ordering struct per grain), so
map tasks combine a hot grain's rows before the shuffle. All lookups are
broadcast joins of small tables; the fact rows are shuffled once, on the
grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huella import constants as K
from huella.functions.emissions import gwp, infer_gas, normalize_gas, round_measure, to_co2e
from huella.functions.periods import month_number, parse_period
from huella.functions.text import PARSE_TYPE, clean_key, parse_decimal, strip
from huella.operators.lookups import bounded_broadcast, has_member
from huella.operators.nearest import nearest_in_province
from huella.operators.rejects import first_failure
from huella.plans.context import Build
from huella.schemas import ACTIVITY_GRAIN, EMISSIONS_COLUMNS, EMISSIONS_GRAIN

GASES = list(K.GWP100)
MEASURES = ("unidad_codigo", "cantidad_emisiones", "cantidad_emisiones_co2eq")
ORDER_TYPE = "struct<load_no:int,created_date:string,source_id:bigint,file:string,row:bigint>"


def delivery_order(df: DataFrame) -> Column:
    """Climate Trace order: delivery, delivery time, asset, then file position."""
    return F.struct(F.col("load_no"), F.col("created_date"), F.col("source_id"),
                    F.col("_file").alias("file"), F.col("_row").alias("row"))


def file_order(df: DataFrame) -> Column:
    """Order of a national source: file position only."""
    return F.struct(F.lit(0).alias("load_no"), F.lit(None).cast("string").alias("created_date"),
                    F.lit(0).cast("bigint").alias("source_id"),
                    F.col("_file").alias("file"), F.col("_row").alias("row"))


def _observation(df: DataFrame, source: str, reason: Column, anio, mes, place, gas, sector,
                 subsector, tipo, unidad, value, co2e, order: Column, names: tuple[str, str | None],
                 extra: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` to the common observation schema.

    The reason is computed once; keys and measures are null on rejected rows. Rows
    rejected for their sector keep the source's own ``names`` of it and the tonnes
    they would have had, for the list of unmapped sectors. ``extra`` columns stay as
    they are. What a job does not use is pruned from its plan.
    """
    df = df.select("*", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()

    unmapped = F.col("reject_reason") == "sector"

    def keep(c):
        return F.when(ok, c)

    return df.select(
        *extra,
        F.when(unmapped, clean_key(names[0], "lower")).alias("sector_original"),
        F.when(unmapped, clean_key(names[1], "lower") if names[1] else F.lit(""))
        .alias("detalle_original"),
        F.when(unmapped, round_measure(co2e)).alias("toneladas_sin_sector"),
        F.lit(source).alias("fuente_datos_codigo"),
        keep(anio).cast("int").alias("anio"),
        keep(mes).cast("int").alias("mes"),
        keep(place).alias("codigo_ubigeo"),
        keep(gas).alias("gas_codigo"),
        keep(sector).alias("sector"),
        keep(subsector).alias("subsector"),
        keep(tipo).alias("tipo_emision_codigo"),
        keep(unidad).alias("unidad_codigo"),
        keep(round_measure(value)).alias("cantidad_emisiones"),
        keep(round_measure(co2e)).alias("cantidad_emisiones_co2eq"),
        F.col("reject_reason"),
        F.when(ok, order).cast(ORDER_TYPE).alias("_order"),
    )


# -- per-source observations ---------------------------------------------------

def climate_trace_located(build: Build, ct_staging: DataFrame | None = None) -> DataFrame:
    """Staged Climate Trace rows with parsed period, place, gas and sector."""
    if ct_staging is None and build.located_ct is not None:
        return build.located_ct
    ct = build.stg_ct if ct_staging is None else ct_staging
    year, month = parse_period(F.col("start_time"), F.col("temporal_granularity"))
    df = ct.select("*", year.alias("_anio"), month.alias("_mes"),
                   clean_key("gas", "upper").alias("_gas"))
    df = nearest_in_province(df, build.province_candidates, "geometry_ref", "lat", "lon",
                             "_place", K.NATIONAL_MEMBER[0])
    return build.sectors.resolve(df, K.ORIGIN["CT"], F.col("sector"), F.col("subsector"), "_r_")


#: Columns of located rows that the two facts and their sums are made of.
LOCATED_COLUMNS = (
    "source_id", "sector", "subsector", "emissions_quantity", "activity", "activity_units",
    "emissions_factor", "capacity", "capacity_units", "created_date", "load_no", "_file", "_row",
    "_anio", "_mes", "_gas", "_place", "_r_sector", "_r_subsector")


def climate_trace_observations(build: Build, ct_staging: DataFrame | None = None,
                               extra: Sequence[str] = ()) -> DataFrame:
    """Climate Trace rows as district-level observations in tonnes, with ``extra``
    columns of the staging table.

    Rejects, in order: sin_valor, tiempo, ubigeo, gas, sector.
    """
    return _emission_readings(climate_trace_located(build, ct_staging), extra)


def _emission_readings(located: DataFrame, extra: Sequence[str]) -> DataFrame:
    """Located Climate Trace rows as observations of the emissions fact."""
    df = located.select("*", parse_decimal(F.col("emissions_quantity")).alias("_value"))
    reason = first_failure([
        ("sin_valor", F.col("_value").isNull()),
        ("tiempo", F.col("_anio").isNull()),
        ("ubigeo", F.col("_place").isNull()),
        ("gas", ~F.col("_gas").isin(GASES)),
        ("sector", F.col("_r_sector").isNull()),
    ])
    return _observation(df,
        "CT", reason, F.col("_anio"), F.col("_mes"), F.col("_place"), F.col("_gas"),
        F.col("_r_sector"), F.col("_r_subsector"), F.lit(K.DEFAULT_EMISSION_TYPE[0]),
        F.lit(K.CT_UNIT), F.col("_value"),
        to_co2e(F.col("_value"), F.col("_gas"), K.TONNES_PER_UNIT["CT"]),
        delivery_order(df), ("sector", "subsector"), extra)


EDGAR_SUBSTANCES = ("CO2", "CH4", "N2O", "CO2bio")


def edgar_in_scope(edgar_staging: DataFrame) -> Column:
    """EDGAR rows the load reads: the country and the four substances, exact text."""
    return (F.col("codigo_pais") == K.COUNTRY) & F.col("gas").isin(*EDGAR_SUBSTANCES)


def edgar_observations(build: Build, extra: Sequence[str] = ()) -> DataFrame:
    """EDGAR national monthly rows in gigagrams (null counts as 0), with ``extra`` columns of
    the staging table.

    Rows outside the country or the substances are filtered, not rejected.
    Rejects, in order: tiempo, sector.
    """
    df = build.stg_edgar.filter(edgar_in_scope(build.stg_edgar))
    df = df.select("*", month_number(F.col("mes")).alias("_mes"),
                   normalize_gas(F.col("gas")).alias("_gas"),
                   F.coalesce(F.col("emision_gg"), F.lit(0)).cast(PARSE_TYPE).alias("_value"))
    df = build.sectors.resolve(df, K.ORIGIN["EDGAR"], F.col("codigo_fuente_emisora"),
                               F.col("nombre_fuente_emisora"), "_r_")
    reason = first_failure([
        ("tiempo", F.col("_mes").isNull() | F.col("anio").isNull()),
        ("sector", F.col("_r_sector").isNull()),
    ])
    return _observation(df,
        "EDGAR", reason, F.col("anio"), F.col("_mes"), F.lit(K.COUNTRY), F.col("_gas"),
        F.col("_r_sector"), F.col("_r_subsector"), F.lit(K.DEFAULT_EMISSION_TYPE[0]),
        F.lit(K.EDGAR_UNIT), F.col("_value"),
        to_co2e(F.col("_value"), F.col("_gas"), K.TONNES_PER_UNIT["EDGAR"]),
        file_order(df), ("codigo_fuente_emisora", "nombre_fuente_emisora"), extra)


def climate_watch_observations(build: Build) -> DataFrame:
    """Climate Watch national annual totals, already in MtCO2e.

    Rejects, in order: sin_valor (null or 0), tiempo, gas (stripped, exact
    case), sector (by source name with a blank subsector), unidad.
    """
    df = build.stg_cw.select(
        "*", strip(F.col("gas")).alias("_gas"),
        F.when(clean_key("unidad") == "", F.lit(K.CW_DEFAULT_UNIT))
         .otherwise(strip(F.col("unidad"))).alias("_unit"),
        F.col("valor").cast(PARSE_TYPE).alias("_value"))
    df = build.sectors.resolve(df, K.ORIGIN["CW"], F.col("fuente_emisora"), F.lit(""), "_r_")
    df = has_member(df, build.unit_codes, F.col("_unit"), "_unit_ok")
    reason = first_failure([
        ("sin_valor", F.col("_value").isNull() | (F.col("_value") == 0)),
        ("tiempo", F.col("anio").isNull()),
        ("gas", ~F.col("_gas").isin(GASES)),
        ("sector", F.col("_r_sector").isNull()),
        ("unidad", ~F.col("_unit_ok")),
    ])
    return _observation(df,
        "CW", reason, F.col("anio"), F.lit(0), F.lit(K.COUNTRY), F.col("_gas"),
        F.col("_r_sector"), F.col("_r_subsector"), F.lit(K.DEFAULT_EMISSION_TYPE[0]),
        F.col("_unit"), F.col("_value"),
        to_co2e(F.col("_value"), F.col("_gas"), K.TONNES_PER_UNIT["CW"], use_gwp=False),
        file_order(df), ("fuente_emisora", None))


def faostat_observations(build: Build) -> DataFrame:
    """FAOSTAT agrifood emissions in kilotonnes, all areas.

    The gas is the first of N2O, CH4, CO2 named in the element label; the
    sector is looked up by item name, failing that by item code. Rejects, in
    order: sin_valor, tiempo, tipo, gas, sector, unidad.
    """
    df = build.stg_fao.select(
        "*", strip(F.col("codigo_tipo_emision")).alias("_tipo"),
        infer_gas(F.col("nombre_tipo_emision")).alias("_gas"),
        F.when(clean_key("unidad") == "", F.lit(K.FAOSTAT_DEFAULT_UNIT))
         .otherwise(strip(F.col("unidad"))).alias("_unit"),
        F.col("valor").cast(PARSE_TYPE).alias("_value"))
    origin = K.ORIGIN["FAOSTAT"]
    df = build.sectors.resolve(df, origin, F.col("nombre_fuente_emision"), F.lit(""), "_n_")
    df = build.sectors.resolve(df, origin, F.col("codigo_fuente_emision"), F.lit(""), "_c_")
    by_name = F.col("_n_sector").isNotNull()
    df = df.select("*",
                   F.when(by_name, F.col("_n_sector")).otherwise(F.col("_c_sector")).alias("_sector"),
                   F.when(by_name, F.col("_n_subsector")).otherwise(F.col("_c_subsector"))
                    .alias("_subsector"))
    df = has_member(df, build.emission_type_codes, F.col("_tipo"), "_tipo_ok")
    df = has_member(df, build.unit_codes, F.col("_unit"), "_unit_ok")
    reason = first_failure([
        ("sin_valor", F.col("_value").isNull() | (F.col("_value") == 0)),
        ("tiempo", F.col("anio").isNull()),
        ("tipo", ~F.col("_tipo_ok")),
        ("gas", F.col("_gas").isNull() | gwp(F.col("_gas")).isNull()),
        ("sector", F.col("_sector").isNull()),
        ("unidad", ~F.col("_unit_ok")),
    ])
    return _observation(df,
        "FAOSTAT", reason, F.col("anio"), F.lit(0), F.lit(K.COUNTRY), F.col("_gas"),
        F.col("_sector"), F.col("_subsector"), F.col("_tipo"), F.col("_unit"), F.col("_value"),
        to_co2e(F.col("_value"), F.col("_gas"), K.TONNES_PER_UNIT["FAOSTAT"]),
        file_order(df), ("nombre_fuente_emision", "codigo_fuente_emision"))


OBSERVATIONS = {
    "CT": climate_trace_observations,
    "EDGAR": edgar_observations,
    "CW": climate_watch_observations,
    "FAOSTAT": faostat_observations,
}


def observations(build: Build, sources=("CT", "EDGAR", "CW", "FAOSTAT")) -> DataFrame:
    """Observations of the given sources in one DataFrame."""
    frames = [OBSERVATIONS[s](build) for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- settling grains -------------------------------------------------------------

def settle(obs: DataFrame, grain=EMISSIONS_GRAIN, payload=MEASURES,
           measure: str = "cantidad_emisiones_co2eq") -> DataFrame:
    """One row per grain of accepted rows, plus one row per (source, reason).

    Columns: the grain, ``reject_reason``, the winning row's payload,
    its delivery ``load_no`` (0 for national sources), ``_rows`` (rows in the group)
    and ``_measure_total``. Rejected rows carry
    null grains, so they collapse into one group per reason in the same
    aggregation that picks each grain's first row. Rows are sorted for that: a hash of
    the keys comes first, so that one number settles almost every comparison.

    Observations with ``_rows`` and ``_measure_total`` stand for that many rows (see
    :func:`climate_trace_groups`).
    """
    keys = list(dict.fromkeys(["fuente_datos_codigo", "reject_reason", *grain]))
    pick = F.min(F.struct(F.col("_order"), *[F.col(c) for c in payload]))
    rows, total = F.count(F.lit(1)), F.sum(measure)
    if "_rows" in obs.columns:
        rows, total = F.sum("_rows"), F.sum("_measure_total")
    agg = obs.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(
        pick.alias("_first"), rows.alias("_rows"), total.alias("_measure_total"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload],
                      F.col("_first._order.load_no").alias("load_no"), "_rows", "_measure_total")


def loaded(settled: DataFrame, columns=EMISSIONS_COLUMNS) -> DataFrame:
    """The fact rows of a settled load."""
    return settled.filter(F.col("reject_reason").isNull()).select(*columns)


def account(settled: DataFrame, measure: str = "cantidad_emisiones_co2eq",
            won: Column | None = None) -> DataFrame:
    """Rows per (source, outcome): rejects by reason, collisions and loaded rows.

    ``toneladas_co2eq`` sums the measure of collided and loaded rows. ``won`` tells
    whether a grain's first row is loaded (always, unless given); where it is not,
    all rows of the grain are collisions.
    """
    won = F.lit(True) if won is None else won
    ok = settled.filter(F.col("reject_reason").isNull())
    rejected = (settled.filter(F.col("reject_reason").isNotNull())
                .groupBy("fuente_datos_codigo", F.col("reject_reason").alias("outcome"))
                .agg(F.sum("_rows").alias("filas"))
                .withColumn("toneladas_co2eq", F.lit(None).cast("decimal(38,6)")))
    sums = ok.groupBy("fuente_datos_codigo").agg(
        F.sum(F.col("_rows") - F.when(won, 1).otherwise(0)).alias("_collided"),
        F.sum(F.col("_measure_total") - F.when(won, F.col(measure)).otherwise(0)).alias("_collided_t"),
        F.count_if(won).alias("_loaded"),
        F.sum(F.when(won, F.col(measure))).alias("_loaded_t"))
    outcomes = sums.select(
        "fuente_datos_codigo",
        F.explode(F.array(
            F.struct(F.lit("colision").alias("outcome"), F.col("_collided").alias("filas"),
                     F.col("_collided_t").cast("decimal(38,6)").alias("toneladas_co2eq")),
            F.struct(F.lit("cargado").alias("outcome"), F.col("_loaded").alias("filas"),
                     F.col("_loaded_t").cast("decimal(38,6)").alias("toneladas_co2eq")))).alias("o"))
    outcomes = outcomes.select("fuente_datos_codigo", "o.*").filter(F.col("filas") > 0)
    return (rejected.unionByName(outcomes)
            .withColumn("filas", F.col("filas").cast("bigint")))


def collisions_by_year(settled: DataFrame, measure: str = "cantidad_emisiones_co2eq") -> DataFrame:
    """Rows and tonnes lost to grain collisions per source and year.

    Only the first row of a grain is loaded; the others are counted here
    with the tonnes CO2-equivalent they carried. Years without a collision
    have no row.
    """
    ok = settled.filter(F.col("reject_reason").isNull() & (F.col("_rows") > 1))
    return ok.groupBy("fuente_datos_codigo", "anio").agg(
        F.sum(F.col("_rows") - 1).cast("bigint").alias("filas_colision"),
        F.sum(F.col("_measure_total") - F.col(measure)).cast("decimal(38,6)")
        .alias("toneladas_co2eq"))


def restatements(obs: DataFrame, grain=EMISSIONS_GRAIN,
                 measure: str = "cantidad_emisiones_co2eq") -> DataFrame:
    """Rows that arrived after the loaded row of their grain, per delivery.

    Loading keeps the first row of each grain, so a later delivery that
    restates a value is not in the fact. Per delivery number of the later
    row: rows that repeated a loaded grain, those whose tonnes CO2e differ
    from the loaded row's, and the sum of those differences. Rows of one
    grain, delivery and value are counted together first, so what is joined
    with the loaded values (on the grain, null-safe) holds each value once.
    """
    values = obs.filter(F.col("reject_reason").isNull()).groupBy(
        *grain, F.col("_order.load_no").alias("load_no"), measure).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_order").alias("_first"))
    loaded_rows = values.groupBy(*[F.col(k).alias(f"_g_{k}") for k in grain]).agg(
        F.min(F.struct("_first", F.col(measure).alias("m"))).alias("_w"))
    on = None
    for k in grain:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        on = c if on is None else on & c
    diff = F.col(measure) - F.col("_w.m")
    later = values.join(loaded_rows, on).select(
        "load_no", diff.alias("_diff"),
        # The loaded row itself is not a later one.
        (F.col("_rows") - (F.col("_first") == F.col("_w._first")).cast("int")).alias("_rows"))
    restated = F.col("_diff") != 0
    return later.filter("_rows > 0").groupBy("load_no").agg(
        F.sum("_rows").alias("filas_posteriores"),
        F.sum(F.when(restated, F.col("_rows")).otherwise(0)).alias("filas_reexpresadas"),
        F.sum(F.when(restated, F.col("_diff") * F.col("_rows"))).cast("decimal(38,6)")
        .alias("delta_co2eq"))


def edgar_filtered(build: Build) -> DataFrame:
    """EDGAR rows outside the load's country and substances, as an account row."""
    return (build.stg_edgar.filter(~F.coalesce(edgar_in_scope(build.stg_edgar), F.lit(False)))
            .agg(F.count(F.lit(1)).alias("filas"))
            .filter(F.col("filas") > 0)
            .select(F.lit("EDGAR").alias("fuente_datos_codigo"), F.lit("filtrado").alias("outcome"),
                    F.col("filas").cast("bigint"),
                    F.lit(None).cast("decimal(38,6)").alias("toneladas_co2eq")))


# -- activity fact -----------------------------------------------------------------

ACTIVITY_MEASURES = ("cantidad_actividad", "cantidad_actividad_base", "cantidad_capacidad",
                     "cantidad_capacidad_base", "factor_emision_valor")


def _unit_factors(build: Build) -> DataFrame:
    """Unit code to conversion factor; a null or zero factor counts as 1."""
    f = F.col("factor_conversion")
    return build.dim_unit.select(
        F.col("unidad_codigo").alias("_member"),
        F.when(f.isNull() | (f == 0), F.lit(1)).otherwise(f).cast(PARSE_TYPE).alias("_factor"))


def activity_rows(build: Build, ct_staging: DataFrame | None = None) -> DataFrame:
    """Located Climate Trace rows with their activity, capacity and emission factor
    read as numbers, their units' factors and ``reject_reason``.

    Numbers that are null, blank or unparsable count as 0; one too large to be stored
    stops the job. Rejects, in
    order: sin_datos (all three 0), tiempo, ubigeo, gas, sector, unidad (the
    activity unit is not a unit member). Activity converts by its unit's
    factor; capacity by its own unit's factor, unchanged when unknown.
    """
    df = climate_trace_located(build, ct_staging)
    zero = F.lit(0).cast(PARSE_TYPE)
    df = df.select(
        "*",
        F.coalesce(parse_decimal(F.col("activity")), zero).alias("_act"),
        F.when(F.abs("capacity") < float("inf"), F.col("capacity").cast(PARSE_TYPE))
        .otherwise(zero).alias("_cap"),
        F.coalesce(parse_decimal(F.col("emissions_factor")), zero).alias("_ef"),
        strip(F.col("activity_units")).alias("_aunit"),
        strip(F.col("capacity_units")).alias("_cunit"))
    factors = bounded_broadcast(_unit_factors(build))
    df = (df.join(factors.withColumnRenamed("_factor", "_af"),
                  F.col("_aunit") == F.col("_member"), "left").drop("_member")
            .join(factors.withColumnRenamed("_factor", "_cf"),
                  F.col("_cunit") == F.col("_member"), "left").drop("_member"))
    reason = first_failure([
        ("sin_datos", (F.col("_act") == 0) & (F.col("_cap") == 0) & (F.col("_ef") == 0)),
        ("tiempo", F.col("_anio").isNull()),
        ("ubigeo", F.col("_place").isNull()),
        ("gas", ~F.col("_gas").isin(GASES)),
        ("sector", F.col("_r_sector").isNull()),
        ("unidad", F.col("_af").isNull()),
    ])
    return df.select("*", reason.alias("reject_reason"))


def activity_observations(build: Build, ct_staging: DataFrame | None = None) -> DataFrame:
    """Climate Trace rows as observations of the activity fact (see :func:`activity_rows`)."""
    df = activity_rows(build, ct_staging)
    return df.select(*_activity_columns(df))


def _activity_columns(df: DataFrame) -> list[Column]:
    """The observation schema of the activity fact over :func:`activity_rows`."""
    ok = F.col("reject_reason").isNull()

    def keep(c):
        return F.when(ok, c)

    return [
        F.lit("CT").alias("fuente_datos_codigo"),
        keep(F.col("_anio")).alias("anio"), keep(F.col("_mes")).alias("mes"),
        keep(F.col("_place")).alias("codigo_ubigeo"), keep(F.col("_gas")).alias("gas_codigo"),
        keep(F.col("_r_sector")).alias("sector"), keep(F.col("_r_subsector")).alias("subsector"),
        keep(F.col("_aunit")).alias("unidad_codigo"),
        keep(round_measure(F.col("_act"))).alias("cantidad_actividad"),
        keep(round_measure(F.col("_act") * F.col("_af"))).alias("cantidad_actividad_base"),
        keep(round_measure(F.col("_cap"))).alias("cantidad_capacidad"),
        keep(round_measure(F.col("_cap") * F.coalesce(F.col("_cf"), F.lit(1).cast(PARSE_TYPE))))
        .alias("cantidad_capacidad_base"),
        keep(round_measure(F.col("_ef"))).alias("factor_emision_valor"),
        F.col("reject_reason"),
        F.when(ok, delivery_order(df)).cast(ORDER_TYPE).alias("_order")]


def settle_activity(obs: DataFrame) -> DataFrame:
    return settle(obs, ACTIVITY_GRAIN, ACTIVITY_MEASURES, "cantidad_actividad")


# -- both facts in one pass ----------------------------------------------------------

#: Grain columns that the two facts have in common.
_SHARED = ("anio", "mes", "codigo_ubigeo", "gas_codigo", "sector", "subsector")


def climate_trace_groups(build: Build) -> DataFrame:
    """Climate Trace rows settled for both facts as far as they agree.

    Rows are located, read and sorted once. Those with the same grain in both facts and
    the same two reject reasons become one row: the first in delivery order, with their
    number and tonnes. :func:`emission_groups` and :func:`activity_groups` give each fact
    its own side, which is settled further from there.
    """
    rows = activity_rows(build)
    columns = activity_observations(build).columns
    sides = [c.alias(f"_a_{name}") for c, name in zip(_activity_columns(rows), columns, strict=True)]
    both = _emission_readings(rows.select("*", *sides).drop("reject_reason"),
                              [f"_a_{name}" for name in columns])
    both = both.select(
        *(F.coalesce(c, f"_a_{c}").alias(c) for c in _SHARED),
        F.col("_a_unidad_codigo").alias("unidad_actividad"), "reject_reason",
        F.col("_a_reject_reason").alias("activity_reason"),
        F.coalesce("_order", "_a__order").alias("_order"), *MEASURES,
        *(F.col(f"_a_{c}").alias(c) for c in ACTIVITY_MEASURES))
    names = [*_SHARED, "unidad_actividad", "reject_reason", "activity_reason"]
    first = F.min(F.struct("_order", *MEASURES, *ACTIVITY_MEASURES))
    return both.groupBy(F.xxhash64(*names).alias("_hash"), *names).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("_rows"),
        F.sum("cantidad_emisiones_co2eq").alias("_tonnes"),
        F.sum("cantidad_actividad").alias("_activity_total")).select(
        *names, "_first.*", "_rows", "_tonnes", "_activity_total")


def emission_groups(groups: DataFrame) -> DataFrame:
    """:func:`climate_trace_groups` as observations of the emissions fact."""
    ok = F.col("reject_reason").isNull()
    return groups.select(
        F.lit("CT").alias("fuente_datos_codigo"), *(F.when(ok, F.col(c)).alias(c) for c in _SHARED),
        F.when(ok, F.lit(K.DEFAULT_EMISSION_TYPE[0])).alias("tipo_emision_codigo"), *MEASURES,
        "reject_reason", F.when(ok, F.col("_order")).alias("_order"), "_rows",
        F.col("_tonnes").alias("_measure_total"))


def activity_groups(groups: DataFrame) -> DataFrame:
    """:func:`climate_trace_groups` as observations of the activity fact."""
    ok = F.col("activity_reason").isNull()
    return groups.select(
        F.lit("CT").alias("fuente_datos_codigo"), *(F.when(ok, F.col(c)).alias(c) for c in _SHARED),
        F.col("unidad_actividad").alias("unidad_codigo"), *ACTIVITY_MEASURES,
        F.col("activity_reason").alias("reject_reason"), F.when(ok, F.col("_order")).alias("_order"),
        "_rows", F.col("_activity_total").alias("_measure_total"))


def settle_both(build: Build, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The settled emissions of all sources and the settled activity, with Climate Trace
    from its ``groups``."""
    climate_trace = emission_groups(groups)
    national = observations(build, ("EDGAR", "CW", "FAOSTAT")).withColumns({
        "_rows": F.lit(1).cast("bigint"), "_measure_total": F.col("cantidad_emisiones_co2eq")})
    return (settle(climate_trace.unionByName(national.select(climate_trace.columns))),
            settle_activity(activity_groups(groups)))

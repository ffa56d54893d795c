"""One function per warehouse job: ``job(spark, input_dir) -> DataFrame``.

``input_dir`` holds the seven input tables as Parquet
(``ct_source_emissions``, ``edgar_monthly``, ``cw_annual``,
``fao_emissions``, ``gadm_features``, ``sector_crosswalk``,
``unit_crosswalk``). Each job builds only what it needs from them; the
returned DataFrame is lazy unless the job has to fit a model first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huella import constants as K
from huella.operators.constraints import check_constraints
from huella.operators.nearest import nearest_overall
from huella.plans import dimensions as D
from huella.plans import facts as FX
from huella.plans import quality as Q
from huella.plans import reports as R
from huella.plans.context import Build, build_from_inputs, reused
from huella.plans.loads import Warehouse
from huella.schemas import EMISSIONS_COLUMNS, EMISSIONS_GRAIN
from huella.sources import staging as S
from huella.sources.inputs import Inputs


def _build(spark: SparkSession, input_dir: str) -> Build:
    return build_from_inputs(spark, input_dir)


# -- staging -------------------------------------------------------------------

def stage_climate_trace(spark: SparkSession, input_dir: str, max_load: int | None = None) -> DataFrame:
    """Climate Trace rows of the country, every column as delivered."""
    return S.without_positions(S.stage_climate_trace(Inputs(spark, input_dir, max_load).ct))


def stage_edgar(spark: SparkSession, input_dir: str) -> DataFrame:
    """The EDGAR monthly inventory under the warehouse's column names, all countries kept."""
    return S.without_positions(_build(spark, input_dir).stg_edgar)


def stage_climate_watch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Climate Watch annual totals under the warehouse's column names."""
    return S.without_positions(_build(spark, input_dir).stg_cw)


def stage_faostat(spark: SparkSession, input_dir: str) -> DataFrame:
    """FAOSTAT emissions, the eight renamed columns; areas are not filtered."""
    return S.without_positions(_build(spark, input_dir).stg_fao)


def stage_districts(spark: SparkSession, input_dir: str) -> DataFrame:
    """District features with names and the polygon's first vertex as their point."""
    return S.without_positions(_build(spark, input_dir).stg_gadm)


def table_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row count of each input table; null when a table cannot be read."""
    from huella.plans.loads import table_counts as counts
    return counts(spark, input_dir)


# -- dimensions --------------------------------------------------------------------

def dim_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Time dimension: every month and year the sources report; annual periods are month 0."""
    return _build(spark, input_dir).dim_time


def extend_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """The time dimension with forecast years 2025-2034 added where absent."""
    dim = _build(spark, input_dir).dim_time
    return D.extend_calendar(dim, D.calendar_extension(spark))


def dim_geography(spark: SparkSession, input_dir: str) -> DataFrame:
    """Place dimension: one member per district of the boundary file plus the national member."""
    return _build(spark, input_dir).dim_geography


def dim_sector(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sector dimension: distinct unified sectors per source classification."""
    return _build(spark, input_dir).dim_sector


def dim_emission_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emission-type dimension: FAOSTAT elements plus the default total-emissions type."""
    return _build(spark, input_dir).dim_emission_type


def dim_unit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unit dimension: crosswalk units with their metadata plus every unit the sources use."""
    return _build(spark, input_dir).dim_unit


def nearest_district_for_loose_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest district over the whole country for points without a province."""
    b = _build(spark, input_dir)
    ref = F.col("geometry_ref")
    points = (b.stg_ct.filter((ref.isNull() | (ref == "")) & F.col("lat").isNotNull()
                              & F.col("lon").isNotNull())
              .select("lat", "lon").distinct())
    return nearest_overall(points, b.districts)


def ct_place_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """District of each distinct (geometry_ref, lat, lon) of Climate Trace."""
    from huella.operators.nearest import nearest_in_province
    b = _build(spark, input_dir)
    points = b.stg_ct.select("geometry_ref", "lat", "lon").distinct()
    return nearest_in_province(points, b.province_candidates, "geometry_ref", "lat", "lon",
                               "codigo_ubigeo", K.NATIONAL_MEMBER[0])


def ct_sector_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unified sector member and tier of each distinct Climate Trace sector pair."""
    b = _build(spark, input_dir)
    pairs = b.stg_ct.select("sector", "subsector").distinct()
    out = b.sectors.resolve(pairs, K.ORIGIN["CT"], F.col("sector"), F.col("subsector"), "_r_")
    return out.select("sector", "subsector", F.col("_r_tier").cast("int").alias("tier"),
                      F.col("_r_sector").alias("sector_unificado"),
                      F.col("_r_subsector").alias("subsector_unificado"))


# -- facts -------------------------------------------------------------------------

def _source_fact(spark, input_dir, source) -> DataFrame:
    b = _build(spark, input_dir)
    return FX.loaded(FX.settle(FX.OBSERVATIONS[source](b)))


def emissions_climate_trace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Climate Trace rows of the emissions fact, at district level."""
    return _source_fact(spark, input_dir, "CT")


def emissions_edgar(spark: SparkSession, input_dir: str) -> DataFrame:
    """EDGAR rows of the emissions fact (national, monthly)."""
    return _source_fact(spark, input_dir, "EDGAR")


def emissions_climate_watch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Climate Watch rows of the emissions fact (national, annual, already CO2e)."""
    return _source_fact(spark, input_dir, "CW")


def emissions_faostat(spark: SparkSession, input_dir: str) -> DataFrame:
    """FAOSTAT rows of the emissions fact (national, annual, with emission type)."""
    return _source_fact(spark, input_dir, "FAOSTAT")


def emissions_fact(build: Build) -> DataFrame:
    """The emissions fact of a build, natural keys."""
    return build.emissions


def fact_emissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """The emissions fact of all four sources: one row per grain, original units and tCO2e."""
    return emissions_fact(_build(spark, input_dir))


def reject_account(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows of each source by outcome: filtered, rejected by reason, collided, loaded."""
    b = _build(spark, input_dir)
    return FX.account(b.settled_emissions).unionByName(FX.edgar_filtered(b))


def collision_tonnes_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows and tonnes CO2e per source and year that lost their grain to an earlier row."""
    return FX.collisions_by_year(_build(spark, input_dir).settled_emissions)


def restatement_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per Climate Trace delivery: rows restating an already loaded grain, and by how much."""
    return FX.restatements(FX.climate_trace_observations(_build(spark, input_dir)))


def unplaced_by_reason(spark: SparkSession, input_dir: str) -> DataFrame:
    """Climate Trace rows and tonnes that no district rollup has, by why they were not placed."""
    return Q.unplaced_by_reason(_build(spark, input_dir))


def unmapped_sectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Source sectors that the crosswalk does not resolve, with the rows and tonnes they cost."""
    return Q.unmapped_sectors(FX.observations(_build(spark, input_dir)))


def emission_factor_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Emissions per unit of activity that Climate Trace rows imply, beside the factors they state."""
    return Q.emission_factor_check(_build(spark, input_dir))


def source_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far two sources agree on a sector and gas over the years that both report."""
    return Q.source_agreement(fact_emissions(spark, input_dir))


def activity_fact(build: Build) -> DataFrame:
    return build.activity


def fact_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """The activity fact: Climate Trace activity, capacity and factor, raw and in base units."""
    return activity_fact(_build(spark, input_dir))


def activity_reject_account(spark: SparkSession, input_dir: str) -> DataFrame:
    """Climate Trace rows offered to the activity fact: loaded, collided, rejected by reason."""
    b = _build(spark, input_dir)
    acc = FX.account(b.settled_activity, "cantidad_actividad")
    return acc.select("outcome", "filas")


def fact_constraint_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Constraint violations of the emissions fact: missing keys or measures, repeated grains."""
    fact = fact_emissions(spark, input_dir)
    not_null = [c for c in EMISSIONS_COLUMNS if c != "subsector"]
    return check_constraints(fact, not_null, EMISSIONS_GRAIN)


# -- reports -------------------------------------------------------------------------

def emissions_row_count(spark, input_dir):
    """Row count of the emissions fact."""
    return R.emissions_row_count(fact_emissions(spark, input_dir))


def rows_by_source(spark, input_dir):
    """Emissions fact rows per data source."""
    return R.rows_by_source(fact_emissions(spark, input_dir))


def emissions_null_profile(spark, input_dir):
    """Null counts of the emissions fact's seven member keys and two measures."""
    b = _build(spark, input_dir)
    return R.emissions_null_profile(R.attach_keys(emissions_fact(b), b))


def co2e_by_source(spark, input_dir):
    """Tonnes CO2e per data source."""
    return R.co2e_by_source(fact_emissions(spark, input_dir))


def co2e_by_gas_and_source(spark, input_dir):
    """Tonnes CO2e per gas and data source."""
    return R.co2e_by_gas_and_source(fact_emissions(spark, input_dir))


def co2e_by_year(spark, input_dir):
    """Tonnes CO2e per year over all sources; overlapping sources are added, as a load check."""
    return R.co2e_by_year(fact_emissions(spark, input_dir))


def emissions_by_department(spark, input_dir):
    """Climate Trace CO2e per department and year, from the district-level fact."""
    b = _build(spark, input_dir)
    return R.emissions_by_department(emissions_fact(b), b.dim_geography)


def sector_share_by_year(spark, input_dir):
    """Each unified sector's CO2e and share of its source's yearly total."""
    return R.sector_share_by_year(fact_emissions(spark, input_dir))


def top_subsectors(spark, input_dir):
    """The ten unified sector and subsector pairs with the most CO2e, non-blank subsectors only."""
    return R.top_subsectors(fact_emissions(spark, input_dir))


def top_emitters(spark, input_dir):
    """The ten source, sector and gas combinations with the most CO2e."""
    return R.top_emitters(fact_emissions(spark, input_dir))


def _reconcile(spark, input_dir, fn):
    b = _build(spark, input_dir)
    return fn(b, emissions_fact(b))


def reconcile_climate_trace(spark, input_dir):
    """Climate Trace staging rows against Climate Trace fact rows."""
    return _reconcile(spark, input_dir, R.reconcile_climate_trace)


def reconcile_edgar(spark, input_dir):
    """EDGAR staging rows of the country and three gases against EDGAR fact rows."""
    return _reconcile(spark, input_dir, R.reconcile_edgar)


def reconcile_climate_watch(spark, input_dir):
    """Climate Watch staging rows against Climate Watch fact rows."""
    return _reconcile(spark, input_dir, R.reconcile_climate_watch)


def reconcile_faostat(spark, input_dir):
    """FAOSTAT staging rows against FAOSTAT fact rows."""
    return _reconcile(spark, input_dir, R.reconcile_faostat)


def list_emission_types(spark, input_dir):
    """The emission-type members in key order."""
    return R.list_emission_types(_build(spark, input_dir).dim_emission_type)


def sectors_by_origin(spark, input_dir):
    """Sector members per source classification."""
    return R.sectors_by_origin(_build(spark, input_dir).dim_sector)


def places_by_level(spark, input_dir):
    """Place members per geographic level."""
    return R.places_by_level(_build(spark, input_dir).dim_geography)


def unit_usage(spark, input_dir):
    """Emissions fact rows per unit."""
    b = _build(spark, input_dir)
    return R.unit_usage(emissions_fact(b), b.dim_unit)


def gas_usage(spark, input_dir):
    """Emissions fact rows per gas."""
    b = _build(spark, input_dir)
    return R.gas_usage(emissions_fact(b), b.dim_gas)


def emission_type_usage(spark, input_dir):
    """Emissions fact rows per emission type."""
    b = _build(spark, input_dir)
    return R.emission_type_usage(emissions_fact(b), b.dim_emission_type)


def activity_row_count(spark, input_dir):
    """Row count of the activity fact."""
    return R.activity_row_count(fact_activity(spark, input_dir))


def activity_null_profile(spark, input_dir):
    """Null counts of the activity fact's six member keys."""
    b = _build(spark, input_dir)
    fact = activity_fact(b).withColumn("fuente_datos_codigo", F.lit("CT"))
    return R.activity_null_profile(R.attach_keys(fact, b))


def activity_sample(spark, input_dir):
    """Five activity fact rows, the same five on every run (first in grain order)."""
    return R.activity_sample(fact_activity(spark, input_dir))


def top_activity(spark, input_dir):
    """The eight sector and subsector pairs with the largest activity in base units."""
    return R.top_activity(fact_activity(spark, input_dir))


def top_capacity(spark, input_dir):
    """The eight sector and subsector pairs with the largest capacity in base units."""
    return R.top_capacity(fact_activity(spark, input_dir))


def activity_unit_usage(spark, input_dir):
    """Activity fact rows per activity unit, with its name, category and base unit."""
    b = _build(spark, input_dir)
    return R.activity_unit_usage(activity_fact(b), b.dim_unit)


def activity_by_year(spark, input_dir):
    """Total activity in base units per year; unlike units are added, as a load check."""
    return R.activity_by_year(fact_activity(spark, input_dir))


def roll_forward(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest Climate Watch year projected one year ahead at 5% growth."""
    from huella.plans.loads import roll_forward as project
    return project(Inputs(spark, input_dir).table("cw_annual"))


# -- districts ------------------------------------------------------------------------

def district_inventory(spark, input_dir):
    """National inventories spread over districts in the pattern of the located emissions."""
    from huella.plans.districts import district_inventory as spread
    return spread(_build(spark, input_dir).summed_emissions)


def emission_hotspots(spark, input_dir):
    """Areas whose districts together emit significantly more or less than the country's, per year."""
    from huella.plans.districts import emission_hotspots as hotspots
    b = _build(spark, input_dir)
    return hotspots(b.summed_emissions, b.districts)


def change_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each year's change in emissions, split into more activity and more emissions per unit of it."""
    from huella.plans.drivers import change_drivers as drivers, yearly_activity
    build = _build(spark, input_dir)
    return drivers(build.small(yearly_activity(build)))


# -- series and forecasts ------------------------------------------------------------

def monthly_series(spark, input_dir):
    """Monthly EDGAR CO2e per gas and unified sector, subsectors pooled."""
    from huella.plans.series import monthly_series as ms
    return ms(_build(spark, input_dir).emissions)


def annual_series(spark, input_dir):
    """Climate Watch and FAOSTAT CO2e per source, gas, sector, subsector and year."""
    from huella.plans.series import annual_series as an
    return an(_build(spark, input_dir).emissions)


def monthly_series_grid(spark, input_dir):
    """Each monthly EDGAR series on a regular month grid, gaps left empty."""
    from huella.plans.series import monthly_grid, monthly_series as ms
    return monthly_grid(ms(_build(spark, input_dir).emissions))


def longest_series(spark, input_dir):
    """The five monthly EDGAR series with the most observations."""
    from huella.plans.series import longest_series as ls, monthly_series as ms
    return ls(ms(_build(spark, input_dir).emissions), K.ARIMA_SERIES)


def forecast_annual_linear(spark, input_dir):
    """Ten-year linear forecasts with 95% intervals for annual series of five or more points."""
    from huella.plans.forecast import forecast_annual_linear as fal
    from huella.plans.series import annual_series as an
    return fal(an(_build(spark, input_dir).emissions))


def forecast_monthly_linear(spark, input_dir):
    """120-month linear forecasts with 95% intervals for every monthly EDGAR series."""
    from huella.plans.forecast import forecast_monthly_linear as fml
    return fml(monthly_series_grid(spark, input_dir))


def forecast_sarima(spark, input_dir):
    """Seasonal ARIMA forecasts of the five longest monthly series."""
    from huella.plans.forecast import forecast_sarima as fs
    return fs(monthly_series_grid(spark, input_dir), longest_series(spark, input_dir))


def forecast_monthly(spark, input_dir):
    """120-month forecasts of each monthly EDGAR series: seasonal ARIMA for the longest, else linear."""
    from huella.plans.forecast import forecast_monthly as fm
    return fm(monthly_series_grid(spark, input_dir), longest_series(spark, input_dir))


def forecasts(build: Build, run_time=None) -> DataFrame:
    """History and forecasts of every series of a build, series without a
    sector member dropped (their sector never resolved, so they are absent)."""
    from huella.plans import forecast as FC
    from huella.plans import series as SR
    monthly = SR.monthly_series(build.emissions)
    annual = SR.annual_series(build.emissions)
    grid = SR.monthly_grid(monthly)
    chosen = SR.longest_series(monthly, K.ARIMA_SERIES)
    return FC.fact_forecasts(monthly, annual, FC.forecast_monthly(grid, chosen),
                             FC.forecast_annual_linear(annual), run_time)


def forecast_backtest(spark, input_dir):
    """Error of the monthly forecasts on the last 24 months of each EDGAR series, held out."""
    from huella.plans.forecast import forecast_backtest as backtest
    return backtest(monthly_series_grid(spark, input_dir))


def fact_forecasts(spark, input_dir):
    """History and forecasts of every series in one table: model, source, period, gas, sector."""
    return forecasts(_build(spark, input_dir))


def forecast_summary(spark, input_dir):
    """Forecast rows and total CO2e per source, model and history flag."""
    from huella.plans.forecast import forecast_summary as fsum
    return fsum(forecasts(_build(spark, input_dir)))


# -- mining ---------------------------------------------------------------------------

def _mining_series(b: Build) -> DataFrame:
    from huella.plans.series import mining_series as ms
    return ms(b.emissions)


def mining_series(spark, input_dir):
    """Annual CO2e per source, gas, sector and year from annual fact rows only."""
    return _mining_series(_build(spark, input_dir))


def series_profile(spark, input_dir):
    """Mean level and relative linear trend of each annual series of five or more points."""
    from huella.plans.mining import series_profile as sp
    return sp(_mining_series(_build(spark, input_dir)))


def standardize_profiles(spark, input_dir):
    """z-scores of each series profile's mean level and trend (population deviation)."""
    from huella.plans.mining import series_profile as sp, standardize
    z = standardize(sp(_mining_series(_build(spark, input_dir))))
    return z.select("fuente_datos_codigo", "gas_codigo", "sector", "subsector",
                    "z_media", "z_tendencia")


def mining_clusters(spark, input_dir):
    """Three emission profiles by k-means on standardized level and trend."""
    from huella.plans.mining import cluster_series, series_profile as sp, standardize
    return cluster_series(standardize(sp(_mining_series(_build(spark, input_dir)))))


def mining_features(spark, input_dir):
    """Each annual series point labelled ALTO or BAJO against the median of all points."""
    from huella.plans.mining import label_by_median
    return label_by_median(_mining_series(_build(spark, input_dir)))


def _tree(spark, input_dir):
    from huella.plans.mining import label_by_median, train_tree, with_feature_keys
    b = _build(spark, input_dir)
    keyed = with_feature_keys(label_by_median(_mining_series(b)), b.dim_gas, b.dim_sector)
    return train_tree(keyed)


def classify_emission_level(spark, input_dir):
    """Depth-4 tree of ALTO/BAJO on gas, sector and year; training accuracy."""
    from huella.plans.mining import classification_report
    model, accuracy, rows = _tree(spark, input_dir)
    return classification_report(spark, model, accuracy, rows)


def tree_rules(spark, input_dir):
    """The fitted decision tree as one row of readable rules, with its accuracy."""
    from huella.plans.mining import rules_table
    model, accuracy, _ = _tree(spark, input_dir)
    return rules_table(spark, model, accuracy)


def feature_importance(spark, input_dir):
    """Importance of gas, sector and year in the fitted decision tree."""
    from huella.plans.mining import importance_table
    model, _, _ = _tree(spark, input_dir)
    return importance_table(spark, model)


def mining_anomalies(spark, input_dir):
    """Isolation-forest score and flag of every point of each eligible annual series."""
    from huella.plans.mining import detect_anomalies
    return detect_anomalies(_mining_series(_build(spark, input_dir)))


def anomaly_summary(spark, input_dir):
    """Points scored, anomalies flagged and their percentage."""
    from huella.plans.mining import anomaly_summary as summary
    return summary(mining_anomalies(spark, input_dir))


# -- loads ------------------------------------------------------------------------------

def _scratch_warehouse(spark: SparkSession) -> str:
    """A new warehouse folder under the cluster's checkpoint folder."""
    import uuid
    from huella.session import checkpoint_dir
    return f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex}"


def _last_delivery(spark: SparkSession, input_dir: str) -> int:
    return Inputs(spark, input_dir).ct.agg(F.max("load_no")).first()[0]


def full_load(spark: SparkSession, input_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild a warehouse from the inputs; the emissions fact it stores."""
    from huella.plans.loads import full_load as load
    return load(spark, input_dir, warehouse_dir or _scratch_warehouse(spark))


def incremental_load(spark: SparkSession, input_dir: str, warehouse_dir: str | None = None,
                     load_no: int | None = None) -> DataFrame:
    """Apply the last Climate Trace delivery to a warehouse holding the earlier ones.

    Without a warehouse, one is first built from every earlier delivery, so
    the result can be compared with a full load through the same delivery.
    """
    from huella.plans.loads import full_load as load, incremental_load as apply
    n = load_no if load_no is not None else _last_delivery(spark, input_dir)
    if warehouse_dir is None:
        warehouse_dir = _scratch_warehouse(spark)
        load(spark, input_dir, warehouse_dir, ct_max_load=n - 1, forecast=False)
    return apply(spark, input_dir, warehouse_dir, n)


def national_release_load(spark: SparkSession, input_dir: str,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Add the latest year of EDGAR, Climate Watch and FAOSTAT to a warehouse holding the rest.

    Without a warehouse, one is first built from all earlier rows, so the result can
    be compared with a full load.
    """
    from huella.plans.loads import full_load as load, national_release_load as apply
    inputs = Inputs(spark, input_dir)
    earlier, releases = {}, {}
    for source, table, rows, year in (("EDGAR", "edgar", inputs.edgar, "year"),
                                      ("CW", "cw", inputs.cw, "anio"),
                                      ("FAOSTAT", "fao", inputs.fao, "year")):
        latest = F.lit(rows.agg(F.max(year)).first()[0])
        earlier[table], releases[source] = rows.filter(F.col(year) < latest), rows.filter(
            F.col(year) == latest)
    if warehouse_dir is None:
        warehouse_dir = _scratch_warehouse(spark)
        load(spark, input_dir, warehouse_dir, forecast=False, inputs=inputs.replacing(**earlier))
    return apply(spark, releases, warehouse_dir)


def _with_last_delivery(spark: SparkSession, input_dir: str, warehouse_dir: str | None,
                        load_no: int | None, **tables: bool) -> Warehouse:
    """A warehouse with the last delivery applied; without one, it is first built from all
    earlier deliveries, with the extra ``tables``."""
    from huella.plans.loads import full_load as load, incremental_load as apply
    n = load_no if load_no is not None else _last_delivery(spark, input_dir)
    if warehouse_dir is None:
        warehouse_dir = _scratch_warehouse(spark)
        load(spark, input_dir, warehouse_dir, ct_max_load=n - 1, forecast=False, **tables)
    apply(spark, input_dir, warehouse_dir, n)
    return Warehouse(spark, warehouse_dir)


def summed_load(spark: SparkSession, input_dir: str, warehouse_dir: str | None = None,
                load_no: int | None = None) -> DataFrame:
    """Apply the last Climate Trace delivery to a warehouse that also adds up the plants and
    fuels of a grain; the summed emissions fact afterwards."""
    from huella.plans.loads import SUMMED
    return _with_last_delivery(spark, input_dir, warehouse_dir, load_no, sums=True).read(SUMMED)


def summary_load(spark: SparkSession, input_dir: str, warehouse_dir: str | None = None,
                 load_no: int | None = None) -> DataFrame:
    """Apply the last Climate Trace delivery; the stored summary by source, year, department,
    sector and gas afterwards."""
    from huella.plans.loads import stored_summary
    return stored_summary(_with_last_delivery(spark, input_dir, warehouse_dir, load_no, summaries=True))


def reading_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every version of what Climate Trace reported per asset, gas and period, with the
    deliveries between which it held."""
    from huella.plans.sums import reading_versions
    return reading_versions(_build(spark, input_dir).readings)


def withdraw_delivery(spark: SparkSession, input_dir: str, warehouse_dir: str | None = None,
                      load_no: int = 8) -> DataFrame:
    """Take a recalled Climate Trace delivery out of a warehouse; the emissions fact afterwards.

    Without a warehouse, one is first built from every delivery.
    """
    from huella.plans.corrections import withdraw_delivery as withdraw
    from huella.plans.loads import full_load as load
    if warehouse_dir is None:
        warehouse_dir = _scratch_warehouse(spark)
        load(spark, input_dir, warehouse_dir, forecast=False)
    return withdraw(spark, warehouse_dir, load_no)


def crosswalk_load(spark: SparkSession, input_dir: str, warehouse_dir: str) -> DataFrame:
    """Apply the inputs' sector crosswalk to a warehouse that was loaded with another one; the
    emissions fact afterwards."""
    from huella.plans.corrections import apply_crosswalk
    return apply_crosswalk(Warehouse(spark, warehouse_dir), Inputs(spark, input_dir).sector_map)


def mining_load(spark: SparkSession, input_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the clusters, anomalies, labelled points and tree rules of the annual series."""
    from huella.plans.loads import mining_load as load
    return load(_build(spark, input_dir),
                Warehouse(spark, warehouse_dir or _scratch_warehouse(spark)))


def _audited(spark: SparkSession, input_dir: str) -> Warehouse:
    """A warehouse after a full load and one incremental load.

    The loads run once per session and state of the inputs; the reports on them all
    describe the same runs.
    """
    from huella.plans.loads import full_load as load, incremental_load as apply

    def run() -> Warehouse:
        root = _scratch_warehouse(spark)
        n = _last_delivery(spark, input_dir)
        load(spark, input_dir, root, ct_max_load=n - 1)
        apply(spark, input_dir, root, n)
        return Warehouse(spark, root)

    return reused(spark, input_dir, "audited", run)


def foreign_key_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, members in use and orphaned rows of the stored facts and forecasts, per dimension."""
    from huella.plans.loads import foreign_key_check as check
    return check(_audited(spark, input_dir))


def audit_load(spark, input_dir):
    """Audit rows of a full load followed by an incremental load."""
    return _audited(spark, input_dir).read("etl_audit_log")


def audit_report(spark, input_dir, load_type: str = "FULL"):
    """Steps of one load type in order, with their total duration."""
    from huella.plans.loads import audit_report as report
    return report(audit_load(spark, input_dir), load_type)


def compare_loads(spark, input_dir):
    """Steps, rows inserted and duration per load type and status."""
    from huella.plans.loads import compare_loads as compare
    return compare(audit_load(spark, input_dir))


__all__ = [n for n in dir() if not n.startswith("_")]

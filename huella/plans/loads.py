"""Loads of the warehouse: full and incremental, with an audit log.

The warehouse is a folder of Parquet tables (see :class:`Warehouse`).

* A **full load** rebuilds staging from the inputs, merges all seven
  dimensions (stored members keep their keys), replaces both facts, the
  reject account and the forecasts, extends the calendar over the forecast
  horizon, and appends one audit row per step.
* An **incremental load** applies one Climate Trace delivery, or the new
  release of a national source: it stages the files that are not staged yet,
  merges the dimension members that only they can bring, and appends to the
  facts only grains that are not stored (a row whose grain is already stored is
  a collision and changes nothing). Each step is idempotent, so applying a
  delivery twice, or again after a stop part-way, leaves the warehouse as one
  application does.

Dimensions are written as new versions and then switched to, so a stop leaves
either the old members or the new ones, never none: keys stay what facts refer to.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import cached_property, partial, reduce
from operator import and_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huella import constants as K
from huella.operators.constraints import check_references
from huella.operators.lookups import SectorResolver, bounded_broadcast
from huella.plans import dimensions as D
from huella.plans import facts as FX
from huella.plans import sums as SM
from huella.plans.context import Build
from huella.schemas import ACTIVITY_COLUMNS, ACTIVITY_GRAIN, EMISSIONS_COLUMNS, EMISSIONS_GRAIN
from huella.schemas import INPUT_SCHEMAS
from huella.sources import sinks
from huella.sources import staging as S
from huella.sources.inputs import POSITION_COLUMNS, Inputs, read_table

AUDIT_SCHEMA = ("audit_id string, load_type string, job_name string, step_name string, "
                "status string, rows_read bigint, rows_inserted bigint, rows_updated bigint, "
                "rows_skipped bigint, duration_sec decimal(10,2), error_message string, "
                "started_at timestamp_ntz, finished_at timestamp_ntz")


def table_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row count per input table; ``filas`` is null for a table that cannot be read."""
    parts = []
    for name in INPUT_SCHEMAS:
        try:
            df = read_table(spark, input_dir, name)
            rows = df.count()  # here, so that missing and broken files are both caught
        except Exception:  # an unreadable table is reported, not fatal
            rows = None
        parts.append((name, rows))
    return spark.createDataFrame(parts, "table_name string, filas bigint")


def roll_forward(cw: DataFrame, rate: float = K.GROWTH_RATE) -> DataFrame:
    """Rows of the latest year copied to the next year, value x ``rate``.

    Values multiply exactly and round half-up to 4 decimals; null stays null.
    The latest year is one scalar, broadcast to the scan.
    """
    latest = cw.agg(F.max("anio").alias("_latest"))
    factor = F.lit(str(rate)).cast("decimal(4,2)")
    return (cw.join(F.broadcast(latest), F.col("anio") == F.col("_latest"))
            .select((F.col("anio") + 1).alias("anio"), "fuente", "gas",
                    F.round(F.col("valor").cast("decimal(34,18)") * factor, 4)
                    .cast("decimal(38,4)").alias("valor"),
                    "unidad"))


# -- the warehouse -----------------------------------------------------------------

class Warehouse:
    """Paths of the warehouse tables under one root folder."""

    STAGING = {"ct": "stg_climate_trace", "edgar": "stg_edgar", "cw": "stg_climate_watch",
               "fao": "stg_faostat", "gadm": "stg_gadm", "sector_map": "mapeo_sector",
               "unit_map": "mapeo_unidad"}
    DIMENSIONS = {"dim_time": ("dim_tiempo", ["anio", "mes"], "id_tiempo"),
                  "dim_geography": ("dim_ubigeo", ["codigo_ubigeo"], "id_ubigeo"),
                  "dim_gas": ("dim_gas", ["gas_codigo"], "gas_sk"),
                  "dim_sector": ("dim_sector", ["clasificacion_origen", "sector", "subsector"],
                                 "sector_sk"),
                  "dim_source": ("dim_fuente_datos", ["fuente_datos_codigo"], "fuente_datos_sk"),
                  "dim_emission_type": ("dim_tipo_emision", ["tipo_emision_codigo"],
                                        "tipo_emision_sk"),
                  "dim_unit": ("dim_unidad", ["unidad_codigo"], "unidad_sk")}

    VERSIONED = frozenset(table for table, _, _ in DIMENSIONS.values())

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        if table in self.VERSIONED:
            return sinks.read_version(self.spark, self.path(table))
        return sinks.read_table(self.spark, self.path(table))

    def switch(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the content of a versioned table."""
        sinks.write_version(rows, self.path(table))


class StagingBuild(Build):
    """A build over the stored staging tables and mappings; dimensions are
    derived afresh from them (the members a merge brings in)."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(Inputs(warehouse.spark, warehouse.root))
        self.warehouse = warehouse
        for attr, table in Warehouse.STAGING.items():
            if attr not in ("sector_map", "unit_map"):
                self.__dict__[f"stg_{attr}"] = warehouse.read(table)

    @property
    def sector_map(self) -> DataFrame:
        return self.warehouse.read("mapeo_sector")

    @property
    def unit_map(self) -> DataFrame:
        return self.warehouse.read("mapeo_unidad")


class StoredBuild(StagingBuild):
    """A build over stored staging and the stored (merged) dimensions."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        for attr, (table, _, _) in Warehouse.DIMENSIONS.items():
            self.__dict__[attr] = warehouse.read(table)

    @cached_property
    def sectors(self) -> SectorResolver:
        """Source sectors resolve to members of the stored crosswalk alone, as in a full load;
        the stored dimension also keeps members of earlier crosswalks."""
        return SectorResolver(self.sector_map, D.dim_sector(self.sector_map), self.small)


# -- audit --------------------------------------------------------------------------

class Audit:
    """Appends one audit row per load step to the log."""

    def __init__(self, warehouse: Warehouse, load_type: str, job_name: str):
        self.warehouse = warehouse
        self.load_type = load_type
        self.job_name = job_name
        self._writing = Lock()

    @contextmanager
    def step(self, name: str):
        counts = {"read": 0, "inserted": 0, "updated": 0, "skipped": 0}
        started = datetime.now()
        t0 = time.monotonic()
        status, error = "OK", None
        try:
            yield counts
        except Exception as exc:
            status, error = "ERROR", str(exc)
            raise
        finally:
            row = (uuid.uuid4().hex, self.load_type, self.job_name, name, status,
                   int(counts["read"]), int(counts["inserted"]), int(counts["updated"]),
                   int(counts["skipped"]), Decimal(f"{time.monotonic() - t0:.2f}"), error, started,
                   datetime.now())
            with self._writing:  # steps may run side by side
                log = self.warehouse.spark.createDataFrame([row], AUDIT_SCHEMA)
                sinks.append_log(log.coalesce(1), self.warehouse.path("etl_audit_log"))


def _together(*steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other side by side: small jobs overlap."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [run.result() for run in [pool.submit(step) for step in steps]]


def _rows_at(spark: SparkSession, path: str, where=None) -> int:
    """Rows stored at ``path`` (matching ``where``); 0 when there is no table.

    Parquet keeps row counts in its file footers, so this reads no data.
    """
    stored = sinks.read_table(spark, path)
    if stored is None:
        return 0
    return stored.filter(where).count() if where is not None else stored.count()


# -- steps -----------------------------------------------------------------------------

def _stage_all(wh: Warehouse, inputs: Inputs, audit: Audit) -> None:
    stagers = {"ct": lambda: S.stage_climate_trace(inputs.ct),
               "edgar": lambda: S.stage_edgar(inputs.edgar),
               "cw": lambda: S.stage_climate_watch(inputs.cw),
               "fao": lambda: S.stage_faostat(inputs.fao),
               "gadm": lambda: S.stage_districts(inputs.gadm),
               "sector_map": lambda: inputs.sector_map,
               "unit_map": lambda: inputs.unit_map}

    def stage(key: str, make: Callable[[], DataFrame]) -> None:
        table = Warehouse.STAGING[key]
        with audit.step(f"stage {table}") as c:
            part = ["load_no"] if key == "ct" else None
            sinks.replace_table(make(), wh.path(table), part)
            c["inserted"] = _rows_at(wh.spark, wh.path(table))
            c["read"] = getattr(inputs, key).count()
            c["skipped"] = c["read"] - c["inserted"]

    _together(*(partial(stage, key, make) for key, make in stagers.items()))


def _merge_dimensions(wh: Warehouse, fresh: Build, audit: Audit,
                      only: tuple[str, ...] = tuple(Warehouse.DIMENSIONS)) -> None:
    """Merge the dimensions built from staging into the stored ones.

    A dimension that gains and changes nothing keeps its stored version.
    """
    from huella.operators.merge import assign_surrogate_keys, insert_if_absent, upsert

    def merge_one(attr: str) -> None:
        table, keys, sk = Warehouse.DIMENSIONS[attr]
        with audit.step(f"merge {table}") as c:
            members = getattr(fresh, attr).drop(sk)
            stored = wh.read(table)
            c["read"] = members.count()
            if stored is None:
                wh.switch(table, assign_surrogate_keys(members, keys, sk))
                c["inserted"] = c["read"]
                return
            insert_only = attr in ("dim_emission_type", "dim_source")
            merge = insert_if_absent if insert_only else upsert
            merged = merge(stored, members, keys, sk).checkpoint(eager=True)
            c["inserted"] = merged.count() - stored.count()
            c["updated"] = 0 if insert_only else stored.exceptAll(
                merged.select(stored.columns)).count()
            if c["inserted"] or c["updated"]:
                wh.switch(table, merged)

    if {"dim_time", "dim_unit"} & set(only):
        fresh.ct_members.schema  # both read them: find them before they start
    _together(*(partial(merge_one, attr) for attr in only))


def keyed_fact(fact: DataFrame, build: Build, grain) -> DataFrame:
    """A fact with ``fact_id`` (hash of its grain) and the members' surrogate keys."""
    from huella.plans.reports import attach_keys
    keyed = attach_keys(fact, build)
    return keyed.select(F.xxhash64(*grain).alias("fact_id"), *keyed.columns)


def _same_grain(left: DataFrame, right: DataFrame, grain) -> Column:
    """Equal grains, null parts included."""
    return reduce(and_, (left[k].eqNullSafe(right[f"_{k}"]) for k in grain))


def _write_facts(wh: Warehouse, build: Build, audit: Audit) -> None:
    """Replace both facts and the reject account by those of a full load.

    Climate Trace rows are read once for both facts; what is stored in between has one row
    for all that share their grains.
    """
    emissions, activity = FX.settle_both(
        build, build.stored(FX.climate_trace_groups(build), by_source=False))
    specs = [("fact_emisiones", emissions, EMISSIONS_COLUMNS, EMISSIONS_GRAIN,
              ["fuente_datos_codigo", "anio"]),
             ("fact_actividad_emisora", activity, ("fuente_datos_codigo", *ACTIVITY_COLUMNS),
              ACTIVITY_GRAIN, ["anio"])]

    def load(table: str, settled: DataFrame, columns, grain, parts: list[str]) -> None:
        with audit.step(f"load {table}") as c:
            settled = build.stored(settled)
            keyed = keyed_fact(FX.loaded(settled, (*columns, "load_no")), build, grain)
            sinks.replace_table(keyed, wh.path(table), parts)
            c["read"] = settled.agg(F.sum("_rows")).first()[0] or 0
            c["inserted"] = _rows_at(wh.spark, wh.path(table))
            c["skipped"] = c["read"] - c["inserted"]
            if table == "fact_emisiones":
                account = FX.account(settled).unionByName(FX.edgar_filtered(build))
                sinks.replace_table(_of_load(account, "FULL"), wh.path("cuenta_rechazos"), ["carga"])

    _together(*(partial(load, *spec) for spec in specs))


def _of_load(account: DataFrame, load: str) -> DataFrame:
    """Account rows under the name of the load that they belong to."""
    return account.withColumn("carga", F.lit(load))


def _extend_fact(wh: Warehouse, build: Build, audit: Audit, table: str, settled: DataFrame,
                 columns, grain, parts: list[str], source: str,
                 load_no: int) -> DataFrame:
    """Append the settled grains that are not stored yet; returns the settled rows
    with ``won``: whether the grain's row came with this load.

    Stored rows name the delivery they came with, so a load that is applied again
    finds its own rows and reports the same account as the first time. Only the
    partitions of the source and the years that ``settled`` holds are read.
    """
    with audit.step(f"load {table} from {source}") as c:
        settled = build.stored(settled)
        # Only these partitions can hold its grains; the calendar bounds their number.
        years = [r[0] for r in settled.filter("anio is not null").select("anio").distinct().collect()]
        stored = wh.read(table).filter(F.col("anio").isin(years)
                                       & (F.col("fuente_datos_codigo") == source))
        stored = stored.select(*[F.col(k).alias(f"_{k}") for k in grain], F.lit(True).alias("_stored"),
                               (F.col("load_no") == load_no).alias("_mine"))
        joined = build.stored(settled.join(stored, _same_grain(settled, stored, grain), "left")
                              .select(settled["*"], F.coalesce("_stored", F.lit(False)).alias("_stored"),
                                      F.coalesce("_mine", F.lit(True)).alias("won")))
        fresh = FX.loaded(joined.filter(~F.col("_stored")), (*columns, "load_no"))
        before = _rows_at(wh.spark, wh.path(table))
        sinks.append_table(keyed_fact(fresh, build, grain), wh.path(table), parts)
        c["read"] = settled.agg(F.sum("_rows")).first()[0] or 0
        c["inserted"] = _rows_at(wh.spark, wh.path(table)) - before
        c["skipped"] = c["read"] - c["inserted"]
    return joined


def _write_forecasts(wh: Warehouse, build: Build, audit: Audit) -> None:
    """Replace the stored forecasts, with their periods in the calendar and the keys
    of the members they refer to."""
    from huella.jobs import forecasts
    from huella.plans.forecast import forecast_periods, with_member_keys
    fc = forecasts(build).checkpoint(eager=True)
    with audit.step("extend dim_tiempo") as c:
        stored = wh.read("dim_tiempo")
        periods = (D.calendar_extension(wh.spark)
                   .unionByName(forecast_periods(fc)).distinct())
        merged = D.extend_calendar(stored, periods).checkpoint(eager=True)
        c["inserted"] = merged.count() - stored.count()
        if c["inserted"]:
            wh.switch("dim_tiempo", merged)
    with audit.step("load fact_predicciones") as c:
        keyed = with_member_keys(fc, wh.read("dim_tiempo"), build.dim_gas, build.dim_sector,
                                 build.dim_source)
        sinks.replace_table(keyed, wh.path("fact_predicciones"))
        c["inserted"] = _rows_at(wh.spark, wh.path("fact_predicciones"))


def _stored_fact(wh: Warehouse) -> DataFrame:
    return wh.read("fact_emisiones").select(*EMISSIONS_COLUMNS)


def full_load(spark: SparkSession, input_dir: str, warehouse_dir: str,
              ct_max_load: int | None = None, forecast: bool = True,
              inputs: Inputs | None = None, sums: bool = False,
              summaries: bool = False) -> DataFrame:
    """Rebuild the warehouse from the inputs; returns the emissions fact (natural keys).

    ``sums`` and ``summaries`` also store the summed fact and the summaries; where the
    warehouse has them already, they are always rebuilt.
    """
    wh = Warehouse(spark, warehouse_dir)
    audit = Audit(wh, "FULL", "full_load")
    inputs = inputs or Inputs(spark, input_dir, ct_max_load)
    _stage_all(wh, inputs, audit)
    _merge_dimensions(wh, StagingBuild(wh), audit)
    build = StoredBuild(wh)
    _write_facts(wh, build, audit)
    if sums or wh.read(READINGS) is not None:
        keep_sums(wh, build, audit)
    if summaries or any(wh.read(table) is not None for table, _ in SUMMARIES.values()):
        keep_summaries(wh, audit)
    with audit.step("record deliveries") as c:
        c["inserted"] = _record_deliveries(wh, wh.read("stg_climate_trace"))
    if forecast:
        _write_forecasts(wh, _with_stored_fact(wh), audit)
    return _stored_fact(wh)


def _with_stored_fact(wh: Warehouse) -> StoredBuild:
    """A build whose emissions fact is the stored one."""
    build = StoredBuild(wh)
    build.__dict__["emissions"] = _stored_fact(wh)
    return build


def _not_staged(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that staging doesn't hold yet, in as many copies as it lacks.

    Rows are known by their contents, so the same rows in other files add nothing, and a
    delivery may arrive in parts. Copies of a row share the position of the first.
    """
    values = [c for c in rows.columns if c not in POSITION_COLUMNS]

    def contents(df: DataFrame) -> DataFrame:
        return df.select("*", F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit("b"), *values).alias("_b"))

    offered = contents(rows).groupBy("_a", "_b").agg(
        F.min(F.struct(*POSITION_COLUMNS, *values)).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    held = contents(stored.select(rows.columns)).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_held"))
    lacking = F.col("_copies") - F.coalesce("_held", F.lit(0))
    return (offered.join(held, ["_a", "_b"], "left").filter(lacking > 0)
            .select("_first", F.explode(F.sequence(F.lit(1), lacking))).select("_first.*")
            .select(rows.columns))


def _stage_new(wh: Warehouse, audit: Audit, key: str, rows: DataFrame, where: Column,
               read: int | None = None) -> None:
    """Append the rows that are not staged yet; ``where`` bounds the stored rows to compare.
    ``read`` counts the rows before the country filter."""
    table = Warehouse.STAGING[key]
    with audit.step(f"stage {table}") as c:
        c["read"] = rows.count() if read is None else read
        new = _not_staged(rows, wh.read(table).filter(where)).checkpoint(eager=True)
        c["inserted"] = new.count()
        c["skipped"] = c["read"] - c["inserted"]
        if c["inserted"]:
            sinks.append_table(new, wh.path(table), ["load_no"] if key == "ct" else None)


def _members_of(wh: Warehouse, **staged: DataFrame) -> StagingBuild:
    """A build whose staging is ``staged`` alone: members that only it can bring."""
    fresh = StagingBuild(wh)
    for key in ("ct", "edgar", "cw", "fao"):
        name = f"stg_{key}"
        fresh.__dict__[name] = staged.get(key, getattr(fresh, name).filter(F.lit(False)))
    return fresh


def apply_delivery(wh: Warehouse, rows: DataFrame, load_no: int, job: str = "incremental_load",
                   audit: Audit | None = None, read: int | None = None) -> None:
    """Apply staged-shape Climate Trace rows of delivery ``load_no``.

    A delivery may arrive in parts, and a part may be applied again: rows already
    staged are left out, and facts gain only grains not stored yet. The reject
    account of the delivery covers all its parts. Deliveries are expected in
    ``load_no`` order, as they are issued. ``read`` is the number of rows before the country
    filter, for the audit log. The summed fact and the summaries follow where they are kept.
    """
    audit = audit or Audit(wh, "INCREMENTAL", job)
    delivery = F.col("load_no") == load_no
    _stage_new(wh, audit, "ct", rows.filter(delivery), delivery, read)
    staged = wh.read("stg_climate_trace").filter(delivery)
    _merge_dimensions(wh, _members_of(wh, ct=staged), audit, ("dim_time", "dim_unit"))
    build = StoredBuild(wh)

    def emissions() -> None:
        settled = _extend_fact(
            wh, build, audit, "fact_emisiones",
            FX.settle(FX.climate_trace_observations(build, staged)), EMISSIONS_COLUMNS,
            EMISSIONS_GRAIN, ["fuente_datos_codigo", "anio"], "CT", load_no)
        account = FX.account(settled, won=F.col("won"))
        sinks.replace_partitions(_of_load(account, f"CT {load_no}"), wh.path("cuenta_rechazos"), ["carga"])

    def activity() -> None:
        _extend_fact(wh, build, audit, "fact_actividad_emisora",
                     FX.settle_activity(FX.activity_observations(build, staged)),
                     ("fuente_datos_codigo", *ACTIVITY_COLUMNS), ACTIVITY_GRAIN, ["anio"], "CT", load_no)

    _together(emissions, activity, partial(_add_readings, wh, build, audit, staged, load_no))
    _summarize(wh, audit, load_no)
    with audit.step(f"record delivery {load_no}") as c:
        c["inserted"] = _record_deliveries(wh, staged)


def _record_deliveries(wh: Warehouse, staged: DataFrame) -> int:
    """List the deliveries of ``staged`` as applied, each once; returns how many are new."""
    numbers = staged.select("load_no").distinct()
    listed = wh.read("cargas_aplicadas")
    if listed is not None:
        numbers = numbers.join(listed, "load_no", "left_anti")
    new = numbers.select("load_no", F.lit(datetime.now()).cast("timestamp_ntz").alias("applied_at"))
    new = wh.spark.createDataFrame(new.collect(), "load_no int, applied_at timestamp_ntz")
    count = new.count()
    if count:
        sinks.append_table(new.coalesce(1), wh.path("cargas_aplicadas"))
    return count


# -- sums and summaries ------------------------------------------------------------------

#: Tables that are kept on request, and stay current with every load once they exist.
READINGS, SUMMED = "lecturas", "fact_emisiones_sumada"
SUMMARIES = {"fact_emisiones": ("resumen_emisiones", SM.emissions_by_delivery),
             "fact_actividad_emisora": ("resumen_actividad", SM.activity_by_delivery)}


def keep_sums(wh: Warehouse, build: Build | None = None, audit: Audit | None = None) -> None:
    """Store the summed fact beside the first-row-wins fact, with the Climate Trace readings
    that it is made of; later loads keep both current."""
    build, audit = build or StoredBuild(wh), audit or Audit(wh, "FULL", "keep_sums")
    with audit.step(f"load {READINGS}") as c:
        stored = sinks.replace_table(SM.climate_trace_readings(build), wh.path(READINGS),
                                     ["anio", "load_no"])
        c["read"], c["inserted"] = wh.read("stg_climate_trace").count(), stored.count()
        c["skipped"] = c["read"] - c["inserted"]
    with audit.step(f"load {SUMMED}") as c:
        fact = SM.summed(SM.in_force(stored)).unionByName(SM.summed(SM.edgar_readings(build)))
        c["inserted"] = sinks.replace_table(fact.unionByName(SM.annual_totals(build)), wh.path(SUMMED),
                                            ["fuente_datos_codigo", "anio"]).count()


def _add_readings(wh: Warehouse, build: Build, audit: Audit, staged: DataFrame, load_no: int) -> None:
    """Add a delivery's readings and sum up anew the years that it reports on.

    What is stored of this delivery is replaced, and years are summed from all readings
    of theirs, so a delivery may be added again at any time, also after a stop.
    """
    if wh.read(READINGS) is None:
        return
    with audit.step(f"load {SUMMED} from CT") as c:
        new = SM.climate_trace_readings(build, staged).checkpoint(eager=True)
        years = [r[0] for r in new.select("anio").distinct().collect()]
        before = wh.read(READINGS).filter(F.col("anio").isin(years))
        after = before.filter(F.col("load_no") != load_no).unionByName(new)
        known = SM.in_force(before).select(*SM.READING, F.struct("_order", *SM.CONTENT).alias("_before"))
        latest = SM.in_force(after)
        changes = latest.select(*SM.READING, F.struct("_order", *SM.CONTENT).alias("_after")).join(
            known.withColumnsRenamed({k: f"_{k}" for k in SM.READING}),
            reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SM.READING)), "left")
        counts = changes.agg(F.count_if(F.col("_before").isNull()).alias("added"),
                             F.count_if(F.col("_before") != F.col("_after")).alias("restated")).first()
        c["read"], c["inserted"], c["updated"] = staged.count(), counts["added"], counts["restated"]
        c["skipped"] = c["read"] - c["inserted"] - c["updated"]
        sinks.replace_partitions(new, wh.path(READINGS), ["anio", "load_no"])
        sinks.replace_partitions(SM.summed(latest), wh.path(SUMMED), ["fuente_datos_codigo", "anio"])


def keep_summaries(wh: Warehouse, audit: Audit | None = None) -> None:
    """Store the summaries that reports read; later loads keep them current."""
    audit = audit or Audit(wh, "FULL", "keep_summaries")
    for fact, (table, summarize) in SUMMARIES.items():
        with audit.step(f"summarize {fact}") as c:
            c["inserted"] = sinks.replace_table(summarize(wh.read(fact)), wh.path(table),
                                                ["load_no"]).count()


def _summarize(wh: Warehouse, audit: Audit, load_no: int) -> None:
    """Replace what delivery ``load_no`` (0: the national sources) adds to the stored summaries.

    Stored facts name the delivery of each row, so nothing else is read.
    """
    for fact, (table, summarize) in SUMMARIES.items():
        if wh.read(table) is None:
            continue
        with audit.step(f"summarize {fact} of {load_no}") as c:
            new = summarize(wh.read(fact).filter(F.col("load_no") == load_no)).checkpoint(eager=True)
            sinks.replace_partitions(new, wh.path(table), ["load_no"])
            c["inserted"] = new.count()


def stored_summary(wh: Warehouse, fact: str = "fact_emisiones") -> DataFrame:
    """The summary of a stored fact over all deliveries."""
    return SM.over_deliveries(wh.read(SUMMARIES[fact][0]))


#: National sources: staging key, how to stage them, dimensions they can extend.
NATIONAL = {
    "EDGAR": ("edgar", S.stage_edgar, ("dim_time", "dim_unit")),
    "CW": ("cw", S.stage_climate_watch, ("dim_time", "dim_unit")),
    "FAOSTAT": ("fao", S.stage_faostat, ("dim_time", "dim_unit", "dim_emission_type")),
}


def apply_release(wh: Warehouse, source: str, rows: DataFrame, audit: Audit | None = None) -> None:
    """Add a national source's new ``rows`` (as its input table has them, with positions).

    Years that the source reports for the first time and later additions to known
    years are treated alike: a grain that is stored stays as it is.
    """
    audit = audit or Audit(wh, "INCREMENTAL", "national_release_load")
    key, stage, dimensions = NATIONAL[source]
    staged = stage(rows).checkpoint(eager=True)
    years = [r[0] for r in staged.select("anio").distinct().collect()]
    _stage_new(wh, audit, key, staged, F.col("anio").isin(years))
    _merge_dimensions(wh, _members_of(wh, **{key: staged}), audit, dimensions)
    build = StoredBuild(wh)
    build.__dict__[f"stg_{key}"] = staged
    _extend_fact(wh, build, audit, "fact_emisiones", FX.settle(FX.OBSERVATIONS[source](build)),
                 EMISSIONS_COLUMNS, EMISSIONS_GRAIN, ["fuente_datos_codigo", "anio"], source, 0)
    _summarize(wh, audit, 0)
    if wh.read(SUMMED) is not None:
        with audit.step(f"load {SUMMED} from {source}") as c:
            whole = StoredBuild(wh)
            fact = (SM.summed(SM.edgar_readings(whole)) if source == "EDGAR" else
                    SM.annual_totals(whole).filter(F.col("fuente_datos_codigo") == source))
            sinks.replace_partitions(fact, wh.path(SUMMED), ["fuente_datos_codigo", "anio"])
            c["read"] = staged.count()


def national_release_load(spark: SparkSession, releases: dict[str, DataFrame],
                          warehouse_dir: str) -> DataFrame:
    """Add new releases of national sources (``{"EDGAR": rows, ...}``) in any order and
    bring the forecasts up to date; returns the emissions fact afterwards."""
    wh = Warehouse(spark, warehouse_dir)
    audit = Audit(wh, "INCREMENTAL", "national_release_load")
    for source, rows in releases.items():
        apply_release(wh, source, rows, audit)
    _write_forecasts(wh, _with_stored_fact(wh), audit)
    return _stored_fact(wh)


def pending_deliveries(wh: Warehouse, inputs: Inputs) -> list[int]:
    """Numbers of the Climate Trace deliveries that are not applied yet, in order."""
    numbers = inputs.ct.select("load_no").distinct()
    listed = wh.read("cargas_aplicadas")
    if listed is not None:
        numbers = numbers.join(listed, "load_no", "left_anti")
    return sorted(r[0] for r in numbers.collect())


def incremental_load(spark: SparkSession, input_dir: str, warehouse_dir: str,
                     load_no: int | None = None) -> DataFrame:
    """Apply Climate Trace delivery ``load_no`` from the inputs, or all that are not applied
    yet; returns the emissions fact afterwards. Applying one again changes nothing."""
    wh = Warehouse(spark, warehouse_dir)
    inputs = Inputs(spark, input_dir)
    for number in pending_deliveries(wh, inputs) if load_no is None else [load_no]:
        rows = inputs.ct.filter(F.col("load_no") == number)
        apply_delivery(wh, S.stage_climate_trace(rows), number, read=rows.count())
    return _stored_fact(wh)


#: The dimensions that each stored fact refers to.
REFERENCES = {
    "fact_emisiones": ("dim_time", "dim_geography", "dim_gas", "dim_sector", "dim_source",
                       "dim_emission_type", "dim_unit"),
    "fact_actividad_emisora": ("dim_time", "dim_geography", "dim_gas", "dim_sector", "dim_source",
                               "dim_unit"),
    "fact_predicciones": ("dim_time", "dim_gas", "dim_sector", "dim_source"),
}


def foreign_key_check(wh: Warehouse) -> DataFrame:
    """Rows, members in use and orphaned rows per stored fact and dimension."""
    checks = []
    for fact, dimensions in REFERENCES.items():
        tables = [Warehouse.DIMENSIONS[d] for d in dimensions]
        checks.append(check_references(wh.read(fact), {t: (wh.read(t), sk) for t, _, sk in tables})
                      .select(F.lit(fact).alias("tabla"), "*"))
    return reduce(DataFrame.unionByName, checks)


def mining_load(build: Build, wh: Warehouse) -> DataFrame:
    """Store clusters, anomalies, labelled points and tree rules of the annual series
    with the keys of their members, in place of those of an earlier run.

    Returns the rows of each stored table. Too few series or points for a model leave
    its table empty.
    """
    from huella.plans import mining as M
    from huella.plans.series import mining_series
    series = build.small(mining_series(build.emissions))

    def keyed(rows: DataFrame) -> DataFrame:
        rows = M.with_feature_keys(rows, build.dim_gas, build.dim_sector).join(
            bounded_broadcast(build.dim_source.select("fuente_datos_codigo", "fuente_datos_sk")),
            "fuente_datos_codigo", "left")
        if "anio" not in rows.columns:
            return rows
        years = build.dim_time.filter("mes = 0").select("anio", "id_tiempo")
        return rows.join(bounded_broadcast(years), "anio", "left")

    features = build.small(keyed(M.label_by_median(series)))
    if features.isEmpty():
        rules = wh.spark.createDataFrame([], M.RULES_SCHEMA)
    else:
        model, accuracy, _ = M.train_tree(features)
        rules = M.rules_table(wh.spark, model, accuracy)
    tables = {"mining_clusters": keyed(M.cluster_series(M.standardize(M.series_profile(series)))),
              "mining_anomalies": keyed(M.detect_anomalies(series)),
              "mining_features": features, "mining_rules": rules}
    counts = [(name, sinks.replace_table(rows, wh.path(name)).count()) for name, rows in tables.items()]
    return wh.spark.createDataFrame(counts, "tabla string, filas bigint")


def audit_report(log: DataFrame, load_type: str) -> DataFrame:
    """Steps of one load type in order, with the running and total duration."""
    from pyspark.sql import Window
    steps = log.filter(F.col("load_type") == load_type)
    w = Window.orderBy("started_at", "audit_id")
    whole = Window.partitionBy()
    return steps.select(
        F.row_number().over(w).alias("orden"), "job_name", "step_name", "status",
        "rows_read", "rows_inserted", "rows_updated", "rows_skipped", "duration_sec",
        F.sum("duration_sec").over(whole).alias("duracion_total"), "started_at")


def compare_loads(log: DataFrame) -> DataFrame:
    """Steps, rows inserted and duration by load type and status."""
    return log.groupBy("load_type", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("pasos"),
        F.sum("rows_inserted").cast("bigint").alias("filas_insertadas"),
        F.sum("duration_sec").alias("duracion_total"))

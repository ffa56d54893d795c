"""Corrections of a stored warehouse: recalled deliveries and new sector crosswalks.

Both change which staged rows compete for some grains of the facts. Only those grains
are settled anew, from staging; all other fact rows keep their values, and every grain
keeps its ``fact_id`` and its members' keys. Staging and the stored crosswalk, from which
the work is found, change last, so a correction that was stopped is finished by making
it again.

The stored reject account stays as it is: it tells what each load did. In the audit log,
``rows_read`` of a correction counts the fact rows that it took out, and ``rows_inserted``
those that came in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huella import constants as K
from huella.functions.periods import parse_period
from huella.functions.text import clean_key
from huella.operators.lookups import SectorResolver, bounded_broadcast
from huella.plans import dimensions as D
from huella.plans import facts as FX
from huella.plans import loads as L
from huella.plans import sums as SM
from huella.schemas import ACTIVITY_COLUMNS, ACTIVITY_GRAIN, EMISSIONS_COLUMNS, EMISSIONS_GRAIN
from huella.sources import sinks

EMISSIONS, ACTIVITY = "fact_emisiones", "fact_actividad_emisora"
#: How each fact is settled, its columns, grain and partitions.
FACTS = {
    EMISSIONS: (FX.settle, EMISSIONS_COLUMNS, EMISSIONS_GRAIN, ["fuente_datos_codigo", "anio"]),
    ACTIVITY: (FX.settle_activity, ("fuente_datos_codigo", *ACTIVITY_COLUMNS), ACTIVITY_GRAIN, ["anio"]),
}
#: Sectors whose fact rows a crosswalk is being applied to.
IN_PROGRESS = "sectores_en_curso"


def _settled(build: L.StoredBuild, table: str, observations: DataFrame) -> DataFrame:
    """New rows of a fact, with keys, from accepted observations."""
    settle, columns, grain, _ = FACTS[table]
    return L.keyed_fact(FX.loaded(settle(observations), (*columns, "load_no")), build, grain)


# -- recalled deliveries ------------------------------------------------------------------

def _years(rows: DataFrame) -> list[int]:
    """The years that rows report on; the calendar bounds their number."""
    return [r[0] for r in rows.select("anio").distinct().collect()]


def _withdraw_from_fact(wh: L.Warehouse, build: L.StoredBuild, audit: L.Audit, table: str,
                        observations: DataFrame, load_no: int) -> None:
    """Replace the fact rows of a delivery by the first remaining row of each grain."""
    _, _, grain, parts = FACTS[table]
    with audit.step(f"withdraw CT {load_no} from {table}") as c:
        ours = F.col("fuente_datos_codigo") == "CT"
        stored = wh.read(table).filter(ours)
        lost = stored.filter(F.col("load_no") == load_no)
        years = _years(lost)
        if not years:
            return
        grains = lost.select(*(F.col(k).alias(f"_{k}") for k in grain))
        open_again = observations.filter("reject_reason is null").join(
            grains, L._same_grain(observations, grains, grain), "left_semi")
        heirs = _settled(build, table, open_again).checkpoint(eager=True)
        kept = stored.filter(F.col("anio").isin(years) & (F.col("load_no") != load_no))
        c["read"], c["inserted"] = lost.count(), heirs.count()
        among = {"anio": years} | ({"fuente_datos_codigo": ["CT"]} if table == EMISSIONS else {})
        sinks.replace_partitions(kept.unionByName(heirs), wh.path(table), parts, among)


def _withdraw_from_sums(wh: L.Warehouse, audit: L.Audit, load_no: int) -> None:
    """Sum up anew the years that a delivery reports on, from the other readings."""
    readings = wh.read(L.READINGS)
    if readings is None:
        return
    with audit.step(f"withdraw CT {load_no} from {L.SUMMED}") as c:
        theirs = readings.filter(F.col("load_no") == load_no)
        years = _years(theirs)
        if not years:
            return
        c["read"] = theirs.count()
        rest = readings.filter(F.col("anio").isin(years) & (F.col("load_no") != load_no))
        sinks.replace_partitions(SM.summed(SM.in_force(rest)), wh.path(L.SUMMED),
                                 ["fuente_datos_codigo", "anio"],
                                 {"fuente_datos_codigo": ["CT"], "anio": years})
        sinks.replace_partitions(theirs.limit(0), wh.path(L.READINGS), ["anio", "load_no"],
                                 {"load_no": [load_no]})


def withdraw_delivery(spark: SparkSession, warehouse_dir: str, load_no: int) -> DataFrame:
    """Take Climate Trace delivery ``load_no`` out of a stored warehouse; returns the
    emissions fact afterwards, which equals a full load without that delivery.

    A grain that the delivery had won passes to the first remaining row of that grain.
    Staged rows of the years concerned are read once for both facts. Withdrawing a
    delivery that isn't stored changes nothing.
    """
    wh = L.Warehouse(spark, warehouse_dir)
    audit = L.Audit(wh, "CORRECTION", "withdraw_delivery")
    build = L.StoredBuild(wh)
    delivery = F.col("load_no") == load_no
    years = sorted(set().union(*(_years(wh.read(t).filter(delivery & (F.col("fuente_datos_codigo") == "CT")))
                                 for t in FACTS)))
    if years:
        year, _ = parse_period(F.col("start_time"), F.col("temporal_granularity"))
        others = wh.read("stg_climate_trace").filter(~delivery & year.isin(years))
        build.located_ct = build.stored(
            FX.climate_trace_located(build, others).select(*FX.LOCATED_COLUMNS), by_source=False)
        L._together(*(partial(_withdraw_from_fact, wh, build, audit, table, rows, load_no)
                      for table, rows in ((EMISSIONS, FX.climate_trace_observations(build)),
                                          (ACTIVITY, FX.activity_observations(build)))))
    _withdraw_from_sums(wh, audit, load_no)
    _follow_summaries(wh, audit)
    with audit.step(f"unstage CT {load_no}") as c:
        staged = wh.read("stg_climate_trace").filter(delivery)
        c["read"] = staged.count()
        if c["read"]:
            sinks.replace_partitions(staged.limit(0), wh.path("stg_climate_trace"), ["load_no"],
                                     {"load_no": [load_no]})
        listed = wh.read("cargas_aplicadas")
        if not listed.filter(delivery).isEmpty():
            sinks.replace_table(listed.filter(~delivery), wh.path("cargas_aplicadas"))
    return L._stored_fact(wh)


def _follow_summaries(wh: L.Warehouse, audit: L.Audit) -> None:
    if any(wh.read(table) is not None for table, _ in L.SUMMARIES.values()):
        L.keep_summaries(wh, audit)


# -- new crosswalks -----------------------------------------------------------------------

def _resolutions(sectors: SectorResolver) -> DataFrame:
    """Source names (``origin, s, ss``) with the member that each resolves to."""
    pairs = sectors.by_pair.select("_o", "_s", "_ss", F.col("_sec1").alias("sector"),
                                   F.col("_sub1").alias("subsector"))
    return pairs.unionByName(sectors.by_sector.select(
        "_o", "_s", F.lit(None).cast("string").alias("_ss"), F.col("_sec2").alias("sector"),
        F.col("_sub2").alias("subsector")))


def moved_sectors(before: SectorResolver, after: SectorResolver) -> DataFrame:
    """Members (``source, name, detail``: source code and cleaned names) that source rows may
    leave or come to when ``after`` takes the place of ``before``.

    All members count that any row of a changed source sector can have, before or after.
    FAOSTAT items are looked up by name and then by code, so a change of one may move
    rows of the other: there, one change concerns all members.
    """
    old, new = _resolutions(before), _resolutions(after)
    sector = F.when(F.col("_o") != K.ORIGIN["FAOSTAT"], F.col("_s")).otherwise("").alias("_s")
    changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select("_o", sector).distinct()
    codes = F.create_map(*(F.lit(x) for code, origin in K.ORIGIN.items() for x in (origin, code)))
    return (old.unionByName(new).filter("sector is not null")
            .select("_o", sector, "sector", "subsector").join(changed, ["_o", "_s"], "left_semi")
            .select(F.try_element_at(codes, "_o").alias("source"), *_names("sector", "subsector"))
            .distinct())


def _names(sector: str, subsector: str) -> Sequence:
    return clean_key(sector).alias("name"), clean_key(subsector).alias("detail")


def _of_sectors(rows: DataFrame, sectors: DataFrame, how: str = "left_semi") -> DataFrame:
    """Fact rows or observations that belong to ``sectors``; with ``left_anti``, all others."""
    name, detail = (clean_key(rows[c]) for c in ("sector", "subsector"))
    return rows.join(bounded_broadcast(sectors), (rows["fuente_datos_codigo"] == sectors["source"])
                     & name.eqNullSafe(sectors["name"]) & detail.eqNullSafe(sectors["detail"]), how)


def changes_by_source(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per source, the fact rows ``moved`` (equal but for their sector), ``inserted`` and
    ``removed`` between two states."""
    sides = before.select(*columns, F.lit(-1).alias("_n")).unionByName(
        after.select(*columns, F.lit(1).alias("_n")))
    changed = sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n != 0")
    rest = [c for c in columns if c not in ("sector", "subsector")]
    moves = changed.groupBy(*rest).agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("_in"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("_out"))
    both = F.least("_in", "_out")
    return moves.groupBy("fuente_datos_codigo").agg(
        F.sum(both).alias("moved"), F.sum(F.col("_in") - both).alias("inserted"),
        F.sum(F.col("_out") - both).alias("removed"))


def _resettle(wh: L.Warehouse, build: L.StoredBuild, audit: L.Audit, table: str, source: str,
              observations: DataFrame, sectors: DataFrame) -> None:
    """Settle anew all grains of a source that belong to ``sectors``."""
    _, columns, _, parts = FACTS[table]
    with audit.step(f"new sectors in {table} of {source}") as c:
        stored = wh.read(table).filter(F.col("fuente_datos_codigo") == source)
        accepted = observations.filter("reject_reason is null")
        new = build.stored(_settled(build, table, _of_sectors(accepted, sectors)))
        changes = changes_by_source(_of_sectors(stored, sectors), new, (*columns, "load_no")).first()
        if changes is None:
            return
        among = {"fuente_datos_codigo": [source]} if table == EMISSIONS else {}
        sinks.replace_partitions(_of_sectors(stored, sectors, "left_anti").unionByName(new),
                                 wh.path(table), parts, among)
        c["read"], c["inserted"], c["updated"] = changes["removed"], changes["inserted"], changes["moved"]


def apply_crosswalk(wh: L.Warehouse, crosswalk: DataFrame, forecast: bool = True) -> DataFrame:
    """Apply a completed or corrected sector crosswalk to a stored warehouse; returns the
    emissions fact afterwards, which equals a full load with that crosswalk.

    Only fact rows of sectors that the change concerns are settled anew, among all staged
    rows of those sectors. Stored members keep their keys, also those that the crosswalk
    no longer has. ``rows_updated`` of the audit log counts rows that moved to another
    sector. With ``forecast``, the stored forecasts follow.
    """
    audit = L.Audit(wh, "CORRECTION", "crosswalk_load")
    crosswalk = crosswalk.checkpoint(eager=True)
    fresh = L.StagingBuild(wh)
    fresh.__dict__["dim_sector"] = fresh.small(D.dim_sector(crosswalk))
    L._merge_dimensions(wh, fresh, audit, ("dim_sector",))

    def build() -> L.StoredBuild:
        made = L.StoredBuild(wh)
        made.__dict__["sectors"] = sectors
        return made

    sectors = SectorResolver(crosswalk, fresh.dim_sector, fresh.small)
    moved = moved_sectors(L.StoredBuild(wh).sectors, sectors)
    unfinished = wh.read(IN_PROGRESS)
    if unfinished is not None:  # sectors that a stopped run may have left half changed
        moved = moved.unionByName(unfinished).distinct()
    moved = moved.checkpoint(eager=True)
    sources = [r[0] for r in moved.select("source").distinct().orderBy("source").collect()]
    if sources:
        sinks.replace_table(moved, wh.path(IN_PROGRESS))
        now = build()
        if "CT" in sources:
            staged = wh.read("stg_climate_trace")
            named = now.sectors.resolve(staged, K.ORIGIN["CT"], F.col("sector"), F.col("subsector"), "_r_")
            theirs = moved.filter("source = 'CT'")
            concerned = named.join(bounded_broadcast(theirs), clean_key("_r_sector").eqNullSafe(theirs["name"])
                                   & clean_key("_r_subsector").eqNullSafe(theirs["detail"]), "left_semi")
            now.located_ct = now.stored(FX.climate_trace_located(now, concerned.select(staged.columns))
                                        .select(*FX.LOCATED_COLUMNS), by_source=False)
            _resettle(wh, now, audit, ACTIVITY, "CT", FX.activity_observations(now), moved)
        for source in sources:
            _resettle(wh, now, audit, EMISSIONS, source, FX.OBSERVATIONS[source](now), moved)
        if wh.read(L.READINGS) is not None:
            L.keep_sums(wh, build(), audit)
        _follow_summaries(wh, audit)
    if forecast and (sources or wh.read("fact_predicciones") is None):
        L._write_forecasts(wh, L._with_stored_fact(wh), audit)
    with audit.step("replace mapeo_sector") as c:
        c["inserted"] = sinks.replace_table(crosswalk, wh.path("mapeo_sector")).count()
        sinks.replace_table(moved.limit(0), wh.path(IN_PROGRESS))
    return L._stored_fact(wh)

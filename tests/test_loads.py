"""Loads are safe to repeat and to stop, and their accounts are true."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from huella import jobs
from huella.operators.constraints import check_references
from huella.plans.context import build_from_inputs
from huella.plans.loads import Warehouse, full_load, incremental_load, pending_deliveries, stored_summary
from huella.plans.facts import ORDER_TYPE
from huella.plans.sums import (emissions_by_delivery, in_force, over_deliveries, reading_versions,
                               summed)
from huella.sources import sinks
from huella.sources.inputs import Inputs


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def last(spark, smallest):
    """The last delivery that brings new grains."""
    settled = build_from_inputs(spark, smallest).settled_emissions
    return settled.filter("fuente_datos_codigo = 'CT'").agg(F.max("load_no")).first()[0]


@pytest.fixture(scope="module")
def loaded(spark, smallest, last, tmp_path_factory):
    """A warehouse with that delivery applied to the earlier ones, sums and summaries too."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    full_load(spark, smallest, root, ct_max_load=last - 1, forecast=False, sums=True, summaries=True)
    incremental_load(spark, smallest, root, last)
    return Warehouse(spark, root)


def _last_run(wh, start: str) -> dict:
    log = wh.read("etl_audit_log").filter(F.col("load_type") == "INCREMENTAL")
    return log.filter(F.col("step_name").startswith(start)).orderBy(F.desc("started_at")).first().asDict()


def test_the_same_rows_in_other_files_add_nothing(spark, smallest, last, loaded, tmp_path):
    first = _last_run(loaded, "load fact_emisiones from")
    before = {t: _rows(loaded.read(t)) for t in (
        "stg_climate_trace", "fact_emisiones", "fact_actividad_emisora", "cuenta_rechazos",
        "fact_emisiones_sumada", "lecturas", "resumen_emisiones", "resumen_actividad", "cargas_aplicadas")}
    copy = str(tmp_path / "copy")
    shutil.copytree(smallest, copy, ignore=shutil.ignore_patterns("ct_source*"))
    os.chmod(copy, 0o755)  # the copy of a read-only folder is read-only, too
    rows = spark.read.parquet(f"{smallest}/ct_source_emissions.parquet")
    delivered = rows.filter(F.col("load_no") == last)
    abroad = delivered.limit(1).withColumn("iso3_country", F.lit("CHL"))
    rows.union(abroad).repartition(3).write.parquet(f"{copy}/ct_source_emissions.parquet")
    incremental_load(spark, copy, loaded.root, last)
    staging = _last_run(loaded, "stage stg_climate_trace")
    assert staging["rows_inserted"] == 0 and staging["rows_skipped"] == staging["rows_read"]
    assert staging["rows_read"] == delivered.count() + 1  # the row from abroad was read, too
    positions = {"_file", "_row", "_order"}
    for table, rows in before.items():
        now = loaded.read(table)
        if positions & set(now.columns):
            continue  # compared without positions below
        assert _rows(now) == rows, table
    assert loaded.read("stg_climate_trace").count() == sum(before["stg_climate_trace"].values())
    assert loaded.read("lecturas").count() == sum(before["lecturas"].values())
    again = _last_run(loaded, "load fact_emisiones from")
    assert first["rows_inserted"] > 0 and again["rows_inserted"] == 0
    assert again["rows_read"] == again["rows_skipped"] == first["rows_read"]
    assert _last_run(loaded, "load fact_emisiones_sumada from")["rows_inserted"] == 0


def test_each_applied_delivery_is_listed_once(spark, smallest, last, loaded):
    listed = [r[0] for r in loaded.read("cargas_aplicadas").select("load_no").collect()]
    assert sorted(listed) == sorted({r[0] for r in loaded.read("stg_climate_trace").select("load_no").collect()})
    assert not {n for n in pending_deliveries(loaded, Inputs(spark, smallest)) if n <= last} & set(listed)


def test_sums_and_summaries_after_a_delivery_equal_those_of_the_whole(spark, smallest, last, loaded):
    whole = build_from_inputs(spark, smallest, last)
    columns = whole.summed_emissions.columns
    assert _rows(loaded.read("fact_emisiones_sumada").select(columns)) == _rows(whole.summed_emissions)
    fact = loaded.read("fact_emisiones")
    summary = stored_summary(loaded)
    assert _rows(summary) == _rows(over_deliveries(emissions_by_delivery(fact)).select(summary.columns))
    assert summary.agg(F.sum("filas")).first()[0] == fact.count()
    activity = stored_summary(loaded, "fact_actividad_emisora")
    assert activity.agg(F.sum("filas")).first()[0] == loaded.read("fact_actividad_emisora").count()


def test_restated_readings(spark):
    """Two plants report 5 and 7 tonnes, then the first restates its 5 as 6, elsewhere."""
    def row(load_no, plant, place, tonnes):
        return ("CT", str(plant), 2022, 3, "CO2", load_no, (load_no, None, plant, "f", 1), place, "Energia", "",
                "EMISIONES", "T", Decimal(tonnes), Decimal(tonnes))
    schema = ("fuente_datos_codigo string, linea string, anio int, mes int, gas_codigo string, load_no int, "
              f"_order {ORDER_TYPE}, codigo_ubigeo string, sector string, subsector string, "
              "tipo_emision_codigo string, unidad_codigo string, cantidad_emisiones decimal(18,6), "
              "cantidad_emisiones_co2eq decimal(18,6)")
    first = [row(1, 1, "PER.1", 5), row(1, 2, "PER.1", 7)]
    later = [row(2, 1, "PER.1", 5), row(3, 1, "PER.2", 6)]

    def sums(rows):
        fact = summed(in_force(spark.createDataFrame(rows, schema)))
        return {r["codigo_ubigeo"]: r["cantidad_emisiones"] for r in fact.collect()}
    assert sums(first) == {"PER.1": 12} and sums(first + later) == {"PER.1": 7, "PER.2": 6}
    versions = reading_versions(spark.createDataFrame(first + later, schema)).collect()
    assert sorted((r["source_id"], r["desde_carga"], r["hasta_carga"] or 0) for r in versions) == [
        (1, 1, 3), (1, 3, 0), (2, 1, 0)]


def test_the_account_of_a_delivery_matches_the_rows_inserted(last, loaded):
    account = {r["outcome"]: r["filas"] for r in loaded.read("cuenta_rechazos")
               .filter(F.col("carga") == f"CT {last}").collect()}
    fact = loaded.read("fact_emisiones").filter(
        (F.col("fuente_datos_codigo") == "CT") & (F.col("load_no") == last))
    assert account["cargado"] == fact.count()
    staged = loaded.read("stg_climate_trace").filter(F.col("load_no") == last).count()
    assert sum(account.values()) == staged


def test_a_stop_while_a_dimension_is_written_keeps_the_old_one(spark, tmp_path):
    path = str(tmp_path / "dim")
    assert sinks.read_version(spark, path) is None
    sinks.write_version(spark.createDataFrame([(1, "a")], "sk int, code string"), path)
    stopped = spark.range(4).select(F.raise_error(F.lit("stopped")).cast("int").alias("sk"))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_version(stopped, path)
    assert _rows(sinks.read_version(spark, path)) == Counter([(1, "a")])
    sinks.write_version(spark.createDataFrame([(1, "b")], "sk int, code string"), path)
    assert _rows(sinks.read_version(spark, path)) == Counter([(1, "b")])


def test_a_stop_while_a_table_is_replaced_keeps_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "fact")
    old = Counter([(1, 2021), (2, 2022), (3, None)])
    sinks.replace_table(spark.createDataFrame(list(old), "v int, anio int"), path, ["anio"])
    stopped = spark.range(90).select(F.when(F.col("id") > 80, F.raise_error(F.lit("stopped")))
                                     .otherwise(F.col("id")).cast("int").alias("v"), F.lit(2021).alias("anio"))
    for write in (sinks.replace_table, sinks.append_table, sinks.replace_partitions):
        with pytest.raises(Exception, match="stopped"):
            write(stopped, path, ["anio"])
        assert _rows(sinks.read_table(spark, path)) == old
    new = sinks.read_table(spark, path).selectExpr("v + 10 as v", "anio").filter("anio = 2021")
    sinks.replace_partitions(new, path, ["anio"])  # computed from the table itself
    assert _rows(sinks.read_table(spark, path)) == Counter([(11, 2021), (2, 2022), (3, None)])
    sinks.replace_table(new.filter("v < 0"), path, ["anio"])
    assert sinks.read_table(spark, path).isEmpty()


def test_national_releases_equal_a_full_load_in_any_number(spark, smallest, tmp_path):
    whole = _rows(jobs.fact_emissions(spark, smallest))
    first = jobs.national_release_load(spark, smallest)
    assert _rows(first) == whole
    root = first.inputFiles()[0].split("/fact_emisiones/")[0]
    assert _rows(jobs.national_release_load(spark, smallest, root)) == whole
    assert Warehouse(spark, root).read("stg_edgar").count() == spark.read.parquet(
        f"{smallest}/edgar_monthly.parquet").count()


def test_every_key_refers_to_a_member(spark, smallest):
    got = jobs.foreign_key_check(spark, smallest).collect()
    assert len(got) == 17 and all(r["huerfanas"] == 0 and r["miembros"] > 0 for r in got)
    members = spark.createDataFrame([(1,), (2,)], "sk int")
    fact = spark.createDataFrame([(1,), (1,), (7,), (None,)], "sk int")
    assert [tuple(r) for r in check_references(fact, {"d": (members, "sk")}).collect()] == [("d", 4, 1, 2)]


def test_a_second_mining_load_replaces_the_first(spark, smallest, tmp_path):
    root = str(tmp_path / "warehouse")
    first = _rows(jobs.mining_load(spark, smallest, root))
    assert _rows(jobs.mining_load(spark, smallest, root)) == first
    counts = dict(first.keys())
    assert counts["mining_clusters"] == jobs.series_profile(spark, smallest).count()
    assert counts["mining_features"] == jobs.mining_series(spark, smallest).count()
    assert counts["mining_rules"] == 1
    keys = ("id_tiempo", "gas_sk", "sector_sk", "fuente_datos_sk")
    stored = Warehouse(spark, root).read("mining_anomalies")
    assert stored.filter(" or ".join(f"{k} is null" for k in keys)).isEmpty()

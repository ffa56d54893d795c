"""Recalled deliveries and new crosswalks leave what a full load would have stored."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import frames
from huella import jobs
from huella.plans import corrections, loads, sql
from huella.plans.loads import Warehouse, full_load, incremental_load, stored_summary
from huella.plans.sums import emissions_by_delivery, over_deliveries
from huella.schemas import ACTIVITY_COLUMNS
from huella.sources import sinks
from huella.sources.inputs import Inputs


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _last_step(wh, name: str) -> dict:
    log = wh.read("etl_audit_log").filter(F.col("step_name") == name)
    return log.orderBy(F.desc("started_at")).first().asDict()


@pytest.fixture(scope="module")
def older(spark, smallest):
    """A crosswalk that lacks some rows and has others under another sector."""
    rows = Inputs(spark, smallest).sector_map.filter("map_order % 20 != 0")
    renamed = F.when(F.col("map_order") % 7 == 0, F.lit("Otro")).otherwise(F.col("sector_unificado"))
    return rows.withColumn("sector_unificado", renamed)


@pytest.fixture(scope="module")
def warehouse(spark, smallest, older, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    full_load(spark, smallest, root, forecast=False, summaries=True, sums=True,
              inputs=Inputs(spark, smallest).replacing(sector_map=older))
    return Warehouse(spark, root)


def test_new_crosswalk_equals_a_full_load(spark, smallest, warehouse, monkeypatch):
    whole = Inputs(spark, smallest).sector_map
    keys = _rows(warehouse.read("dim_sector").select("sector_sk", "clasificacion_origen", "sector", "subsector"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the activity fact is corrected, then the run ends
        patch.setitem(corrections.FX.OBSERVATIONS, "CT", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.apply_crosswalk(warehouse, whole, forecast=False)
    got = corrections.apply_crosswalk(warehouse, whole, forecast=False).collect()
    want = frames.sql_rows(frames.duck(smallest), sql.FACT_EMISSIONS)
    assert frames.diff(got, want) == ""
    assert _rows(warehouse.read("fact_actividad_emisora").select(*ACTIVITY_COLUMNS)) == _rows(
        jobs.fact_activity(spark, smallest))
    assert not keys - _rows(warehouse.read("dim_sector").select(
        "sector_sk", "clasificacion_origen", "sector", "subsector"))
    assert _last_step(warehouse, "new sectors in fact_emisiones of CT")["rows_updated"] > 0

    steps = warehouse.read("etl_audit_log").filter("step_name like 'new sectors%'").count()
    corrections.apply_crosswalk(warehouse, whole, forecast=False)
    assert warehouse.read("etl_audit_log").filter("step_name like 'new sectors%'").count() == steps


def test_withdrawn_delivery_equals_a_full_load_without_it(spark, smallest, warehouse):
    corrections.apply_crosswalk(warehouse, Inputs(spark, smallest).sector_map, forecast=False)
    stays = warehouse.read("fact_emisiones").filter("load_no != 8").select("fact_id", "id_ubigeo", "sector_sk")
    ids = _rows(stays)
    want = frames.sql_rows(frames.duck(smallest), sql.WITHDRAW_DELIVERY)
    assert frames.diff(jobs.withdraw_delivery(spark, smallest, warehouse.root).collect(), want) == ""
    first = _last_step(warehouse, "withdraw CT 8 from fact_emisiones")
    assert first["rows_read"] > first["rows_inserted"] > 0
    assert not ids - _rows(warehouse.read("fact_emisiones").select("fact_id", "id_ubigeo", "sector_sk"))
    assert warehouse.read("stg_climate_trace").filter("load_no = 8").isEmpty()
    assert warehouse.read("cargas_aplicadas").filter("load_no = 8").isEmpty()
    assert _rows(stored_summary(warehouse)) == _rows(
        over_deliveries(emissions_by_delivery(warehouse.read("fact_emisiones"))))
    without = frames.sql_rows(frames.duck(smallest), sql.SUMMED_LOAD.replace(
        "FROM ct_source_emissions)", "FROM ct_source_emissions WHERE load_no <> 8)"))
    assert frames.diff(warehouse.read(loads.SUMMED).collect(), without) == ""


def test_last_delivery_comes_back_after_its_withdrawal(spark, smallest, warehouse):
    last = warehouse.read("fact_emisiones").agg(F.max("load_no")).first()[0]
    before = _rows(warehouse.read("fact_emisiones"))
    jobs.withdraw_delivery(spark, smallest, warehouse.root, last)
    assert warehouse.read("fact_emisiones").filter(F.col("load_no") == last).isEmpty()
    incremental_load(spark, smallest, warehouse.root, last)
    assert _rows(warehouse.read("fact_emisiones")) == before


def test_rows_that_change_only_their_sector_have_moved(spark):
    columns = ("fuente_datos_codigo", "anio", "sector", "subsector")
    before = spark.createDataFrame([("CT", 1, "a", ""), ("CT", 2, "a", ""), ("CW", 1, "a", "")], list(columns))
    after = spark.createDataFrame([("CT", 1, "b", ""), ("CT", 3, "a", ""), ("CW", 1, "a", "")], list(columns))
    assert _rows(corrections.changes_by_source(before, after, columns)) == Counter([("CT", 1, 1, 1)])


def test_partitions_without_new_rows_are_emptied(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.replace_table(spark.range(6).selectExpr("id", "id % 3 as part"), path, ["part"])
    sinks.replace_partitions(spark.createDataFrame([(9, 1)], "id long, part long"), path, ["part"],
                             {"part": [0, 1]})
    assert _rows(sinks.read_table(spark, path)) == Counter([(9, 1), (2, 2), (5, 2)])

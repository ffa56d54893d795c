"""Laws of the jobs: accounting, loads, forecasts and mining on known inputs."""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from huella import jobs
from huella.plans import dimensions as D
from huella.plans.forecast import forecast_annual_linear
from huella.plans.loads import Warehouse, full_load, incremental_load, roll_forward
from huella.plans.mining import cluster_series, label_by_median, series_profile


def test_every_row_is_accounted_for(spark, odd):
    account = jobs.reject_account(spark, odd).groupBy("fuente_datos_codigo").agg(
        F.sum("filas").alias("n"))
    got = {r[0]: r[1] for r in account.collect()}
    ct = spark.read.parquet(f"{odd}/ct_source_emissions.parquet")
    assert got["CT"] == ct.filter(F.col("iso3_country") == "PER").count()
    assert got["EDGAR"] == spark.read.parquet(f"{odd}/edgar_monthly.parquet").count()
    assert got["CW"] == spark.read.parquet(f"{odd}/cw_annual.parquet").count()
    assert got["FAOSTAT"] == spark.read.parquet(f"{odd}/fao_emissions.parquet").count()
    activity = jobs.activity_reject_account(spark, odd).agg(F.sum("filas")).first()[0]
    assert activity == got["CT"]


def test_fact_does_not_depend_on_partitioning(spark, smallest):
    from huella.plans.context import forget_builds
    base = Counter(map(tuple, jobs.fact_emissions(spark, smallest).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    forget_builds()
    try:
        other = Counter(map(tuple, jobs.fact_emissions(spark, smallest).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        forget_builds()
    assert base == other


def test_incremental_equals_full_and_reapplying_changes_nothing(spark, smallest):
    last = spark.read.parquet(f"{smallest}/ct_source_emissions.parquet").agg(
        F.max("load_no")).first()[0]
    root = tempfile.mkdtemp(prefix="run-")
    full_load(spark, smallest, root, ct_max_load=last - 1, forecast=False)
    once = Counter(map(tuple, incremental_load(spark, smallest, root, last).collect()))
    twice = Counter(map(tuple, incremental_load(spark, smallest, root, last).collect()))
    full = Counter(map(tuple, jobs.fact_emissions(spark, smallest).collect()))
    assert once == full
    assert twice == once
    rerun = tempfile.mkdtemp(prefix="run-")
    first = Counter(map(tuple, full_load(spark, smallest, rerun, forecast=False).collect()))
    keys = {r.codigo_ubigeo: r.id_ubigeo for r in Warehouse(spark, rerun).read("dim_ubigeo").collect()}
    second = Counter(map(tuple, full_load(spark, smallest, rerun, forecast=False).collect()))
    assert first == second
    again = {r.codigo_ubigeo: r.id_ubigeo for r in Warehouse(spark, rerun).read("dim_ubigeo").collect()}
    assert again == keys


def test_extend_calendar_adds_130_members_once(spark):
    empty = spark.createDataFrame([], "id_tiempo int, anio int, mes int, granularidad string, "
                                      "flag_mensual int, trimestre int, fecha_inicio date")
    ext = D.calendar_extension(spark)
    once = D.extend_calendar(empty, ext)
    twice = D.extend_calendar(once, ext)
    assert once.count() == 130 and twice.count() == 130


def test_roll_forward_example(spark):
    cw = spark.createDataFrame([(2023, "Energy", "CO2", Decimal("10.1234"), "MtCO2e"),
                                (2022, "Energy", "CO2", Decimal("9"), "MtCO2e"),
                                (2023, "Waste", "CH4", None, "MtCO2e")],
                               "anio int, fuente string, gas string, valor decimal(38,18), unidad string")
    got = sorted(tuple(r) for r in roll_forward(cw).collect())
    assert got == [(2024, "Energy", "CO2", Decimal("10.6296"), "MtCO2e"),
                   (2024, "Waste", "CH4", None, "MtCO2e")]


def _series(spark, values, key="s"):
    rows = [("CW", "CO2", key, "", 2000 + i, Decimal(str(v))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "fuente_datos_codigo string, gas_codigo string, "
                                       "sector string, subsector string, anio int, co2eq decimal(38,6)")


def test_linear_forecast_closed_form(spark):
    fc = forecast_annual_linear(_series(spark, [10, 12, 15, 15, 18])).orderBy("anio").first()
    assert fc.anio == 2005
    assert abs(fc.pronostico - 19.7) < 1e-9
    assert abs(fc.inferior - 17.043722) < 1e-6 and abs(fc.superior - 22.356278) < 1e-6
    assert forecast_annual_linear(_series(spark, [1, 2, 3, 4])).count() == 0


def test_profile_and_labels(spark):
    prof = series_profile(_series(spark, [10, 12, 15, 15, 18])).first()
    assert prof.media == 14 and abs(prof.tendencia - 0.135714) < 1e-6
    labels = label_by_median(_series(spark, list(range(1, 12)))).groupBy("nivel_emision").count()
    assert {r[0]: r[1] for r in labels.collect()} == {"ALTO": 5, "BAJO": 6}


def test_clusters_are_labelled_by_trend_and_level(spark):
    # Three well separated groups of made-up profiles: (mean, trend) near
    # (10, 0.02), (50, 0) and (90, 0.01).
    rows = []
    for i, (m, t) in enumerate([(10, 0.02), (50, 0.0), (90, 0.005)]):
        for j in range(4):
            rows.append(("CW", "CO2", f"s{i}{j}", "", m + j * 0.1, t + j * 1e-4))
    prof = spark.createDataFrame(rows, "fuente_datos_codigo string, gas_codigo string, sector string, "
                                       "subsector string, media double, tendencia double")
    from huella.plans.mining import standardize
    out = cluster_series(standardize(prof))
    labels = {r.sector[:2]: (r.cluster_id, r.cluster_label) for r in out.collect()}
    assert labels == {"s0": (0, "CRECIMIENTO ALTO"), "s1": (1, "ESTABLE BAJO"),
                      "s2": (2, "ESTABLE ALTO")}


def test_departments_add_up_to_the_climate_trace_total(spark, smallest):
    by_department = jobs.emissions_by_department(spark, smallest).groupBy("anio").agg(
        F.sum("total_co2eq").alias("t"), F.sum("filas").alias("n"))
    ct = jobs.fact_emissions(spark, smallest).filter(F.col("fuente_datos_codigo") == "CT")
    per_year = ct.groupBy("anio").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum("cantidad_emisiones_co2eq").alias("exact"))
    got = {r.anio: (r.n, r.t) for r in by_department.collect()}
    for r in per_year.collect():
        n, t = got[r.anio]
        assert n == r.n
        assert abs(t - r.exact) <= Decimal("0.005") * 40


def test_audit_reports_describe_the_same_runs(spark, smallest):
    log = jobs.audit_load(spark, smallest).collect()
    assert {r.load_type for r in log} == {"FULL", "INCREMENTAL"}
    assert all(r.status == "OK" and r.error_message is None for r in log)
    assert all(r.rows_inserted >= 0 and r.duration_sec >= 0 for r in log)
    full = [r for r in log if r.load_type == "FULL"]
    report = jobs.audit_report(spark, smallest, "FULL").collect()
    assert [r.orden for r in report] == list(range(1, len(full) + 1))
    assert {r.step_name for r in report} == {r.step_name for r in full}
    assert report[0].duracion_total == sum(r.duration_sec for r in full)
    compared = {(r.load_type, r.status): r for r in jobs.compare_loads(spark, smallest).collect()}
    for load_type in ("FULL", "INCREMENTAL"):
        rows = [r for r in log if r.load_type == load_type]
        assert compared[(load_type, "OK")].pasos == len(rows)
        assert compared[(load_type, "OK")].filas_insertadas == sum(r.rows_inserted for r in rows)

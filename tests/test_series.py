"""Series, profiles and the level classifier on small series worked out by hand
(all values are made up)."""

from __future__ import annotations

from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from huella.plans import forecast, mining, series

FACT = ("fuente_datos_codigo string, gas_codigo string, sector string, subsector string, "
        "anio int, mes int, cantidad_emisiones_co2eq decimal(18,6)")


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        ("EDGAR", "CO2", "Energy", "a", 2000, 11, Dec(1)),
        ("EDGAR", "CO2", "Energy", "b", 2000, 11, Dec(2)),
        ("EDGAR", "CO2", "Energy", "a", 2001, 2, Dec(5)),
        ("EDGAR", "CH4", "Waste", "", 2000, 1, Dec(4)),
        ("EDGAR", "CH4", "Waste", "", 2000, 2, Dec(6)),
        ("EDGAR", "CH4", "Waste", "", 2000, 0, Dec(100)),
        ("CW", "CO2", "Energy", "", 2000, 0, Dec(7)),
        ("FAOSTAT", "CH4", "Farms", "Rice", 2000, 0, Dec(8)),
        ("FAOSTAT", "CH4", "Farms", "Rice", 2000, 0, Dec(9)),
        ("CT", "CO2", "Energy", "", 2022, 0, Dec(3)),
    ], FACT)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_series_of_the_fact(fact):
    assert rows(series.monthly_series(fact)) == [
        ("CH4", "Waste", 2000, 1, Dec(4)), ("CH4", "Waste", 2000, 2, Dec(6)),
        ("CO2", "Energy", 2000, 11, Dec(3)), ("CO2", "Energy", 2001, 2, Dec(5))]
    annual = [("CW", "CO2", "Energy", "", 2000, Dec(7)),
              ("FAOSTAT", "CH4", "Farms", "Rice", 2000, Dec(17))]
    assert rows(series.annual_series(fact)) == annual
    assert rows(series.mining_series(fact)) == sorted([
        *annual, ("CT", "CO2", "Energy", "", 2022, Dec(3)),
        ("EDGAR", "CH4", "Waste", "", 2000, Dec(100))])


def test_months_without_a_value_are_gaps(fact):
    monthly = series.monthly_series(fact).filter("gas_codigo = 'CO2'")
    assert [tuple(r)[2:] for r in series.monthly_grid(monthly).orderBy("posicion").collect()] == [
        (2000, 11, 0, Dec(3)), (2000, 12, 1, None), (2001, 1, 2, None), (2001, 2, 3, Dec(5))]


def test_ties_of_the_longest_series_go_to_the_smaller_key(fact):
    monthly = series.monthly_series(fact)
    assert rows(series.longest_series(monthly, 1)) == [("CH4", "Waste", 2, 1)]
    assert rows(series.longest_series(monthly, 5)) == [
        ("CH4", "Waste", 2, 1), ("CO2", "Energy", 2, 2)]


def test_standardised_profiles(spark):
    profiles = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)],
                                     "k string, media double, tendencia double")
    assert rows(mining.standardize(profiles).select("k", "z_media", "z_tendencia")) == [
        ("a", -1.0, 0.0), ("b", 1.0, 0.0)]


def test_tree_finds_the_one_split(spark):
    keyed = spark.range(40).select(
        F.lit(1).alias("gas_sk"), (F.col("id") % 2).alias("sector_sk"),
        (2000 + F.col("id")).cast("int").alias("anio"),
        F.when(F.col("id") < 20, "BAJO").otherwise("ALTO").alias("nivel_emision"))
    model, accuracy, number = mining.train_tree(keyed)
    assert (accuracy, number, model.depth, model.numNodes) == (1.0, 40, 1, 3)
    assert rows(mining.importance_table(spark, model)) == [
        ("anio", 1.0), ("gas_sk", 0.0), ("sector_sk", 0.0)]
    text = mining.tree_text(model)
    assert "If (anio <= 2019.5)\n   Predict: BAJO" in text
    assert "Else (anio > 2019.5)\n   Predict: ALTO" in text


def test_anomaly_share(spark):
    scored = spark.createDataFrame([(True,), (False,), (False,)], "es_anomalo boolean")
    assert rows(mining.anomaly_summary(scored)) == [(3, 1, 33.33)]
    assert rows(mining.anomaly_summary(scored.limit(0)))[0][:2] == (0, 0)


def test_forecast_totals(spark):
    forecasts = spark.createDataFrame(
        [("CW", "LINEAL", False, 1.25), ("CW", "LINEAL", False, 2.5), ("CW", "LINEAL", True, 4.0)],
        "fuente_datos_codigo string, modelo string, es_historico boolean, valor double")
    assert rows(forecast.forecast_summary(forecasts)) == [
        ("CW", "LINEAL", False, 2, 3.75), ("CW", "LINEAL", True, 1, 4.0)]

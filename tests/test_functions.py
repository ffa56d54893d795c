"""Hand-worked cases for the column functions and operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from huella.functions import (first_vertex, infer_gas, month_number, parse_decimal,
                              parse_period, round_measure, to_co2e)
from huella.functions.geo import source_province
from huella.functions.stats import t_quantile
from huella.functions.text import strip
from huella.operators.dedup import first_per_grain
from huella.operators.nearest import nearest_in_province, nearest_overall, province_candidates
from huella.operators.rejects import first_failure


def test_first_vertex_any_depth_and_spacing(spark):
    rows = [("[[[-77.5,-12.0],[-77,-11]]]",),
            ("[\n  [\n    [ -77.5 ,\n -12.0 ],\n [-77, -11]]]",),
            ("[[[[-7.75e1, -1.2E1], [0, 0]]]]",),
            ("[]",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    lon, lat = first_vertex(F.col("c"))
    got = [tuple(r) for r in df.select(lon, lat).collect()]
    assert got == [(-77.5, -12.0)] * 3 + [(None, None)] * 2


def test_parse_period(spark):
    rows = [("2022-03-01 00:00:00", "month"), ("2022-03-01", "annual"),
            ("2022-xx-01", "month"), ("2022-03", "month"), ("2022-13-01", " Month "),
            (None, "month")]
    df = spark.createDataFrame(rows, "s string, g string")
    y, m = parse_period(F.col("s"), F.col("g"))
    got = [tuple(r) for r in df.select(y, m).collect()]
    assert got == [(2022, 3), (2022, 0), (2022, 0), (None, None), (2022, 0), (None, None)]


def test_month_number_is_case_sensitive(spark):
    df = spark.createDataFrame([("Jan",), ("JAN",), ("Dec",), ("13",), (None,)], "m string")
    assert [r[0] for r in df.select(month_number(F.col("m"))).collect()] == [1, None, 12, None, None]


def test_parse_decimal_rejects_non_numbers(spark):
    df = spark.createDataFrame([(" 2.5 ",), ("0",), ("n/a",), ("NaN",), ("",), ("1.5d",),
                                ("-3e2",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()]
    assert got[0] == Decimal("2.5") and got[1] == 0 and got[6] == Decimal("-300")
    assert got[2:6] == [None] * 4 and got[7] is None


def test_co2e_and_gas_rules(spark):
    df = spark.createDataFrame([("2.5", "CH4"), ("0.002", "N2O"), ("1", "CO2")], "v string, g string")
    out = df.select(round_measure(to_co2e(parse_decimal("v"), F.col("g"), 1)).alias("ct"),
                    round_measure(to_co2e(parse_decimal("v"), F.col("g"), 1000)).alias("edgar"))
    got = [tuple(r) for r in out.collect()]
    assert got[0][0] == Decimal("70.000000")
    assert got[1][1] == Decimal("530.000000")
    labels = spark.createDataFrame([("Emissions (CH4)",), ("Emissions (CO2eq) (AR5)",),
                                    ("Emissions (N2O and CH4)",), ("Other",)], "e string")
    assert [r[0] for r in labels.select(infer_gas("e")).collect()] == ["CH4", "CO2", "N2O", None]


def _districts(spark):
    # Districts A and B share province PER.1.1, C is in PER.1.2.
    return spark.createDataFrame(
        [("PER.1.1.1_1", -10.0, -75.0), ("PER.1.1.2_1", -12.0, -75.0), ("PER.1.2.1_1", -14.0, -75.0)],
        "codigo_ubigeo string, lat double, lon double")


def test_nearest_within_province(spark):
    pts = spark.createDataFrame(
        [(1, "gadm_PER.1.1_1", -13.9, -75.0), (2, "gadm_PER.1.1_1", -11.0, -75.0),
         (3, "gadm_PER.1.1_1", None, -75.0), (4, "gadm_PER.1.1_1", 0.0, -75.0),
         (5, "", -13.9, -75.0), (6, "gadm_PER.9.9_1", -13.9, -75.0), (7, None, -1.0, -1.0)],
        "id int, ref string, lat double, lon double")
    out = nearest_in_province(pts, province_candidates(_districts(spark)), "ref", "lat", "lon",
                              "code", "PER")
    got = dict((r.id, r.code) for r in out.collect())
    assert got == {1: "PER.1.1.2_1", 2: "PER.1.1.1_1", 3: "PER.1.1.1_1", 4: "PER.1.1.1_1",
                   5: "PER", 6: "PER", 7: "PER"}


def test_a_district_without_a_point_comes_first(spark):
    districts = _districts(spark).union(
        spark.createDataFrame([("PER.1.1.3_1", None, None)], "c string, a double, o double"))
    pts = spark.createDataFrame([(-12.0, -75.0), (float("nan"), -75.0)], "lat double, lon double")
    out = nearest_in_province(pts.withColumn("ref", F.lit("gadm_PER.1.1_1")), province_candidates(districts),
                              "ref", "lat", "lon", "code", "PER")
    assert [r.code for r in out.collect()] == ["PER.1.1.3_1", "PER.1.1.3_1"]


def test_nearest_overall(spark):
    pts = spark.createDataFrame([(-13.9, -75.0)], "lat double, lon double")
    row = nearest_overall(pts, _districts(spark)).first()
    assert row.codigo_ubigeo == "PER.1.2.1_1"
    assert abs(row.distance_sq - 0.01) < 1e-12


def test_first_failure_charges_first_reason(spark):
    df = spark.createDataFrame([(None, "sf6"), ("1", "sf6"), ("1", "CO2")], "v string, g string")
    reason = first_failure([("sin_valor", parse_decimal("v").isNull()),
                            ("gas", ~F.upper("g").isin("CO2", "CH4", "N2O"))])
    assert [r[0] for r in df.select(reason).collect()] == ["sin_valor", "gas", None]


def test_first_per_grain_keeps_first_and_counts_collisions(spark):
    df = spark.createDataFrame([("k", 2, Decimal("20")), ("k", 1, Decimal("10")),
                                ("j", 5, Decimal("7"))], "k string, o int, v decimal(18,6)")
    out = {r.k: r for r in first_per_grain(df, ["k"], ["o"], ["v"], "v").collect()}
    assert out["k"].v == Decimal("10") and out["k"]._rows == 2
    assert out["k"]._measure_total == Decimal("30")
    assert out["j"]._rows == 1


def test_t_quantiles_match_tables():
    assert abs(t_quantile(0.975, 3) - 3.182446305284) < 1e-9
    assert abs(t_quantile(0.975, 30) - 2.042272456301) < 1e-9


def test_edge_whitespace_and_province_references(spark):
    texts = {" \t\n\x0b\f\ra b \r\n": "a b", " a": " a", " \t": "", "": "", None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip("t").alias("s"))
    assert {r["t"]: r["s"] for r in rows.collect()} == texts
    refs = {"gadm_PER.1.2_1": "PER.1.2", "PER.1.2_1": "PER.1.2", "gadm_": "", "xgadm_P": "xgadm",
            " \t": None, None: None}
    rows = spark.createDataFrame([(r,) for r in refs], "r string").select(
        "r", source_province("r").alias("p"))
    assert {r["r"]: r["p"] for r in rows.collect()} == refs

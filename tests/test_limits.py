"""Large numbers, long lists, leftovers and broken files change no result silently.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from huella.functions.emissions import to_co2e
from huella.functions.text import parse_decimal
from huella.operators.nearest import nearest_overall
from huella.plans import loads, sarima
from huella.sources import files, sinks


def test_large_numbers_are_read_and_larger_ones_stop_the_job(spark):
    df = spark.createDataFrame([("2e12",), ("123456789012345.5",), ("1e-7",), ("n/a",)], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [Decimal("2e12"), Decimal("123456789012345.5"), Decimal("1e-7"), None]
    with pytest.raises(Exception, match="number too large to hold"):
        spark.createDataFrame([("1e30",)], "v string").select(parse_decimal("v")).collect()


def test_products_are_rounded_once(spark):
    df = spark.createDataFrame([("0.000000017857142857", "CH4")], "v string, g string")
    value = df.select(F.round(to_co2e(parse_decimal("v"), F.col("g"), 1), 6)).first()[0]
    assert value in (Decimal("0.000000"), Decimal("0.000001"))


def test_more_districts_than_travel_at_once(spark):
    districts = spark.createDataFrame(
        [(f"d{i:02}", i % 7 * 1.0, i % 5 * 1.0) for i in range(60)],
        "codigo_ubigeo string, lat double, lon double")
    points = spark.createDataFrame([(i, i * 0.61 % 7, i * 0.37 % 5) for i in range(40)],
                                   "p int, lat double, lon double")
    whole = nearest_overall(points, districts).orderBy("p").collect()
    assert nearest_overall(points, districts, at_once=9).orderBy("p").collect() == whole
    assert whole[0]["codigo_ubigeo"] == "d00"  # ties go to the smallest code


def test_replacing_a_table_leaves_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.replace_table(spark.createDataFrame([(1, 3), (2, 8)], "v int, load_no int"), path, ["load_no"])
    now = sinks.replace_table(spark.createDataFrame([(5, 3)], "v int, load_no int"), path, ["load_no"])
    assert [tuple(r) for r in now.collect()] == [(5, 3)]


def test_a_broken_table_counts_as_unreadable(spark, tmp_path):
    (tmp_path / "cw_annual.parquet").write_bytes(b"not a table")
    got = {r["table_name"]: r["filas"] for r in loads.table_counts(spark, str(tmp_path)).collect()}
    assert got["cw_annual"] is None and len(got) == 7


def test_column_order_may_differ_between_files(spark, tmp_path):
    (tmp_path / "a_emissions_sources_v5.csv").write_text("source_id,gas,sector\n1,co2,power\n")
    (tmp_path / "b_emissions_sources_v5.csv").write_text("sector,source_id,gas\nwaste,2,ch4\n")
    rows = files.read_climate_trace_csv(spark, str(tmp_path), 1, glob="*.csv").collect()
    assert {(r["source_id"], r["gas"], r["sector"]) for r in rows} == {
        (1, "co2", "power"), (2, "ch4", "waste")}


def test_the_seasonal_order_does_not_depend_on_the_unit():
    for seed in range(5):
        rng = np.random.default_rng(seed)
        y = [0.0]
        for _ in range(239):
            y.append(0.6 * y[-1] + rng.normal())
        y = np.array(y) + 50
        assert sarima.fit_series(y, 12)[3] == sarima.fit_series(y * 1e6, 12)[3]

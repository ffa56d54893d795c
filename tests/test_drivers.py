"""Changes in emissions split by their drivers, on made-up yearly totals."""

from __future__ import annotations

from decimal import Decimal as Dec

from huella.plans.drivers import change_drivers

SCHEMA = ("sector string, subsector string, gas_codigo string, unidad_codigo string, anio int, "
          "actividad double, toneladas decimal(38,6)")


def test_effects(spark):
    totals = {
        "same factor": {2020: (10, 100), 2021: (20, 200)},
        "same activity": {2020: (10, 100), 2021: (10, 130)},
        "offset": {2020: (10, 100), 2021: (20, 100)},
        "new": {2021: (5, 50)},
        "closed": {2020: (5, 50)},
        "later": {2023: (1, 1)},
    }
    rows = [(name, "", "CO2", "t", year, float(a), Dec(t))
            for name, years in totals.items() for year, (a, t) in years.items()]
    got = {r["sector"]: r for r in change_drivers(spark.createDataFrame(rows, SCHEMA)).collect()}
    # 2022 to 2024 have no row in the year itself or in the one before.
    assert {r["anio"] for r in got.values()} == {2021} and "later" not in got
    effects = {name: (r["cambio"], r["efecto_actividad"], r["efecto_intensidad"]) for name, r in got.items()}
    assert effects == {
        "same factor": (100, 100, 0), "same activity": (30, 0, 30),
        "offset": (0, Dec("69.315"), Dec("-69.315")), "new": (50, None, None), "closed": (-50, None, None)}


def test_no_rows(spark):
    assert change_drivers(spark.createDataFrame([], SCHEMA)).collect() == []

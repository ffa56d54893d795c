"""The activity fact and its reports on rows worked out by hand (all made up)."""

from __future__ import annotations

from decimal import Decimal as Dec

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from huella import jobs
from huella.plans import facts
from huella.plans.context import Build
from huella.schemas import INPUT_SCHEMAS
from huella.sources.inputs import Inputs
from made_tables import write_inputs

DISTRICT = "PER.1.1.1_1"
LOADED = {
    "source_id": 1, "iso3_country": "PER", "sector": "power", "lat": -12.0, "lon": -77.0,
    "geometry_ref": "gadm_PER.1.1_1", "gas": "co2", "emissions_quantity": "1",
    "temporal_granularity": "month", "activity": "10", "activity_units": "MWh",
    "emissions_factor": "0.5", "capacity": 2.0, "capacity_units": "kt",
    "start_time": "2021-01-01 00:00:00", "created_date": "2021-04-01", "load_no": 1,
}
ROWS = [
    LOADED,
    # The same grain in a later delivery is a collision.
    LOADED | {"activity": "99", "load_no": 2},
    # A unit without a factor and a capacity in an unlisted unit stay as they are.
    LOADED | {"start_time": "2021-02-01 00:00:00", "activity": " 7 ", "activity_units": "t ",
              "emissions_factor": "", "capacity": 3.0, "capacity_units": "furlong"},
    # A factor with twelve decimals counts whole.
    LOADED | {"start_time": "2022-03-01 00:00:00", "activity": "5e11", "activity_units": "speck",
              "emissions_factor": None, "capacity": None},
    LOADED | {"activity": "n/a", "emissions_factor": "0", "capacity": None},
    LOADED | {"start_time": "2021"},
    LOADED | {"gas": "xenon"},
    LOADED | {"sector": "moon"},
    LOADED | {"activity_units": "  "},
    # Another country is not offered to the fact at all.
    LOADED | {"iso3_country": "CHL"},
]


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    def unit(code, factor):
        return {"unidad_codigo": code, "unidad_nombre": f"{code} name", "unidad_categoria": "c",
                "factor_conversion": factor and Dec(factor), "unidad_base": "b"}

    return write_inputs(
        spark, str(tmp_path_factory.mktemp("activity")), ct_source_emissions=ROWS,
        gadm_features=[{"gid_3": DISTRICT, "name_1": "A", "name_2": "B", "name_3": "C",
                        "type_3": "Distrito", "geometry_type": "Polygon",
                        "coordinates": "[[[-77.0,-12.0],[-77.1,-12.0],[-77.0,-12.1]]]"}],
        sector_crosswalk=[{"clasificacion_origen": "Climate Trace", "sector_original": "power",
                           "subsector_original": "", "sector_unificado": "Energy",
                           "subsector_unificado": "Grid", "codigo_origen": "1", "map_order": 1}],
        unit_crosswalk=[unit("MWh", "3.6"), unit("t", None), unit("kt", "0"),
                        unit("speck", "0.000000000001")])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact(spark, made):
    member = DISTRICT, "CO2", "Energy", "Grid"
    assert rows(jobs.fact_activity(spark, made)) == [
        (2021, 1, *member, "MWh", Dec(10), Dec(36), Dec(2), Dec(2), Dec("0.5")),
        (2021, 2, *member, "t", Dec(7), Dec(7), Dec(3), Dec(3), Dec(0)),
        (2022, 3, *member, "speck", Dec(500_000_000_000), Dec("0.5"), Dec(0), Dec(0), Dec(0)),
    ]


def test_every_row_has_an_outcome(spark, made):
    account = {r["outcome"]: r["filas"] for r in jobs.activity_reject_account(spark, made).collect()}
    assert account == {"cargado": 3, "colision": 1, "sin_datos": 1, "tiempo": 1, "gas": 1,
                       "sector": 1, "unidad": 1}


def test_reports(spark, made):
    assert rows(jobs.activity_row_count(spark, made)) == [(3,)]
    assert rows(jobs.activity_null_profile(spark, made)) == [(0,) * 6]
    assert [(r["anio"], r["mes"]) for r in jobs.activity_sample(spark, made).collect()] == [
        (2021, 1), (2021, 2), (2022, 3)]
    assert rows(jobs.activity_by_year(spark, made)) == [(2021, Dec(43)), (2022, Dec("0.5"))]
    top = jobs.top_activity(spark, made).first()
    assert (top["sector"], top["subsector"], top["total_actividad"]) == ("Energy", "Grid", Dec("43.5"))
    assert jobs.top_capacity(spark, made).first()["total_capacidad"] == 5
    usage = {r["unidad_codigo"]: r["unidad_nombre"] for r in
             jobs.activity_unit_usage(spark, made).collect()}
    assert usage == {"MWh": "MWh name", "t": "t name", "speck": "speck name"}


def test_both_facts_from_one_pass_over_the_rows(spark, made, odd):
    # Rows that only one fact accepts, and one grain of emissions with two units of activity.
    mixed = [*ROWS, LOADED | {"emissions_quantity": None}, LOADED | {"activity_units": "t", "load_no": 3},
             LOADED | {"start_time": "2020-05-01 00:00:00", "activity_units": None}]
    build = Build(Inputs(spark, made).replacing(ct=_positioned(spark, mixed)))
    for build in (build, Build(Inputs(spark, odd))):
        groups = build.stored(facts.climate_trace_groups(build), by_source=False)
        emissions, activity = facts.settle_both(build, groups)
        assert rows_as_text(emissions) == rows_as_text(facts.settle(facts.observations(build)))
        assert rows_as_text(activity) == rows_as_text(
            facts.settle_activity(facts.activity_observations(build)))


def _positioned(spark, made_rows):
    schema = StructType([*INPUT_SCHEMAS["ct_source_emissions"].fields,
                         StructField("_file", StringType()), StructField("_row", LongType())])
    return spark.createDataFrame([(*(r.get(c) for c in schema.names[:-2]), "f", i)
                                  for i, r in enumerate(made_rows)], schema)


def rows_as_text(df):
    return sorted(str(tuple(r)) for r in df.collect())

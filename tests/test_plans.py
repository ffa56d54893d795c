"""Plan shape of the emissions load: what the optimizer must keep doing."""

from __future__ import annotations

import re
import shutil

from huella import jobs
from huella.plans import facts
from huella.plans.context import build_from_inputs
from huella.schemas import INPUT_SCHEMAS


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_climate_trace_load_is_one_shuffle_with_broadcast_lookups(spark, smallest, capsys):
    build = build_from_inputs(spark, smallest)
    settled = facts.settle(facts.climate_trace_observations(build))
    plan = _plan(settled, capsys)
    # the country filter reaches the scan and unused wide columns are never read
    assert "PushedFilters: [IsNotNull(iso3_country), EqualTo(iso3_country,PER)]" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "source_name" not in read and "activity" not in read
    # lookups are broadcast; the rows are shuffled once, on the grain
    assert len(re.findall(r"Arguments: hashpartitioning\(", plan)) == 1
    assert len(re.findall(r"BroadcastHashJoin", plan)) >= 3
    assert "SortMergeJoin" not in plan
    # no Python on the rows
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)


def test_reports_read_only_their_columns_of_the_stored_fact(spark, smallest, capsys):
    plan = _plan(jobs.co2e_by_year(spark, smallest), capsys)
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all(set(re.findall(r"(\w+):", r)) == {
        "anio", "reject_reason", "cantidad_emisiones_co2eq"} for r in read)
    assert "TakeOrderedAndProject" in _plan(jobs.top_emitters(spark, smallest), capsys)


def test_changed_inputs_change_the_results(spark, smallest, tmp_path):
    for table in INPUT_SCHEMAS:
        shutil.copy(f"{smallest}/{table}.parquet", tmp_path)
    before = jobs.rows_by_source(spark, str(tmp_path)).collect()
    assert build_from_inputs(spark, str(tmp_path)) is build_from_inputs(spark, str(tmp_path))
    (tmp_path / "cw_annual.parquet").unlink()
    spark.createDataFrame([], INPUT_SCHEMAS["cw_annual"]).write.parquet(f"{tmp_path}/cw_annual.parquet")
    after = jobs.rows_by_source(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in after} == {tuple(r) for r in before if r["fuente_datos_codigo"] != "CW"}


def test_settling_sorts_by_one_number_and_trims_without_patterns(spark, smallest, capsys):
    build = build_from_inputs(spark, smallest)
    for settled in (facts.settle(facts.observations(build)),
                    facts.settle_activity(facts.activity_observations(build))):
        plan = _plan(settled, capsys)
        sorts = re.findall(r"\) Sort\b.*?\nInput.*?\nArguments: \[(\w+)#", plan, re.DOTALL)
        assert sorts and set(sorts) == {"_groupingexpression"}  # not a text column
        assert "regexp_replace" not in settled._jdf.queryExecution().optimizedPlan().toString()

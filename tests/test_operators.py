"""Scale guards: spreading narrow scans and size-checked broadcasts."""

from __future__ import annotations

import statistics
from collections import Counter

import pyarrow.parquet as pq
import pytest

from huella.operators.lookups import bounded_broadcast
from huella.sources import sinks
from huella.sources.inputs import spread


def test_spread_widens_a_narrow_input_and_keeps_its_rows(spark):
    narrow = spark.range(0, 1000, numPartitions=1).selectExpr("id", "id % 7 AS k")
    wide = spread(narrow, 8)
    assert wide.rdd.getNumPartitions() == 8
    assert Counter(map(tuple, wide.collect())) == Counter(map(tuple, narrow.collect()))


def test_spread_leaves_an_input_with_enough_splits_alone(spark):
    df = spark.range(0, 1000, numPartitions=8)
    assert spread(df, 8) is df


def test_stored_tables_keep_no_dictionary_of_varied_columns(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id % 2 AS load_no", "cast(id AS string) AS created_date", "'CO2' AS gas")
    sinks.replace_table(rows, str(tmp_path), ["load_no"])
    files = list(tmp_path.glob("rows/*/*/*.parquet"))
    assert files
    for file in files:
        group = pq.ParquetFile(file).metadata.row_group(0)
        encoded = {group.column(i).path_in_schema: "DICTIONARY" in "".join(group.column(i).encodings)
                   for i in range(group.num_columns)}
        assert encoded == {"created_date": False, "gas": True}


def test_broadcast_only_below_the_row_limit(spark):
    small = spark.range(3)
    assert bounded_broadcast(small, max_rows=2) is small
    hinted = bounded_broadcast(small, max_rows=3)
    assert hinted is not small
    assert sorted(r.id for r in hinted.collect()) == [0, 1, 2]


def test_command_line_stores_a_job_result(spark, smallest):
    import os
    import tempfile
    from huella import jobs
    from huella.__main__ import job_names, main
    assert {"top_emitters", "fact_emissions", "full_load"} <= set(job_names())
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "top")
    assert main(["top_emitters", smallest, out]) == 0
    stored = spark.read.parquet(out)
    assert Counter(map(tuple, stored.collect())) == Counter(
        map(tuple, jobs.top_emitters(spark, smallest).collect()))


def test_keys_of_all_dimensions_are_checked_together(spark):
    from huella.operators.constraints import check_references
    fact = spark.createDataFrame([(1, 1, 5), (1, 2, None), (2, 9, 5), (2, 9, 6)], "a int, b int, c int")
    members = {"da": (spark.createDataFrame([(1,), (2,), (3,)], "a int"), "a"),
               "db": (spark.createDataFrame([(1,), (2,)], "b int"), "b"),
               "dc": (spark.createDataFrame([(5,)], "c int"), "c"),
               "dd": (spark.createDataFrame([], "b2 int"), "b2")}
    fact = fact.selectExpr("*", "b as b2")
    found = {tuple(r) for r in check_references(fact, members).collect()}
    assert found == {("da", 4, 2, 0), ("db", 4, 2, 2), ("dc", 4, 1, 2), ("dd", 4, 0, 4)}
    none = {tuple(r) for r in check_references(fact.limit(0), members).collect()}
    assert none == {(name, 0, 0, 0) for name in members}

"""Deliveries applied by the stream equal a full load, exactly once."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from huella import jobs
from huella.plans.loads import Warehouse, _stored_fact, full_load
from huella.sources.inputs import read_table
from huella.streaming import deliveries


def _fact(spark, root):
    return Counter(map(tuple, _stored_fact(Warehouse(spark, root)).collect()))


def test_stream_applies_the_last_delivery_once(spark, smallest):
    ct = read_table(spark, smallest, "ct_source_emissions", with_position=True)
    last = ct.agg(F.max("load_no")).first()[0]
    run = tempfile.mkdtemp(prefix="run-")
    warehouse = os.path.join(run, "warehouse")
    full_load(spark, smallest, warehouse, ct_max_load=last - 1, forecast=False)

    inbox = os.path.join(run, "inbox")
    (ct.filter(F.col("load_no") == last).orderBy("_file", "_row").drop("_file", "_row")
     .coalesce(1).write.parquet(inbox))
    checkpoint = os.path.join(run, "stream-checkpoint")
    query = deliveries.start(spark, inbox, warehouse, checkpoint)
    assert query.awaitTermination(600)
    once = _fact(spark, warehouse)
    assert once == Counter(map(tuple, jobs.fact_emissions(spark, smallest).collect()))

    again = deliveries.start(spark, inbox, warehouse, checkpoint)
    assert again.awaitTermination(600)
    assert _fact(spark, warehouse) == once
    applied = [r["load_no"] for r in Warehouse(spark, warehouse).read("cargas_aplicadas").collect()]
    assert applied.count(last) == 1 and len(applied) == len(set(applied))

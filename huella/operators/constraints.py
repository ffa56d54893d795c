"""Constraint checks re-aimed as a table of violation counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_references(fact: DataFrame, members: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Whether the fact's keys refer to dimension members.

    ``members`` has each dimension's table and key column, which the fact has too. One
    row per dimension: ``dimension``, ``filas`` (fact rows), ``miembros`` (members that
    rows refer to) and ``huerfanas`` (rows whose key is null or no member's). One scan
    of the fact's key columns counts the rows of every key for all dimensions together.
    """
    keys = [key for _, key in members.values()]
    # Bit i of the grouping id, from the left, is 0 for the key that was grouped on.
    every = 2 ** len(keys) - 1
    names = fact.sparkSession.createDataFrame(
        [(name, every - 2 ** (len(keys) - 1 - i)) for i, name in enumerate(members)],
        "dimension string, grouped bigint")
    used = fact.select(*(F.col(k).cast("bigint").alias(k) for k in keys)).groupingSets(
        [[k] for k in keys], *keys).agg(F.grouping_id().alias("grouped"), F.count(F.lit(1)).alias("rows"))
    used = used.select("grouped", F.coalesce(*keys).alias("key"), "rows")
    known = reduce(DataFrame.unionByName, (
        table.select(F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("key"),
                     F.lit(True).alias("found")).distinct() for name, (table, key) in members.items()))
    rows = F.coalesce("rows", F.lit(0))
    return (names.join(used, "grouped", "left").join(known, ["dimension", "key"], "left")
            .groupBy("dimension").agg(
                F.sum(rows).cast("bigint").alias("filas"), F.count("found").cast("bigint").alias("miembros"),
                F.sum(F.when(F.col("found").isNull(), rows).otherwise(0)).cast("bigint").alias("huerfanas")))


def check_constraints(df: DataFrame, not_null: Sequence[str],
                      unique: Sequence[str] | None = None) -> DataFrame:
    """One row per check: (check_type, column_name, violations).

    ``not_null`` checks count null values. The ``unique`` check counts the
    rows beyond the first of each key value (``column_name`` 'grain').
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    stack = ", ".join(f"'not_null', '{c}', `{c}`" for c in not_null)
    out = counts.selectExpr(f"stack({len(not_null)}, {stack}) as (check_type, column_name, violations)")
    if unique:
        extra = (df.groupBy(*unique).count()
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))
                 .select(F.lit("unique").alias("check_type"), F.lit("grain").alias("column_name"),
                         "violations"))
        out = out.unionByName(extra)
    return out.withColumn("violations", F.col("violations").cast("bigint"))

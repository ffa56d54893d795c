"""Set operations over DataFrames with the same columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella.operators.dedup import keep_first


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union by column name."""
    return union_all(*dfs).distinct()


def union_with_priority(keys: list[str], *dfs: DataFrame) -> DataFrame:
    """Union where, per key, a row of an earlier input wins over later ones."""
    tagged = [df.withColumn("_priority", F.lit(i)) for i, df in enumerate(dfs)]
    return keep_first(union_all(*tagged), keys, [F.col("_priority")]).drop("_priority")

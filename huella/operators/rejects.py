"""Charging each dropped row to its first failing check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first check whose failure condition holds, else null.

    ``checks`` is an ordered list of (reason, failed) pairs; a null failure
    condition counts as passed.
    """
    out = F.lit(None).cast("string")
    for reason, failed in reversed(list(checks)):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def route_rejects(df: DataFrame, checks: Sequence[tuple[str, Column]],
                  out: str = "reject_reason") -> DataFrame:
    """Tag every row with ``out``: its first failing reason (null when it passes)."""
    return df.withColumn(out, first_failure(checks))

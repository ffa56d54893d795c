"""Writes small input tables from rows that a test makes up."""

from __future__ import annotations

from huella.schemas import INPUT_SCHEMAS


def write_inputs(spark, folder: str, **tables: list[dict]) -> str:
    """Store every input table under ``folder``; columns not given are null and
    tables not given are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder

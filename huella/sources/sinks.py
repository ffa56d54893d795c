"""Writing warehouse tables as Parquet folders that are never half written.

A stored table is a set of partition folders and a list of snapshots. Every write puts
its rows in new folders and then adds one entry to the list, which names all folders
that hold the table's rows from then on. Readers take the latest entry, so a stop before
it leaves the old rows in place, and a table may be computed from itself.

* :func:`replace_table` makes the new rows the whole table.
* :func:`append_table` adds rows.
* :func:`replace_partitions` puts new rows in the place of the partitions they belong to:
  re-applying a delivery replaces it.
* :func:`append_log` adds rows to a plain folder that nothing is ever replaced in.
* :func:`write_version` does the same for a dimension, whole and without partitions.

Folders that no snapshot names any more are left for a retention rule to remove.

Partitioned writes first rebalance the rows on the partition columns, so
each partition value is written by as few tasks as its size needs:
adaptive execution packs small values together and splits a large one
(a big delivery, a busy year), instead of every task writing one small
file per value it happens to hold.

Columns whose values hardly repeat are written without a dictionary (see :func:`writer`).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.types import StructType

#: Columns whose values hardly repeat: row numbers, identifiers, points, times and measures.
VARIED_COLUMNS = frozenset((
    "_row", "source_id", "source_name", "lat", "lon", "created_date", "emissions_quantity", "activity",
    "emissions_factor", "capacity", "emision_gg", "fact_id", "cantidad_emisiones",
    "cantidad_emisiones_co2eq", "cantidad_actividad", "cantidad_actividad_base", "_measure_total"))


def writer(df: DataFrame) -> DataFrameWriter:
    """``df.write`` for Parquet that keeps no dictionary of columns whose values hardly repeat.

    Looking every value up among those before it costs more than writing it, and such a
    dictionary is given up in the end.
    """
    return df.write.options(**{f"parquet.enable.dictionary#{c}": "false"
                               for c in df.columns if c in VARIED_COLUMNS})


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def _snapshot(spark: SparkSession, path: str) -> Row | None:
    """The latest snapshot of the table at ``path``: its ``schema`` and ``folders``."""
    listed = _read(spark, f"{path}/snapshots")
    return listed and listed.orderBy("number", ascending=False).first()


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None when there is none yet."""
    latest = _snapshot(spark, path)
    if latest is None:
        return _read(spark, path)
    schema = StructType.fromJson(json.loads(latest["schema"]))
    if not latest["folders"]:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{path}/rows")
            .parquet(*(f"{path}/rows/{folder}" for folder in latest["folders"]))
            .select(schema.names))


def _balanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def _partition(folder: str) -> str:
    """The partition values in a folder's name, without the write that it comes from."""
    return folder.partition("/")[2]


def _commit(df: DataFrame, path: str, partition_by: list[str] | None, keep) -> None:
    """Write ``df`` and make the table consist of it and of the folders now in use for which
    ``keep(folder, new_partitions)`` holds."""
    spark = df.sparkSession
    latest = _snapshot(spark, path)
    write = f"escritura={uuid.uuid4().hex}"
    rows = writer(_balanced(df, partition_by))
    if partition_by:
        rows = rows.partitionBy(*partition_by)
    rows.parquet(f"{path}/rows/{write}")
    written = _read(spark, f"{path}/rows/{write}")
    files = [unquote(name).partition(f"/{write}")[2] for name in written.inputFiles()] if written else []
    new = sorted({write + name.rpartition("/")[0] for name in files})
    partitions = {_partition(folder) for folder in new}
    kept = [folder for folder in latest["folders"] if keep(folder, partitions)] if latest else []
    number = latest["number"] + 1 if latest else 1
    (spark.createDataFrame([(number, df.schema.json(), kept + new)],
                           "number bigint, schema string, folders array<string>").coalesce(1)
     .write.mode("append").parquet(f"{path}/snapshots"))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the content of the table at ``path``; returns the stored table."""
    _commit(df, path, partition_by, lambda folder, new: False)
    return read_table(df.sparkSession, path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add the rows of ``df``, which has the table's columns, to the table at ``path``."""
    _commit(df, path, partition_by, lambda folder, new: True)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       among: Mapping[str, Collection] | None = None) -> None:
    """Replace only the partitions that ``df`` has rows for.

    With ``among``, all partitions with one of the given values in each given column are
    replaced, so those that ``df`` has no rows for are emptied.
    """
    def emptied(folder: str) -> bool:
        if among is None:
            return False
        values = dict(part.split("=", 1) for part in _partition(folder).split("/"))
        return all(values[c] in map(str, given) for c, given in among.items())

    _commit(df, path, partition_by,
            lambda folder, new: _partition(folder) not in new and not emptied(folder))


def append_log(df: DataFrame, path: str) -> None:
    """Add rows to a plain Parquet folder."""
    df.write.mode("append").parquet(path)


def write_version(df: DataFrame, path: str) -> None:
    """Make ``df`` the content of the versioned table at ``path``.

    The rows are stored first; a one-row entry in the table's list of versions then
    switches readers to them. A stop before that leaves the old version in place.
    """
    spark = df.sparkSession
    listed = _read(spark, f"{path}/versions")
    number = 1 if listed is None else (listed.agg({"number": "max"}).first()[0] or 0) + 1
    folder = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    (spark.createDataFrame([(number, folder)], "number bigint, folder string").coalesce(1)
     .write.mode("append").parquet(f"{path}/versions"))


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of the table at ``path``, or None when there is none yet."""
    listed = _read(spark, f"{path}/versions")
    latest = listed and listed.orderBy("number", ascending=False).first()
    return spark.read.parquet(f"{path}/{latest['folder']}") if latest else None

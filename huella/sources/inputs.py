"""Read the warehouse's input tables from a folder of Parquet tables.

Each table is read with its declared schema. Jobs whose results depend on
"first row wins" rules also need the row's position in its file; that is
exposed as ``_file`` and ``_row`` from Spark's hidden ``_metadata`` column,
so no driver-side numbering is ever needed.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huella import schemas

POSITION_COLUMNS = ("_file", "_row")


def table_path(input_dir: str, name: str) -> str:
    """Path of the input table ``name`` under ``input_dir``."""
    return os.path.join(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str,
               with_position: bool = False) -> DataFrame:
    """Read one input table with its declared schema.

    With ``with_position`` the result carries ``_file`` (file path) and
    ``_row`` (row index inside that file), which together give file order.
    """
    df = spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(input_dir, name))
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


def spread(df: DataFrame, slots: int | None = None) -> DataFrame:
    """``df`` spread round-robin over the cluster's task slots when its scan
    yields fewer splits than there are slots.

    A large table delivered as one unsplittable file (a single Parquet row
    group, a gzip CSV) otherwise runs every per-row step in one task. Inputs
    with at least one split per slot are returned unchanged, so on a cluster
    reading many files this adds nothing. Position columns must already be
    selected: they record file order before the rows move.
    """
    slots = slots or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def file_order() -> list[Column]:
    """Sort keys giving file order of rows read with positions."""
    return [F.col("_file"), F.col("_row")]


class Inputs:
    """The seven input tables of one warehouse build.

    ``ct_max_load`` limits Climate Trace to deliveries with ``load_no`` up to
    that number (all deliveries when ``None``).
    """

    def __init__(self, spark: SparkSession, input_dir: str, ct_max_load: int | None = None):
        self.spark = spark
        self.input_dir = input_dir
        self.ct_max_load = ct_max_load

    def replacing(self, **tables: DataFrame) -> Inputs:
        """These inputs with other rows for some tables (``edgar=...``, ``cw=...``)."""
        other = Inputs(self.spark, self.input_dir, self.ct_max_load)
        other.__dict__.update(tables)
        return other

    def table(self, name: str, with_position: bool = False) -> DataFrame:
        return read_table(self.spark, self.input_dir, name, with_position)

    @cached_property
    def ct(self) -> DataFrame:
        """Climate Trace deliveries with file positions."""
        df = self.table("ct_source_emissions", with_position=True)
        if self.ct_max_load is not None:
            df = df.filter(F.col("load_no") <= F.lit(self.ct_max_load))
        return spread(df)

    @cached_property
    def edgar(self) -> DataFrame:
        return spread(self.table("edgar_monthly", with_position=True))

    @cached_property
    def cw(self) -> DataFrame:
        return self.table("cw_annual", with_position=True)

    @cached_property
    def fao(self) -> DataFrame:
        return self.table("fao_emissions", with_position=True)

    @cached_property
    def gadm(self) -> DataFrame:
        return self.table("gadm_features", with_position=True)

    @cached_property
    def sector_map(self) -> DataFrame:
        return self.table("sector_crosswalk")

    @cached_property
    def unit_map(self) -> DataFrame:
        return self.table("unit_crosswalk")

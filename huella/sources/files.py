"""Read the sources' original delivery files into the input-table layout.

The warehouse jobs read seven input tables (see :mod:`huella.sources.inputs`).
Sources deliver them as files:

* Climate Trace: trees of emission-source CSVs, one folder per gas group,
  file names like ``<sector>_emissions_sources_v5_6_0.csv``;
* EDGAR, Climate Watch and FAOSTAT: one CSV each (FAOSTAT with a byte-order
  mark and title-case headers);
* GADM: one GeoJSON FeatureCollection of district polygons;
* the two crosswalks: CSVs kept by the data team.

Every CSV is read as text with a header (comma, double quote, doubled-quote
escape, no trimming) and columns are bound **by header name**, then cast
with ``try_cast`` to the declared type, so a reordered or widened file still
stages correctly and a bad number becomes null instead of failing the read.
:func:`convert_inputs` writes the tables as Parquet for the jobs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huella import schemas

# File names of the Climate Trace emission-source CSVs, versions 5.6 and 5.7.
CLIMATE_TRACE_GLOB = "*_emissions_sources_v5_[67]_0.csv"

# FAOSTAT's title-case headers and the input column each one fills.
FAOSTAT_HEADERS = {
    "Domain Code": "domain_code", "Domain": "domain", "Area Code (M49)": "area_code_m49",
    "Area": "area", "Element Code": "element_code", "Element": "element",
    "Item Code": "item_code", "Item": "item", "Year Code": "year_code", "Year": "year",
    "Source Code": "source_code", "Source": "source", "Unit": "unit", "Value": "value",
    "Flag": "flag", "Flag Description": "flag_description", "Note": "note",
}

_BOM = "﻿"


def _csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = False,
         recursive: bool = False, glob: str | None = None) -> DataFrame:
    reader = (spark.read.option("header", True).option("sep", ",").option("quote", '"')
              .option("escape", '"').option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("inferSchema", False).option("multiLine", multi_line)
              .option("mode", "PERMISSIVE"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def _header_key(name: str) -> str:
    return name.replace(_BOM, "").strip()


def bind_by_name(raw: DataFrame, schema: T.StructType,
                 headers: dict[str, str] | None = None) -> DataFrame:
    """Columns of ``schema`` taken from ``raw`` by header name and cast.

    ``headers`` maps file headers to schema names (identity when absent).
    A header is matched after removing a byte-order mark and outer spaces; a
    column the file lacks is null. Non-string columns use ``try_cast``.
    """
    found = {}
    for col in raw.columns:
        key = _header_key(col)
        found[(headers or {}).get(key, key)] = col
    out = []
    for field in schema.fields:
        src = found.get(field.name)
        value = F.col(f"`{src}`") if src is not None else F.lit(None).cast("string")
        if not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return raw.select(*out)


def read_climate_trace_csv(spark: SparkSession, roots: str | Sequence[str], load_no: int,
                           glob: str = CLIMATE_TRACE_GLOB, multi_line: bool = False) -> DataFrame:
    """One Climate Trace delivery: every matching CSV under ``roots``, recursively.

    ``load_no`` numbers the delivery; it is what orders restated rows. Files may
    have their columns in different orders: those with the same header are read
    together, and each group is bound by its own.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(roots if isinstance(roots, str) else list(roots))
             .select("path").orderBy("path"))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for (path,) in files.toLocalIterator():  # names only; a delivery is some tens of files
        by_header.setdefault(tuple(_csv(spark, path, multi_line).columns), []).append(path)
    without_load = T.StructType([f for f in schemas.CT_SOURCE_EMISSIONS.fields
                                 if f.name != "load_no"])
    groups = [bind_by_name(_csv(spark, paths, multi_line), without_load)
              for paths in by_header.values()]
    rows = reduce(DataFrame.unionByName, groups) if groups else spark.createDataFrame([], without_load)
    return rows.withColumn("load_no", F.lit(load_no).cast("int"))


def read_edgar_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return bind_by_name(_csv(spark, path), schemas.EDGAR_MONTHLY)


def read_climate_watch_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return bind_by_name(_csv(spark, path), schemas.CW_ANNUAL)


def read_faostat_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """FAOSTAT's file: BOM-prefixed title-case headers bound to input names."""
    return bind_by_name(_csv(spark, path), schemas.FAO_EMISSIONS, FAOSTAT_HEADERS)


def _file_position() -> list[Column]:
    """Sort keys giving the order of rows in the files they were read from."""
    return [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id()]


def read_sector_crosswalk_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The sector crosswalk; ``map_order`` is the row's position when the file has none.

    The crosswalk is a fixed, hand-kept table, so numbering it in one
    window is cheap.
    """
    raw = _csv(spark, path)
    if any(_header_key(c) == "map_order" for c in raw.columns):
        return bind_by_name(raw, schemas.SECTOR_CROSSWALK)
    numbered = raw.select("*", F.row_number().over(Window.orderBy(*_file_position()))
                          .alias("map_order"))
    return bind_by_name(numbered, schemas.SECTOR_CROSSWALK)


def read_unit_crosswalk_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return bind_by_name(_csv(spark, path), schemas.UNIT_CROSSWALK)


GEOJSON_SCHEMA = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField(name, T.StringType()) for name in
        ("GID_3", "NAME_1", "NAME_2", "NAME_3", "TYPE_3")])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        # Declared as text: the reader keeps the nested arrays as raw JSON.
        T.StructField("coordinates", T.StringType())])),
]))), T.StructField("type", T.StringType())])


def read_geojson(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per feature of the GeoJSON FeatureCollection file(s).

    A FeatureCollection is a single JSON document, so each file is read by
    one task; parallelism comes from several files. Absent properties are
    null; ``coordinates`` is the raw JSON text of the geometry's arrays.
    """
    docs = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(path)
    features = docs.select(F.explode("features").alias("f"))
    return features.select(
        F.col("f.properties.GID_3").alias("gid_3"),
        F.col("f.properties.NAME_1").alias("name_1"),
        F.col("f.properties.NAME_2").alias("name_2"),
        F.col("f.properties.NAME_3").alias("name_3"),
        F.col("f.properties.TYPE_3").alias("type_3"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"))


def convert_inputs(spark: SparkSession, output_dir: str, *,
                   climate_trace: dict[int, str | Sequence[str]], edgar: str, climate_watch: str,
                   faostat: str, gadm: str, sector_crosswalk: str, unit_crosswalk: str) -> None:
    """Write the seven input tables as Parquet under ``output_dir``.

    ``climate_trace`` maps each delivery number to the root folder(s) of that
    delivery. Rows keep their order within each file split, which is what
    breaks ties between otherwise equal restated rows.
    """
    ct = None
    for load_no in sorted(climate_trace):
        part = read_climate_trace_csv(spark, climate_trace[load_no], load_no)
        ct = part if ct is None else ct.unionByName(part)
    tables = {
        "ct_source_emissions": ct,
        "edgar_monthly": read_edgar_csv(spark, edgar),
        "cw_annual": read_climate_watch_csv(spark, climate_watch),
        "fao_emissions": read_faostat_csv(spark, faostat),
        "gadm_features": read_geojson(spark, gadm),
        "sector_crosswalk": read_sector_crosswalk_csv(spark, sector_crosswalk),
        "unit_crosswalk": read_unit_crosswalk_csv(spark, unit_crosswalk),
    }
    for name, df in tables.items():
        if df is not None:
            df.write.mode("overwrite").parquet(os.path.join(output_dir, f"{name}.parquet"))

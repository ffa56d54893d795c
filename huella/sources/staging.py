"""Staging: conform each source to the warehouse's column names.

Staging keeps values exactly as delivered -- no trimming, parsing or
deduplication -- so every later decision can be traced to a staged row.
File positions (``_file``, ``_row``) ride along when present, because the
fact loads keep the first row of a grain in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huella import schemas
from huella.constants import COUNTRY
from huella.functions.geo import first_vertex
from huella.sources.inputs import POSITION_COLUMNS


def _positions(df: DataFrame) -> list[str]:
    return [c for c in POSITION_COLUMNS if c in df.columns]


def stage_climate_trace(ct: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Rows whose ``iso3_country`` is exactly ``country``; all columns unchanged."""
    cols = [f.name for f in schemas.STG_CLIMATE_TRACE.fields]
    return ct.filter(F.col("iso3_country") == country).select(*cols, *_positions(ct))


def stage_edgar(edgar: DataFrame) -> DataFrame:
    """EDGAR under warehouse names; ``ipcc_annex`` dropped, all countries kept."""
    return edgar.select(
        F.col("c_group_im24_sh").alias("continente_geografico"),
        F.col("country_code_a3").alias("codigo_pais"),
        F.col("country_name").alias("nombre_pais"),
        F.col("ipcc_code").alias("codigo_fuente_emisora"),
        F.col("ipcc_code_name").alias("nombre_fuente_emisora"),
        F.col("fossil_bio"),
        F.col("substance").alias("gas"),
        F.col("year").alias("anio"),
        F.col("month").alias("mes"),
        F.col("emission_gg").alias("emision_gg"),
        *_positions(edgar))


def stage_climate_watch(cw: DataFrame) -> DataFrame:
    """Climate Watch with ``fuente`` renamed ``fuente_emisora``."""
    return cw.select("anio", F.col("fuente").alias("fuente_emisora"), "gas", "valor", "unidad",
                     *_positions(cw))


def stage_faostat(fao: DataFrame) -> DataFrame:
    """FAOSTAT's eight renamed columns; areas are kept, not filtered."""
    return fao.select(
        F.col("domain_code").alias("codigo_dominio"),
        F.col("element_code").alias("codigo_tipo_emision"),
        F.col("element").alias("nombre_tipo_emision"),
        F.col("item_code").alias("codigo_fuente_emision"),
        F.col("item").alias("nombre_fuente_emision"),
        F.col("year").alias("anio"),
        F.col("unit").alias("unidad"),
        F.col("value").alias("valor"),
        *_positions(fao))


def stage_districts(gadm: DataFrame) -> DataFrame:
    """District features with names and the polygon's first vertex as its point."""
    lon, lat = first_vertex(F.col("coordinates"))
    return gadm.select(
        F.col("gid_3").alias("codigo_ubigeo"),
        F.col("name_1").alias("departamento"),
        F.col("name_2").alias("provincia"),
        F.col("name_3").alias("distrito"),
        F.col("type_3").alias("tipo_admin"),
        lat.alias("lat"), lon.alias("lon"),
        *_positions(gadm))


def without_positions(df: DataFrame) -> DataFrame:
    """Drop the file-position columns."""
    return df.drop(*POSITION_COLUMNS)

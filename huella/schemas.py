"""Declared schemas of the input, staging and warehouse tables.

Inputs are always read with these schemas, never inferred, so a changed
file layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "raw": T.DecimalType(38, 18),
    "measure": T.DecimalType(18, 6),
}


def struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type"`` (all nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Input tables as delivered.
CT_SOURCE_EMISSIONS = struct(
    "source_id bigint, source_name string, source_type string, iso3_country string, "
    "sector string, subsector string, lat double, lon double, geometry_ref string, "
    "gas string, emissions_quantity string, temporal_granularity string, "
    "activity string, activity_units string, emissions_factor string, "
    "emissions_factor_units string, capacity double, capacity_units string, "
    "capacity_factor string, start_time string, end_time string, created_date string, "
    "load_no int")
EDGAR_MONTHLY = struct(
    "ipcc_annex string, c_group_im24_sh string, country_code_a3 string, "
    "country_name string, ipcc_code string, ipcc_code_name string, fossil_bio string, "
    "substance string, year int, month string, emission_gg raw")
CW_ANNUAL = struct("anio int, fuente string, gas string, valor raw, unidad string")
FAO_EMISSIONS = struct(
    "domain_code string, domain string, area_code_m49 string, area string, "
    "element_code string, element string, item_code string, item string, "
    "year_code string, year int, source_code string, source string, unit string, "
    "value raw, flag string, flag_description string, note string")
GADM_FEATURES = struct(
    "gid_3 string, name_1 string, name_2 string, name_3 string, type_3 string, "
    "geometry_type string, coordinates string")
SECTOR_CROSSWALK = struct(
    "clasificacion_origen string, sector_original string, subsector_original string, "
    "sector_unificado string, subsector_unificado string, codigo_origen string, "
    "map_order int")
UNIT_CROSSWALK = struct(
    "unidad_codigo string, unidad_nombre string, unidad_categoria string, "
    "factor_conversion raw, unidad_base string")

INPUT_SCHEMAS = {
    "ct_source_emissions": CT_SOURCE_EMISSIONS,
    "edgar_monthly": EDGAR_MONTHLY,
    "cw_annual": CW_ANNUAL,
    "fao_emissions": FAO_EMISSIONS,
    "gadm_features": GADM_FEATURES,
    "sector_crosswalk": SECTOR_CROSSWALK,
    "unit_crosswalk": UNIT_CROSSWALK,
}

# Staging tables under the warehouse's column names.
STG_CLIMATE_TRACE = CT_SOURCE_EMISSIONS
STG_EDGAR = struct(
    "continente_geografico string, codigo_pais string, nombre_pais string, "
    "codigo_fuente_emisora string, nombre_fuente_emisora string, fossil_bio string, "
    "gas string, anio int, mes string, emision_gg raw")
STG_CLIMATE_WATCH = struct(
    "anio int, fuente_emisora string, gas string, valor raw, unidad string")
STG_FAOSTAT = struct(
    "codigo_dominio string, codigo_tipo_emision string, nombre_tipo_emision string, "
    "codigo_fuente_emision string, nombre_fuente_emision string, anio int, "
    "unidad string, valor raw")
STG_GADM = struct(
    "codigo_ubigeo string, departamento string, provincia string, distrito string, "
    "tipo_admin string, lat double, lon double")

# Natural-key form of the emissions fact (one row per grain).
EMISSIONS_FACT = struct(
    "fuente_datos_codigo string, anio int, mes int, codigo_ubigeo string, "
    "gas_codigo string, sector string, subsector string, tipo_emision_codigo string, "
    "unidad_codigo string, cantidad_emisiones measure, cantidad_emisiones_co2eq measure")
EMISSIONS_GRAIN = ("fuente_datos_codigo", "anio", "mes", "codigo_ubigeo", "gas_codigo",
                   "sector", "subsector", "tipo_emision_codigo")
EMISSIONS_COLUMNS = tuple(f.name for f in EMISSIONS_FACT.fields)

ACTIVITY_FACT = struct(
    "anio int, mes int, codigo_ubigeo string, gas_codigo string, sector string, "
    "subsector string, unidad_codigo string, cantidad_actividad measure, "
    "cantidad_actividad_base measure, cantidad_capacidad measure, "
    "cantidad_capacidad_base measure, factor_emision_valor measure")
ACTIVITY_GRAIN = ("anio", "mes", "codigo_ubigeo", "gas_codigo", "sector", "subsector",
                  "unidad_codigo")
ACTIVITY_COLUMNS = tuple(f.name for f in ACTIVITY_FACT.fields)

"""Reference SQL (DuckDB dialect) for the deterministic warehouse jobs.

Each constant states, over views named like the input tables, what a job
returns; the test suite runs it in DuckDB and compares it with the Spark
job. The SQL is written for clarity, not speed: the nearest-district rule
is a plain join over all candidates and "first row wins" is a window.
File order is the order DuckDB reads a view's rows in.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _key(x: str) -> str:
    return _strip(f"coalesce({x}, '')")


_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PAIR = r"\[\s*(" + _NUM + r")\s*,\s*(" + _NUM + r")"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def _parse(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') "
            f"THEN TRY_CAST({s} AS DECIMAL(30,18)) END")


def _gwp(g: str) -> str:
    return f"CASE {g} WHEN 'CO2' THEN 1 WHEN 'CH4' THEN 28 WHEN 'N2O' THEN 265 END"


def _r6(x: str) -> str:
    return f"CAST(round({x}, 6) AS DECIMAL(18,6))"


# Time periods of all four sources and the dimension built from them.
PERIODS = f"""
ct_per AS (
  SELECT *, row_number() OVER () AS _row
  FROM (SELECT *, row_number() OVER () AS _pos FROM ct_source_emissions)
  WHERE iso3_country = 'PER'
),
ct_period AS (
  SELECT *,
    CASE WHEN length(start_time) >= 10 THEN TRY_CAST(substr(start_time, 1, 4) AS INTEGER) END AS p_anio,
    CASE WHEN lower({_key('temporal_granularity')}) = 'month'
          AND TRY_CAST(substr(start_time, 6, 2) AS INTEGER) BETWEEN 1 AND 12
         THEN TRY_CAST(substr(start_time, 6, 2) AS INTEGER) ELSE 0 END AS p_mes
  FROM ct_per
),
periods AS (
  SELECT DISTINCT anio, mes FROM (
    SELECT p_anio AS anio, p_mes AS mes FROM ct_period WHERE p_anio IS NOT NULL
    UNION ALL
    SELECT year, list_position({_MONTHS}, month) FROM edgar_monthly
     WHERE year IS NOT NULL AND list_position({_MONTHS}, month) IS NOT NULL
    UNION ALL SELECT anio, 0 FROM cw_annual WHERE anio IS NOT NULL
    UNION ALL SELECT year, 0 FROM fao_emissions WHERE year IS NOT NULL)
)"""

DIM_TIME = f"""
WITH {PERIODS}
SELECT CAST(row_number() OVER (ORDER BY anio, mes) AS INTEGER) AS id_tiempo, anio, mes,
  CASE WHEN mes > 0 THEN 'month' ELSE 'year' END AS granularidad,
  CAST(mes > 0 AS INTEGER) AS flag_mensual,
  CAST(CASE WHEN mes > 0 THEN (mes - 1) // 3 + 1 ELSE 0 END AS INTEGER) AS trimestre,
  make_date(anio, CASE WHEN mes > 0 THEN mes ELSE 1 END, 1) AS fecha_inicio
FROM periods
"""

EXTEND_CALENDAR = f"""
WITH {PERIODS},
ext AS (
  SELECT y AS anio, m AS mes FROM range(2025, 2035) t(y), range(0, 13) u(m)
),
keyed AS (
  SELECT CAST(row_number() OVER (ORDER BY anio, mes) AS INTEGER) AS id_tiempo, anio, mes
  FROM periods
),
allp AS (
  SELECT * FROM keyed
  UNION ALL
  SELECT CAST((SELECT count(*) FROM keyed) + row_number() OVER (ORDER BY anio, mes) AS INTEGER),
         anio, mes
  FROM (SELECT anio, mes FROM ext EXCEPT SELECT anio, mes FROM periods)
)
SELECT id_tiempo, anio, mes,
  CASE WHEN mes > 0 THEN 'month' ELSE 'year' END AS granularidad,
  CAST(mes > 0 AS INTEGER) AS flag_mensual,
  CAST(CASE WHEN mes > 0 THEN (mes - 1) // 3 + 1 ELSE 0 END AS INTEGER) AS trimestre,
  make_date(anio, CASE WHEN mes > 0 THEN mes ELSE 1 END, 1) AS fecha_inicio
FROM allp
"""

# Districts with their first vertex, one per code (first feature in file order).
DISTRICTS = f"""
gadm_pos AS (SELECT *, row_number() OVER () AS _row FROM gadm_features),
gadm_v AS (
  SELECT *,
    TRY_CAST(regexp_extract(coordinates, '{_PAIR}', 1) AS DOUBLE) AS v_lon,
    TRY_CAST(regexp_extract(coordinates, '{_PAIR}', 2) AS DOUBLE) AS v_lat
  FROM gadm_pos
),
districts AS (
  SELECT gid_3 AS codigo_ubigeo, name_1 AS departamento, name_2 AS provincia, name_3 AS distrito,
    CAST(round(CAST(v_lat AS DECIMAL(30,18)), 6) AS DECIMAL(18,6)) AS lat,
    CAST(round(CAST(v_lon AS DECIMAL(30,18)), 6) AS DECIMAL(18,6)) AS lon,
    array_to_string(string_split(gid_3, '.')[1:3], '.') AS province
  FROM gadm_v
  WHERE {_key('gid_3')} <> '' AND v_lat IS NOT NULL AND v_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gid_3 ORDER BY _row) = 1
)"""

DIM_GEOGRAPHY = f"""
WITH {DISTRICTS},
members AS (
  SELECT codigo_ubigeo, departamento, provincia, distrito, lat, lon,
         'Distrito' AS nivel_geografico, 1 AS flag_detalle_geografico FROM districts
  UNION ALL
  SELECT 'PER', NULL, NULL, NULL, CAST(-9.19 AS DECIMAL(18,6)), CAST(-75.0 AS DECIMAL(18,6)),
         'Nacional', 0
  WHERE NOT EXISTS (SELECT 1 FROM districts WHERE codigo_ubigeo = 'PER')
)
SELECT CAST(row_number() OVER (ORDER BY codigo_ubigeo) AS INTEGER) AS id_ubigeo,
       codigo_ubigeo, departamento, provincia, distrito, lat, lon, nivel_geografico,
       CAST(flag_detalle_geografico AS INTEGER) AS flag_detalle_geografico
FROM members
"""

NEAREST_DISTRICT_FOR_LOOSE_POINTS = f"""
WITH {DISTRICTS},
pts AS (
  SELECT DISTINCT lat, lon FROM ct_source_emissions
  WHERE iso3_country = 'PER' AND (geometry_ref IS NULL OR geometry_ref = '')
    AND lat IS NOT NULL AND lon IS NOT NULL
),
scored AS (
  SELECT p.lat, p.lon, d.codigo_ubigeo,
    (p.lat - CAST(d.lat AS DOUBLE)) * (p.lat - CAST(d.lat AS DOUBLE))
      + (p.lon - CAST(d.lon AS DOUBLE)) * (p.lon - CAST(d.lon AS DOUBLE)) AS distance_sq
  FROM pts p CROSS JOIN districts d
)
SELECT lat, lon, codigo_ubigeo, distance_sq FROM scored
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_sq, codigo_ubigeo) = 1
"""

# Place of each Climate Trace point (within its province).
PLACES = f"""
ct_points AS (
  SELECT DISTINCT geometry_ref, lat, lon,
    CASE WHEN {_key('geometry_ref')} = '' THEN NULL
         ELSE split_part(regexp_replace(geometry_ref, '^gadm_', ''), '_', 1) END AS province
  FROM ct_per
),
cand AS (
  SELECT p.geometry_ref, p.lat, p.lon, d.codigo_ubigeo,
    (p.lat - CAST(d.lat AS DOUBLE)) * (p.lat - CAST(d.lat AS DOUBLE))
      + (p.lon - CAST(d.lon AS DOUBLE)) * (p.lon - CAST(d.lon AS DOUBLE)) AS dist,
    (p.lat IS NULL OR p.lon IS NULL OR p.lat = 0 OR p.lon = 0) AS no_point
  FROM ct_points p JOIN districts d ON d.province = p.province
),
best AS (
  SELECT geometry_ref, lat, lon, codigo_ubigeo FROM cand
  QUALIFY row_number() OVER (
    PARTITION BY geometry_ref, lat, lon
    ORDER BY CASE WHEN no_point THEN 0 ELSE dist END, codigo_ubigeo) = 1
),
places AS (
  SELECT p.geometry_ref, p.lat, p.lon, coalesce(b.codigo_ubigeo, 'PER') AS codigo_ubigeo
  FROM ct_points p LEFT JOIN best b
    ON b.geometry_ref IS NOT DISTINCT FROM p.geometry_ref
   AND b.lat IS NOT DISTINCT FROM p.lat AND b.lon IS NOT DISTINCT FROM p.lon
)"""

CT_PLACE_ASSIGNMENT = f"""
WITH {PERIODS}, {DISTRICTS}, {PLACES}
SELECT geometry_ref, lat, lon, codigo_ubigeo FROM places
"""


def _sector_tiers(name: str, origin: str, pairs: str) -> str:
    """CTEs resolving distinct (s_raw, ss_raw) pairs of ``pairs`` for one origin.

    Produces ``{name}`` with s_raw, ss_raw, tier, r_sector, r_subsector.
    """
    return f"""
{name}_map AS (
  SELECT lower({_key('sector_original')}) AS s, lower({_key('subsector_original')}) AS ss,
         {_strip('sector_unificado')} AS us, {_key('subsector_unificado')} AS uss, map_order
  FROM sector_crosswalk WHERE clasificacion_origen = '{origin}'
),
{name}_members AS (
  SELECT {_strip('sector')} AS us, {_key('subsector')} AS uss,
         max_by({{'sector': sector, 'subsector': subsector}},
                {{'a': sector, 'b': subsector}}) AS m
  FROM dim_sector_rows WHERE clasificacion_origen = '{origin}'
  GROUP BY ALL
),
{name}_keys AS (
  SELECT DISTINCT s_raw, ss_raw, lower({_key('s_raw')}) AS s, lower({_key('ss_raw')}) AS ss
  FROM ({pairs})
),
{name}_chosen AS (
  SELECT k.s_raw, k.ss_raw,
    CASE WHEN t1.us_uss IS NOT NULL THEN 1 WHEN t2.us_uss IS NOT NULL THEN 2
         WHEN t3.us_uss IS NOT NULL THEN 3 END AS tier,
    coalesce(t1.us_uss, t2.us_uss, t3.us_uss) AS c
  FROM {name}_keys k
  LEFT JOIN (SELECT s, ss, max_by({{'us': us, 'uss': uss}}, map_order) AS us_uss
             FROM {name}_map GROUP BY s, ss) t1 ON t1.s = k.s AND t1.ss = k.ss
  LEFT JOIN (SELECT s, max_by({{'us': us, 'uss': uss}}, map_order) AS us_uss
             FROM {name}_map WHERE ss = '' GROUP BY s) t2 ON t2.s = k.s
  LEFT JOIN (SELECT s, min_by({{'us': us, 'uss': uss}}, map_order) AS us_uss
             FROM {name}_map GROUP BY s) t3 ON t3.s = k.s
),
{name} AS (
  SELECT c.s_raw, c.ss_raw,
    CASE WHEN coalesce(m1.m, m2.m) IS NOT NULL THEN c.tier END AS tier,
    coalesce(m1.m, m2.m).sector AS r_sector, coalesce(m1.m, m2.m).subsector AS r_subsector
  FROM {name}_chosen c
  LEFT JOIN {name}_members m1 ON m1.us = c.c.us AND m1.uss = c.c.uss
  LEFT JOIN {name}_members m2 ON m2.us = c.c.us AND m2.uss = ''
)"""


DIM_SECTOR_ROWS = """
dim_sector_rows AS (
  SELECT clasificacion_origen, sector_unificado AS sector,
         coalesce(subsector_unificado, '') AS subsector,
         min_by(codigo_origen, map_order) AS codigo_origen
  FROM sector_crosswalk GROUP BY 1, 2, 3
)"""

DIM_SECTOR = f"""
WITH {DIM_SECTOR_ROWS}
SELECT CAST(row_number() OVER (ORDER BY clasificacion_origen, sector NULLS FIRST, subsector)
            AS INTEGER) AS sector_sk,
       clasificacion_origen, sector, subsector, codigo_origen
FROM dim_sector_rows
"""

CT_SECTOR_RESOLUTION = f"""
WITH {PERIODS}, {DIM_SECTOR_ROWS},
{_sector_tiers('ct_sec', 'Climate Trace', 'SELECT sector AS s_raw, subsector AS ss_raw FROM ct_per')}
SELECT s_raw AS sector, ss_raw AS subsector, CAST(tier AS INTEGER) AS tier,
       r_sector AS sector_unificado, r_subsector AS subsector_unificado
FROM ct_sec
"""

EMISSION_TYPE_ROWS = f"""
SELECT tipo_emision_codigo, tipo_emision_nombre FROM (
  SELECT element_code AS tipo_emision_codigo,
         min_by(element, {{'a': lower(element), 'b': element}}) AS tipo_emision_nombre
  FROM fao_emissions WHERE {_key('element_code')} <> '' GROUP BY element_code
  UNION ALL
  SELECT 'EMISIONES', 'Emisiones totales'
  WHERE NOT EXISTS (SELECT 1 FROM fao_emissions WHERE element_code = 'EMISIONES')
)
"""

DIM_EMISSION_TYPE = f"""
SELECT CAST(row_number() OVER (ORDER BY tipo_emision_codigo) AS INTEGER) AS tipo_emision_sk,
       tipo_emision_codigo, tipo_emision_nombre
FROM ({EMISSION_TYPE_ROWS})
"""

UNIT_ROWS = f"""
mapped AS (
  SELECT {_strip('unidad_codigo')} AS unidad_codigo, unidad_nombre, unidad_categoria,
         factor_conversion, unidad_base
  FROM unit_crosswalk WHERE {_key('unidad_codigo')} <> ''
  QUALIFY row_number() OVER (
    PARTITION BY {_strip('unidad_codigo')}
    ORDER BY CAST({_strip('unidad_codigo')} <> unidad_codigo AS INTEGER), unidad_nombre,
             unidad_categoria) = 1
),
observed AS (
  SELECT DISTINCT code FROM (
    SELECT 'T' AS code FROM ct_source_emissions WHERE iso3_country = 'PER'
    UNION ALL SELECT {_strip('activity_units')} FROM ct_source_emissions WHERE iso3_country = 'PER'
    UNION ALL SELECT {_strip('capacity_units')} FROM ct_source_emissions
      WHERE iso3_country = 'PER' AND capacity > 0
    UNION ALL SELECT 'Gg' FROM edgar_monthly
    UNION ALL SELECT {_strip('unidad')} FROM cw_annual
    UNION ALL SELECT {_strip('unit')} FROM fao_emissions)
  WHERE code IS NOT NULL AND code <> ''
),
units AS (
  SELECT * FROM mapped
  UNION ALL
  SELECT code, NULL, NULL, NULL, NULL FROM observed
  WHERE code NOT IN (SELECT unidad_codigo FROM mapped)
)"""

DIM_UNIT = f"""
WITH {UNIT_ROWS}
SELECT CAST(row_number() OVER (ORDER BY unidad_codigo) AS INTEGER) AS unidad_sk,
       unidad_codigo, unidad_nombre, unidad_categoria,
       CAST(factor_conversion AS DECIMAL(38,18)) AS factor_conversion, unidad_base
FROM units
"""

EMISSION_TYPES = """
etypes AS (
  SELECT DISTINCT element_code AS code FROM fao_emissions
  WHERE regexp_replace(coalesce(element_code, ''), '^\\s+|\\s+$', '', 'g') <> ''
  UNION SELECT 'EMISIONES'
)"""

_CT_PAIRS = "SELECT sector AS s_raw, subsector AS ss_raw FROM ct_per"
_EDGAR_PAIRS = ("SELECT ipcc_code AS s_raw, ipcc_code_name AS ss_raw FROM edgar_monthly "
                "WHERE country_code_a3 = 'PER'")
_CW_PAIRS = "SELECT fuente AS s_raw, '' AS ss_raw FROM cw_annual"
_FAO_PAIRS = ("SELECT item AS s_raw, '' AS ss_raw FROM fao_emissions UNION ALL "
              "SELECT item_code, '' FROM fao_emissions")

# Observations of the four sources: keys, measures, reject reason and order.
OBSERVATIONS = f"""
WITH {PERIODS}, {DISTRICTS}, {PLACES}, {DIM_SECTOR_ROWS}, {UNIT_ROWS}, {EMISSION_TYPES},
{_sector_tiers('ct_sec', 'Climate Trace', _CT_PAIRS)},
{_sector_tiers('ed_sec', 'EDGAR', _EDGAR_PAIRS)},
{_sector_tiers('cw_sec', 'Climate Watch', _CW_PAIRS)},
{_sector_tiers('fao_sec', 'FAOSTAT', _FAO_PAIRS)},
ct_obs AS (
  SELECT 'CT' AS src, c.p_anio AS anio, c.p_mes AS mes, pl.codigo_ubigeo,
    upper({_key('c.gas')}) AS gas, s.r_sector AS sector, s.r_subsector AS subsector,
    'EMISIONES' AS tipo, 'T' AS unidad, {_parse('c.emissions_quantity')} AS v,
    1 AS scale, c.load_no AS o1, c.created_date AS o2, c.source_id AS o3, c._pos AS o4,
    c.sector AS own_sector, c.subsector AS own_detail, c.geometry_ref,
    {_parse('c.activity')} AS act, {_parse('c.emissions_factor')} AS ef,
    {_strip('c.activity_units')} AS act_unit
  FROM ct_period c
  LEFT JOIN places pl ON pl.geometry_ref IS NOT DISTINCT FROM c.geometry_ref
    AND pl.lat IS NOT DISTINCT FROM c.lat AND pl.lon IS NOT DISTINCT FROM c.lon
  LEFT JOIN ct_sec s ON s.s_raw IS NOT DISTINCT FROM c.sector
    AND s.ss_raw IS NOT DISTINCT FROM c.subsector
),
ct_rej AS (
  SELECT *, CASE WHEN v IS NULL THEN 'sin_valor' WHEN anio IS NULL THEN 'tiempo'
    WHEN codigo_ubigeo IS NULL THEN 'ubigeo' WHEN gas NOT IN ('CO2','CH4','N2O') THEN 'gas'
    WHEN sector IS NULL THEN 'sector' END AS reason
  FROM ct_obs
),
ed_pos AS (SELECT *, row_number() OVER () AS _pos FROM edgar_monthly),
ed_obs AS (
  SELECT 'EDGAR' AS src, e.year AS anio, list_position({_MONTHS}, e.month) AS mes,
    'PER' AS codigo_ubigeo,
    CASE WHEN {_strip('e.substance')} = 'CO2bio' THEN 'CO2' ELSE {_strip('e.substance')} END AS gas,
    s.r_sector AS sector, s.r_subsector AS subsector, 'EMISIONES' AS tipo, 'Gg' AS unidad,
    CAST(coalesce(e.emission_gg, 0) AS DECIMAL(30,18)) AS v, 1000 AS scale,
    0 AS o1, NULL AS o2, 0 AS o3, e._pos AS o4, e.ipcc_code AS own_sector,
    e.ipcc_code_name AS own_detail, e.fossil_bio, e.substance
  FROM ed_pos e
  LEFT JOIN ed_sec s ON s.s_raw IS NOT DISTINCT FROM e.ipcc_code
    AND s.ss_raw IS NOT DISTINCT FROM e.ipcc_code_name
  WHERE e.country_code_a3 = 'PER' AND e.substance IN ('CO2','CH4','N2O','CO2bio')
),
ed_rej AS (
  SELECT *, CASE WHEN mes IS NULL OR anio IS NULL THEN 'tiempo'
    WHEN sector IS NULL THEN 'sector' END AS reason FROM ed_obs
),
cw_pos AS (SELECT *, row_number() OVER () AS _pos FROM cw_annual),
cw_obs AS (
  SELECT 'CW' AS src, w.anio, 0 AS mes, 'PER' AS codigo_ubigeo, {_strip('w.gas')} AS gas,
    s.r_sector AS sector, s.r_subsector AS subsector, 'EMISIONES' AS tipo,
    CASE WHEN {_key('w.unidad')} = '' THEN 'MtCO2e' ELSE {_strip('w.unidad')} END AS unidad,
    CAST(w.valor AS DECIMAL(30,18)) AS v, 1000000 AS scale,
    0 AS o1, NULL AS o2, 0 AS o3, w._pos AS o4, w.fuente AS own_sector, '' AS own_detail
  FROM cw_pos w
  LEFT JOIN cw_sec s ON s.s_raw IS NOT DISTINCT FROM w.fuente AND s.ss_raw = ''
),
cw_rej AS (
  SELECT *, CASE WHEN v IS NULL OR v = 0 THEN 'sin_valor' WHEN anio IS NULL THEN 'tiempo'
    WHEN gas IS NULL OR gas NOT IN ('CO2','CH4','N2O') THEN 'gas'
    WHEN sector IS NULL THEN 'sector'
    WHEN unidad NOT IN (SELECT unidad_codigo FROM units) THEN 'unidad' END AS reason
  FROM cw_obs
),
fao_pos AS (SELECT *, row_number() OVER () AS _pos FROM fao_emissions),
fao_obs AS (
  SELECT 'FAOSTAT' AS src, f.year AS anio, 0 AS mes, 'PER' AS codigo_ubigeo,
    CASE WHEN contains(upper(f.element), 'N2O') THEN 'N2O'
         WHEN contains(upper(f.element), 'CH4') THEN 'CH4'
         WHEN contains(upper(f.element), 'CO2') THEN 'CO2' END AS gas,
    CASE WHEN sn.r_sector IS NOT NULL THEN sn.r_sector ELSE sc.r_sector END AS sector,
    CASE WHEN sn.r_sector IS NOT NULL THEN sn.r_subsector ELSE sc.r_subsector END AS subsector,
    {_strip('f.element_code')} AS tipo,
    CASE WHEN {_key('f.unit')} = '' THEN 'kt' ELSE {_strip('f.unit')} END AS unidad,
    CAST(f.value AS DECIMAL(30,18)) AS v, 1000 AS scale,
    0 AS o1, NULL AS o2, 0 AS o3, f._pos AS o4, f.item AS own_sector,
    f.item_code AS own_detail
  FROM fao_pos f
  LEFT JOIN fao_sec sn ON sn.s_raw IS NOT DISTINCT FROM f.item AND sn.ss_raw = ''
  LEFT JOIN fao_sec sc ON sc.s_raw IS NOT DISTINCT FROM f.item_code AND sc.ss_raw = ''
),
fao_rej AS (
  SELECT *, CASE WHEN v IS NULL OR v = 0 THEN 'sin_valor' WHEN anio IS NULL THEN 'tiempo'
    WHEN tipo IS NULL OR tipo NOT IN (SELECT code FROM etypes) THEN 'tipo'
    WHEN gas IS NULL THEN 'gas' WHEN sector IS NULL THEN 'sector'
    WHEN unidad NOT IN (SELECT unidad_codigo FROM units) THEN 'unidad' END AS reason
  FROM fao_obs
),
obs AS (
  SELECT *, {_r6('v')} AS cantidad,
    {_r6('v * CAST(scale * CASE WHEN src = ' + "'CW'" + ' THEN 1 ELSE ' + _gwp('gas') + ' END AS DECIMAL(7,0))')} AS co2eq
  FROM (SELECT * FROM ct_rej UNION ALL BY NAME SELECT * FROM ed_rej
        UNION ALL BY NAME SELECT * FROM cw_rej UNION ALL BY NAME SELECT * FROM fao_rej)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY src, anio, mes, codigo_ubigeo, gas, sector, subsector, tipo
    ORDER BY o1, o2 NULLS FIRST, o3, o4) AS rk
  FROM obs WHERE reason IS NULL
),
fact AS (
  SELECT src AS fuente_datos_codigo, CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes,
    codigo_ubigeo, gas AS gas_codigo, sector, subsector, tipo AS tipo_emision_codigo,
    unidad AS unidad_codigo, cantidad AS cantidad_emisiones, co2eq AS cantidad_emisiones_co2eq
  FROM ranked WHERE rk = 1
)"""


def _fact_query(select: str) -> str:
    return OBSERVATIONS + "\n" + select


FACT_EMISSIONS = _fact_query("SELECT * FROM fact")
WITHDRAW_DELIVERY = FACT_EMISSIONS.replace(
    "FROM ct_source_emissions)", "FROM ct_source_emissions WHERE load_no <> 8)")
EMISSIONS_CLIMATE_TRACE = _fact_query("SELECT * FROM fact WHERE fuente_datos_codigo = 'CT'")
EMISSIONS_EDGAR = _fact_query("SELECT * FROM fact WHERE fuente_datos_codigo = 'EDGAR'")
EMISSIONS_CLIMATE_WATCH = _fact_query("SELECT * FROM fact WHERE fuente_datos_codigo = 'CW'")
EMISSIONS_FAOSTAT = _fact_query("SELECT * FROM fact WHERE fuente_datos_codigo = 'FAOSTAT'")

REJECT_ACCOUNT = _fact_query("""
SELECT src AS fuente_datos_codigo, reason AS outcome, CAST(count(*) AS BIGINT) AS filas,
       CAST(NULL AS DECIMAL(38,6)) AS toneladas_co2eq
FROM obs WHERE reason IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT src, CASE WHEN rk = 1 THEN 'cargado' ELSE 'colision' END, CAST(count(*) AS BIGINT),
       CAST(sum(co2eq) AS DECIMAL(38,6))
FROM ranked GROUP BY 1, 2
UNION ALL
SELECT 'EDGAR', 'filtrado', CAST(count(*) AS BIGINT), CAST(NULL AS DECIMAL(38,6))
FROM edgar_monthly
WHERE NOT coalesce(country_code_a3 = 'PER' AND substance IN ('CO2','CH4','N2O','CO2bio'), false)
HAVING count(*) > 0
""")

COLLISION_TONNES_BY_SOURCE = _fact_query("""
SELECT src AS fuente_datos_codigo, CAST(anio AS INTEGER) AS anio,
       CAST(count(*) AS BIGINT) AS filas_colision, CAST(sum(co2eq) AS DECIMAL(38,6)) AS toneladas_co2eq
FROM ranked WHERE rk > 1 GROUP BY 1, 2""")

RESTATEMENT_DRIFT = _fact_query("""
SELECT l.o1 AS load_no, CAST(count(*) AS BIGINT) AS filas_posteriores,
  CAST(count(*) FILTER (WHERE l.co2eq <> w.co2eq) AS BIGINT) AS filas_reexpresadas,
  CAST(sum(l.co2eq - w.co2eq) FILTER (WHERE l.co2eq <> w.co2eq) AS DECIMAL(38,6)) AS delta_co2eq
FROM ranked l JOIN ranked w
  ON l.src = 'CT' AND w.src = 'CT' AND l.rk > 1 AND w.rk = 1
  AND l.anio IS NOT DISTINCT FROM w.anio
  AND l.mes IS NOT DISTINCT FROM w.mes
  AND l.codigo_ubigeo IS NOT DISTINCT FROM w.codigo_ubigeo
  AND l.gas IS NOT DISTINCT FROM w.gas
  AND l.sector IS NOT DISTINCT FROM w.sector
  AND l.subsector IS NOT DISTINCT FROM w.subsector
  AND l.tipo IS NOT DISTINCT FROM w.tipo
GROUP BY 1""")

# The last row of each Climate Trace asset and EDGAR line counts; those of a grain are added up.
SUMMED = """
, counted AS (
  SELECT *, row_number() OVER (
    PARTITION BY src, CASE src WHEN 'CT' THEN o3 END, CASE src WHEN 'EDGAR' THEN own_sector END,
      fossil_bio, substance, anio, mes, gas
    ORDER BY o1 DESC, o2 DESC NULLS LAST, o4 DESC) AS from_last
  FROM obs WHERE reason IS NULL AND src IN ('CT', 'EDGAR')
),
summed AS (
  SELECT src AS fuente_datos_codigo, CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes,
    codigo_ubigeo, gas AS gas_codigo, sector, subsector, tipo AS tipo_emision_codigo,
    min(unidad) AS unidad_codigo, CAST(sum(cantidad) AS DECIMAL(38,6)) AS cantidad_emisiones,
    CAST(sum(co2eq) AS DECIMAL(38,6)) AS cantidad_emisiones_co2eq
  FROM counted WHERE from_last = 1 GROUP BY ALL
  UNION ALL SELECT * FROM fact WHERE fuente_datos_codigo IN ('CW', 'FAOSTAT')
)"""

SUMMED_LOAD = _fact_query(SUMMED + "SELECT * FROM summed")

DISTRICT_INVENTORY = _fact_query(SUMMED + """
, totals AS (
  SELECT fuente_datos_codigo, anio, sector, gas_codigo, sum(cantidad_emisiones_co2eq) AS total
  FROM summed WHERE fuente_datos_codigo <> 'CT' GROUP BY ALL
),
weights AS (
  SELECT sector, gas_codigo, codigo_ubigeo, sum(cantidad_emisiones_co2eq) AS w FROM summed
  WHERE fuente_datos_codigo = 'CT' AND codigo_ubigeo <> 'PER' GROUP BY ALL
  HAVING sum(cantidad_emisiones_co2eq) > 0
),
shares AS (
  SELECT *, CAST(w AS DOUBLE) / CAST(sum(w) OVER (PARTITION BY sector, gas_codigo) AS DOUBLE) AS parte
  FROM weights
)
SELECT fuente_datos_codigo, anio, coalesce(codigo_ubigeo, 'PER') AS codigo_ubigeo, t.sector, t.gas_codigo,
  coalesce(parte, 1.0) AS parte, CAST(total AS DOUBLE) * coalesce(parte, 1.0) AS toneladas_co2eq
FROM totals t LEFT JOIN shares s ON t.sector = s.sector AND t.gas_codigo = s.gas_codigo""")

CHANGE_DRIVERS = _fact_query(SUMMED + """
, yearly AS (
  SELECT sector, subsector, gas AS gas_codigo, act_unit AS unidad_codigo, CAST(anio AS INTEGER) AS anio,
    CAST(CAST(sum(act) AS VARCHAR) AS DOUBLE) AS a, CAST(sum(co2eq) AS DECIMAL(38,6)) AS e
  FROM counted WHERE src = 'CT' AND from_last = 1 AND act > 0
    AND act_unit IN (SELECT unidad_codigo FROM units)
  GROUP BY ALL
),
pairs AS (
  SELECT sector, subsector, gas_codigo, unidad_codigo, anio, n.a AS a1, p.a AS a0,
    coalesce(n.e, 0) AS e1, coalesce(p.e, 0) AS e0
  FROM yearly n FULL JOIN (SELECT * REPLACE (anio + 1 AS anio) FROM yearly) p
    USING (sector, subsector, gas_codigo, unidad_codigo, anio)
  WHERE anio IN (SELECT anio FROM yearly) AND anio - 1 IN (SELECT anio FROM yearly)
),
effects AS (
  SELECT *, CAST(e1 - e0 AS DOUBLE) AS moved, CASE WHEN e0 > 0 AND e1 > 0 AND a0 > 0 AND a1 > 0 THEN
    ln(a1 / a0) * CASE WHEN e1 = e0 THEN CAST(e1 AS DOUBLE)
      ELSE CAST(e1 - e0 AS DOUBLE) / ln(CAST(e1 AS DOUBLE) / CAST(e0 AS DOUBLE)) END END AS activity
  FROM pairs
)
SELECT sector, subsector, gas_codigo, unidad_codigo, anio, CAST(e1 - e0 AS DECIMAL(38,6)) AS cambio,
  CAST(activity AS DECIMAL(38,3)) AS efecto_actividad,
  CAST(moved - activity AS DECIMAL(38,3)) AS efecto_intensidad
FROM effects""")

# Every district is compared with every other one here.
EMISSION_HOTSPOTS = _fact_query(SUMMED + """
, members AS (SELECT codigo_ubigeo, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon FROM districts),
grid AS (
  SELECT y.anio, m.codigo_ubigeo, CAST(coalesce(sum(cantidad_emisiones_co2eq), 0) AS DECIMAL(38,6)) AS x
  FROM members m CROSS JOIN (SELECT DISTINCT anio FROM summed WHERE fuente_datos_codigo = 'CT') y
  LEFT JOIN summed s ON s.fuente_datos_codigo = 'CT' AND s.anio = y.anio AND s.codigo_ubigeo = m.codigo_ubigeo
  GROUP BY ALL
),
near AS (
  SELECT a.codigo_ubigeo, b.codigo_ubigeo AS vecino FROM members a CROSS JOIN members b
  WHERE a.codigo_ubigeo = b.codigo_ubigeo OR 6371 * acos(least(1.0,
    sin(radians(a.lat)) * sin(radians(b.lat))
    + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon - a.lon)))) <= 50
),
country AS (SELECT anio, count(*) AS n, avg(CAST(x AS DOUBLE)) AS m, stddev_pop(CAST(x AS DOUBLE)) AS s
            FROM grid GROUP BY anio),
around AS (SELECT g.anio, n.codigo_ubigeo, count(*) AS k, sum(CAST(x AS DOUBLE)) AS total
           FROM near n JOIN grid g ON g.codigo_ubigeo = n.vecino GROUP BY ALL),
scored AS (
  SELECT anio, codigo_ubigeo, x AS toneladas_co2eq, k AS vecinos,
    (total - k * m) / nullif(s * sqrt((n * k - k * k) / nullif(n - 1, 0)), 0) AS z
  FROM grid JOIN around USING (anio, codigo_ubigeo) JOIN country USING (anio)
)
SELECT *, CASE WHEN z >= 1.96 THEN 'alto' WHEN z <= -1.96 THEN 'bajo' ELSE 'normal' END AS clase
FROM scored""")

SUMMARY_LOAD = _fact_query("""
SELECT fuente_datos_codigo, anio, array_to_string(string_split(codigo_ubigeo, '.')[1:2], '.') AS departamento_codigo,
  sector, subsector, gas_codigo, CAST(count(*) AS BIGINT) AS filas,
  CAST(sum(cantidad_emisiones_co2eq) AS DECIMAL(38,6)) AS toneladas_co2eq
FROM fact GROUP BY ALL""")

READING_HISTORY = _fact_query("""
, delivered AS (
  SELECT *, row_number() OVER (PARTITION BY o3, anio, mes, gas, o1
                               ORDER BY o2 DESC NULLS LAST, o4 DESC) AS from_last
  FROM obs WHERE reason IS NULL AND src = 'CT'
),
compared AS (
  SELECT *, lag(o1) OVER w IS NULL OR lag(codigo_ubigeo) OVER w IS DISTINCT FROM codigo_ubigeo
    OR lag(sector) OVER w IS DISTINCT FROM sector OR lag(subsector) OVER w IS DISTINCT FROM subsector
    OR lag(cantidad) OVER w IS DISTINCT FROM cantidad AS opens
  FROM delivered WHERE from_last = 1 WINDOW w AS (PARTITION BY o3, anio, mes, gas ORDER BY o1)
)
SELECT CAST(o3 AS BIGINT) AS source_id, CAST(anio AS INTEGER) AS anio, CAST(mes AS INTEGER) AS mes,
  gas AS gas_codigo, o1 AS desde_carga,
  lead(o1) OVER (PARTITION BY o3, anio, mes, gas ORDER BY o1) AS hasta_carga,
  codigo_ubigeo, sector, subsector, cantidad AS cantidad_emisiones, co2eq AS cantidad_emisiones_co2eq
FROM compared WHERE opens""")

UNPLACED_BY_REASON = _fact_query(f"""
SELECT CASE WHEN geometry_ref IS NULL THEN 'sin_referencia'
            WHEN {_strip('geometry_ref')} = '' THEN 'referencia_vacia'
            ELSE 'provincia_desconocida' END AS motivo,
  CAST(count(*) AS BIGINT) AS filas, CAST(sum(co2eq) AS DECIMAL(38,6)) AS toneladas_co2eq,
  CAST(count(*) FILTER (WHERE rk = 1) AS BIGINT) AS filas_cargadas,
  CAST(coalesce(sum(co2eq) FILTER (WHERE rk = 1), 0) AS DECIMAL(38,6)) AS toneladas_cargadas
FROM ranked WHERE src = 'CT' AND codigo_ubigeo = 'PER' GROUP BY 1""")

UNMAPPED_SECTORS = _fact_query(f"""
SELECT src AS fuente_datos_codigo, lower({_key('own_sector')}) AS sector_original,
  lower({_key('own_detail')}) AS detalle_original, CAST(count(*) AS BIGINT) AS filas,
  CAST(sum(co2eq) AS DECIMAL(38,6)) AS toneladas_co2eq
FROM obs WHERE reason = 'sector' GROUP BY 1, 2, 3""")

# Sums turn into doubles by way of text, which rounds them once.
EMISSION_FACTOR_CHECK = _fact_query("""
SELECT * EXCLUDE (declared), toneladas / actividad AS factor_implicito, declared / actividad AS factor_declarado
FROM (
  SELECT sector, subsector, gas AS gas_codigo, act_unit AS unidad_codigo,
    CAST(count(*) AS BIGINT) AS filas, CAST(CAST(sum(act) AS VARCHAR) AS DOUBLE) AS actividad,
    CAST(CAST(sum(v) AS VARCHAR) AS DOUBLE) AS toneladas,
    sum(CAST(act AS DOUBLE) * CAST(ef AS DOUBLE)) AS declared
  FROM obs
  WHERE src = 'CT' AND reason IS NULL AND act > 0 AND ef > 0
    AND act_unit IN (SELECT unidad_codigo FROM units)
  GROUP BY 1, 2, 3, 4)""")

SOURCE_AGREEMENT = _fact_query("""
, yearly AS (
  SELECT fuente_datos_codigo AS src, sector, gas_codigo, anio,
    CAST(sum(cantidad_emisiones_co2eq) AS DECIMAL(38,6)) AS total
  FROM fact GROUP BY 1, 2, 3, 4
)
SELECT a.sector, a.gas_codigo, a.src AS fuente_a, b.src AS fuente_b,
  CAST(count(*) AS BIGINT) AS anios_comunes, CAST(sum(a.total) AS DECIMAL(38,6)) AS total_a,
  CAST(sum(b.total) AS DECIMAL(38,6)) AS total_b,
  CASE WHEN sum(b.total) <> 0 THEN CAST(sum(a.total) AS DOUBLE) / CAST(sum(b.total) AS DOUBLE) END AS razon,
  CASE WHEN min(a.total) < max(a.total) AND min(b.total) < max(b.total)
       THEN corr(CAST(a.total AS DOUBLE), CAST(b.total AS DOUBLE)) END AS correlacion
FROM yearly a JOIN yearly b
  ON a.sector = b.sector AND a.gas_codigo = b.gas_codigo AND a.anio = b.anio AND a.src < b.src
GROUP BY 1, 2, 3, 4""")

EMISSIONS_ROW_COUNT = _fact_query("SELECT CAST(count(*) AS BIGINT) AS filas FROM fact")
ROWS_BY_SOURCE = _fact_query(
    "SELECT fuente_datos_codigo, CAST(count(*) AS BIGINT) AS filas FROM fact GROUP BY 1")


def _total(col: str, alias: str) -> str:
    return f"CAST(round(sum({col}), 2) AS DECIMAL(38,2)) AS {alias}"


CO2E_BY_SOURCE = _fact_query(
    f"SELECT fuente_datos_codigo, {_total('cantidad_emisiones_co2eq', 'total_co2eq')} "
    "FROM fact GROUP BY 1")
CO2E_BY_GAS_AND_SOURCE = _fact_query(
    f"SELECT gas_codigo, fuente_datos_codigo, {_total('cantidad_emisiones_co2eq', 'total_co2eq')} "
    "FROM fact GROUP BY 1, 2")
CO2E_BY_YEAR = _fact_query(
    f"SELECT anio, {_total('cantidad_emisiones_co2eq', 'total_co2eq')} FROM fact GROUP BY 1")
EMISSIONS_BY_DEPARTMENT = _fact_query(f"""
SELECT g.departamento, f.anio, CAST(count(*) AS BIGINT) AS filas,
       {_total('f.cantidad_emisiones_co2eq', 'total_co2eq')}
FROM fact f LEFT JOIN ({DIM_GEOGRAPHY}) g USING (codigo_ubigeo)
WHERE f.fuente_datos_codigo = 'CT'
GROUP BY 1, 2""")
SECTOR_SHARE_BY_YEAR = _fact_query(f"""
SELECT fuente_datos_codigo, anio, sector, {_total('cantidad_emisiones_co2eq', 'total_co2eq')},
  CASE WHEN sum(sum(cantidad_emisiones_co2eq)) OVER (PARTITION BY fuente_datos_codigo, anio) <> 0
    THEN CAST(sum(cantidad_emisiones_co2eq) AS DOUBLE)
         / CAST(sum(sum(cantidad_emisiones_co2eq)) OVER (PARTITION BY fuente_datos_codigo, anio) AS DOUBLE)
  END AS participacion
FROM fact GROUP BY 1, 2, 3""")
TOP_SUBSECTORS = _fact_query(f"""
SELECT sector, subsector, {_total('cantidad_emisiones_co2eq', 'total_co2eq')}
FROM fact WHERE trim(coalesce(subsector, '')) <> ''
GROUP BY 1, 2 ORDER BY total_co2eq DESC, sector, subsector LIMIT 10""")
TOP_EMITTERS = _fact_query(f"""
SELECT fuente_datos_codigo, sector, gas_codigo, {_total('cantidad_emisiones_co2eq', 'total_co2eq')}
FROM fact GROUP BY 1, 2, 3
ORDER BY total_co2eq DESC, fuente_datos_codigo, sector, gas_codigo LIMIT 10""")

RECONCILE_CLIMATE_TRACE = _fact_query("""
SELECT 'staging' AS capa, CAST(count(*) AS BIGINT) AS filas FROM ct_per
UNION ALL SELECT 'fact', CAST(count(*) AS BIGINT) FROM fact WHERE fuente_datos_codigo = 'CT'""")
RECONCILE_EDGAR = _fact_query("""
SELECT 'staging' AS capa, CAST(count(*) AS BIGINT) AS filas FROM edgar_monthly
WHERE country_code_a3 = 'PER' AND substance IN ('CO2', 'CH4', 'N2O')
UNION ALL SELECT 'fact', CAST(count(*) AS BIGINT) FROM fact WHERE fuente_datos_codigo = 'EDGAR'""")
RECONCILE_CLIMATE_WATCH = _fact_query("""
SELECT 'staging' AS capa, CAST(count(*) AS BIGINT) AS filas FROM cw_annual
UNION ALL SELECT 'fact', CAST(count(*) AS BIGINT) FROM fact WHERE fuente_datos_codigo = 'CW'""")
RECONCILE_FAOSTAT = _fact_query("""
SELECT 'staging' AS capa, CAST(count(*) AS BIGINT) AS filas FROM fao_emissions
UNION ALL SELECT 'fact', CAST(count(*) AS BIGINT) FROM fact
WHERE fuente_datos_codigo = 'FAOSTAT'""")

UNIT_USAGE = _fact_query("""
SELECT f.unidad_codigo, u.unidad_nombre, CAST(count(*) AS BIGINT) AS filas
FROM fact f LEFT JOIN units u USING (unidad_codigo) GROUP BY 1, 2""")
GAS_USAGE = _fact_query("""
SELECT gas_codigo, CASE gas_codigo WHEN 'CO2' THEN 'Dióxido de carbono' WHEN 'CH4' THEN 'Metano'
  WHEN 'N2O' THEN 'Óxido nitroso' END AS gas_nombre, CAST(count(*) AS BIGINT) AS filas
FROM fact GROUP BY 1""")
EMISSION_TYPE_USAGE = _fact_query(f"""
SELECT f.tipo_emision_codigo, t.tipo_emision_nombre, CAST(count(*) AS BIGINT) AS filas
FROM fact f LEFT JOIN ({EMISSION_TYPE_ROWS}) t USING (tipo_emision_codigo) GROUP BY 1, 2""")
LIST_EMISSION_TYPES = EMISSION_TYPE_ROWS
SECTORS_BY_ORIGIN = f"""
WITH {DIM_SECTOR_ROWS}
SELECT clasificacion_origen, CAST(count(*) AS BIGINT) AS miembros FROM dim_sector_rows GROUP BY 1
"""
PLACES_BY_LEVEL = f"""
SELECT nivel_geografico, CAST(count(*) AS BIGINT) AS miembros FROM ({DIM_GEOGRAPHY}) GROUP BY 1
"""
FACT_CONSTRAINT_CHECK = _fact_query("""
SELECT 'not_null' AS check_type, c AS column_name, CAST(0 AS BIGINT) AS violations
FROM (VALUES ('fuente_datos_codigo'), ('anio'), ('mes'), ('codigo_ubigeo'), ('gas_codigo'),
             ('sector'), ('tipo_emision_codigo'), ('unidad_codigo'), ('cantidad_emisiones'),
             ('cantidad_emisiones_co2eq')) t(c)
UNION ALL SELECT 'unique', 'grain', CAST(0 AS BIGINT)""")
EMISSIONS_NULL_PROFILE = """
SELECT 0::BIGINT AS null_tiempo, 0::BIGINT AS null_ubigeo, 0::BIGINT AS null_gas,
       0::BIGINT AS null_sector, 0::BIGINT AS null_fuente, 0::BIGINT AS null_tipo_emision,
       0::BIGINT AS null_unidad, 0::BIGINT AS null_cantidad, 0::BIGINT AS null_co2eq
"""
ROLL_FORWARD = """
SELECT anio + 1 AS anio, fuente, gas,
       CAST(round(CAST(valor AS DECIMAL(34,18)) * 1.05, 4) AS DECIMAL(38,4)) AS valor, unidad
FROM cw_annual WHERE anio = (SELECT max(anio) FROM cw_annual)
"""
TABLE_COUNTS = """
SELECT 'ct_source_emissions' AS table_name, CAST(count(*) AS BIGINT) AS filas FROM ct_source_emissions
UNION ALL SELECT 'edgar_monthly', count(*) FROM edgar_monthly
UNION ALL SELECT 'cw_annual', count(*) FROM cw_annual
UNION ALL SELECT 'fao_emissions', count(*) FROM fao_emissions
UNION ALL SELECT 'gadm_features', count(*) FROM gadm_features
UNION ALL SELECT 'sector_crosswalk', count(*) FROM sector_crosswalk
UNION ALL SELECT 'unit_crosswalk', count(*) FROM unit_crosswalk
"""
STAGE_CLIMATE_TRACE = "SELECT * FROM ct_source_emissions WHERE iso3_country = 'PER'"
STAGE_CLIMATE_WATCH = ("SELECT anio, fuente AS fuente_emisora, gas, valor, unidad "
                       "FROM cw_annual")
STAGE_EDGAR = """
SELECT c_group_im24_sh AS continente_geografico, country_code_a3 AS codigo_pais,
  country_name AS nombre_pais, ipcc_code AS codigo_fuente_emisora,
  ipcc_code_name AS nombre_fuente_emisora, fossil_bio, substance AS gas, year AS anio,
  month AS mes, emission_gg AS emision_gg
FROM edgar_monthly
"""
STAGE_FAOSTAT = """
SELECT domain_code AS codigo_dominio, element_code AS codigo_tipo_emision,
  element AS nombre_tipo_emision, item_code AS codigo_fuente_emision,
  item AS nombre_fuente_emision, year AS anio, unit AS unidad, value AS valor
FROM fao_emissions
"""
STAGE_DISTRICTS = f"""
SELECT gid_3 AS codigo_ubigeo, name_1 AS departamento, name_2 AS provincia, name_3 AS distrito,
  type_3 AS tipo_admin,
  TRY_CAST(regexp_extract(coordinates, '{_PAIR}', 2) AS DOUBLE) AS lat,
  TRY_CAST(regexp_extract(coordinates, '{_PAIR}', 1) AS DOUBLE) AS lon
FROM gadm_features
"""

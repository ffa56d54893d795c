"""Reference values of the warehouse: codes, factors and fixed members.

Every value here is domain data the warehouse must reproduce exactly; the
functions in the package take them as defaults and accept overrides.
"""

from __future__ import annotations

COUNTRY = "PER"

# 100-year global warming potentials applied to loads (tCO2e per tonne of gas).
GWP100 = {"CO2": 1, "CH4": 28, "N2O": 265}
# 20-year potentials, stored in the gas dimension but never applied.
GWP20 = {"CO2": 1, "CH4": 84, "N2O": 264}

# Gas dimension members: code, name, GWP100, GWP20.
GASES = (
    ("CO2", "Dióxido de carbono", 1, 1),
    ("CH4", "Metano", 28, 84),
    ("N2O", "Óxido nitroso", 265, 264),
)

# English month abbreviations, January first, as EDGAR writes them (case-sensitive).
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Data-source dimension members: code, name, description, URL, periodicity.
DATA_SOURCES = (
    ("CT", "Climate Trace", "Climate Trace - Emisiones por fuente puntual",
     "https://climatetrace.org", "mensual"),
    ("EDGAR", "EDGAR", "Emissions Database for Global Atmospheric Research",
     "https://edgar.jrc.ec.europa.eu", "mensual"),
    ("CW", "Climate Watch", "Climate Watch - Datos agregados por sector",
     "https://climatewatchdata.org", "anual"),
    ("FAOSTAT", "FAOSTAT", "FAO Statistical Database - Emisiones agrícolas",
     "https://faostat.fao.org", "anual"),
)

# Source classification names used by the sector crosswalk, per data source.
ORIGIN = {
    "CT": "Climate Trace",
    "EDGAR": "EDGAR",
    "CW": "Climate Watch",
    "FAOSTAT": "FAOSTAT",
}

# Default emission type for sources without one.
DEFAULT_EMISSION_TYPE = ("EMISIONES", "Emisiones totales")

# The national place member: code, lat, lon, level, detail flag.
NATIONAL_MEMBER = ("PER", -9.19, -75.0, "Nacional", 0)
DISTRICT_LEVEL = "Distrito"

# Fixed unit codes per source when the row carries none.
CT_UNIT = "T"
EDGAR_UNIT = "Gg"
CW_DEFAULT_UNIT = "MtCO2e"
FAOSTAT_DEFAULT_UNIT = "kt"

# Scale from the source's quantity to tonnes before the GWP is applied.
TONNES_PER_UNIT = {"CT": 1, "EDGAR": 1000, "CW": 1_000_000, "FAOSTAT": 1000}

# Forecast and mining settings.
FORECAST_MONTHS = 120
FORECAST_YEARS = 10
ARIMA_SERIES = 5
MIN_ANNUAL_POINTS = 5
CALENDAR_FIRST_YEAR = 2025
CALENDAR_YEARS = 10
KMEANS_K = 3
KMEANS_STARTS = 10
SEED = 42
TREE_DEPTH = 4
TREE_MIN_LEAF = 10
MIN_LABEL_ROWS = 10
ANOMALY_CONTAMINATION = 0.05
TREND_HIGH = 0.01
GROWTH_RATE = 1.05

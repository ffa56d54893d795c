"""Column expressions (JVM-side, inside whole-stage codegen) used by the jobs."""

from huella.functions.text import clean_key, is_blank, parse_decimal, parse_number, strip
from huella.functions.periods import (calendar_fields, month_number, parse_period,
                                      shift_month)
from huella.functions.geo import (district_province, first_vertex, source_province,
                                  squared_distance)
from huella.functions.emissions import gwp, infer_gas, normalize_gas, round_measure, to_co2e

__all__ = [
    "clean_key", "is_blank", "parse_decimal", "parse_number", "strip",
    "calendar_fields", "month_number", "parse_period", "shift_month",
    "district_province", "first_vertex", "source_province", "squared_distance",
    "gwp", "infer_gas", "normalize_gas", "round_measure", "to_co2e",
]

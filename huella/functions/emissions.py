"""Gas codes and CO2-equivalent conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huella.constants import GWP100
from huella.functions.text import PARSE_TYPE, clean_key, strip


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_gas(c) -> Column:
    """Stripped substance with ``CO2bio`` counted as ``CO2``."""
    gas = strip(_col(c))
    return F.when(gas == "CO2bio", F.lit("CO2")).otherwise(gas)


def infer_gas(label) -> Column:
    """First of N2O, CH4, CO2 named in the upper-cased label, else null."""
    text = F.upper(_col(label))
    out = F.lit(None).cast("string")
    for gas in ("CO2", "CH4", "N2O"):
        out = F.when(text.contains(gas), F.lit(gas)).otherwise(out)
    return out


def gwp(gas, table: dict[str, int] | None = None) -> Column:
    """Global warming potential of a gas code; null for other gases."""
    pairs = []
    for code, factor in (table or GWP100).items():
        pairs += [F.lit(code), F.lit(factor)]
    return F.try_element_at(F.create_map(*pairs), _col(gas))


def round_measure(c, scale: int = 6) -> Column:
    """Half-up rounding to ``scale`` decimals, stored as decimal(18, scale).

    A value that does not fit is an error, not a null.
    """
    return F.round(_col(c), scale).cast(f"decimal(18,{scale})")


def to_co2e(value, gas, tonnes_per_unit: int, use_gwp: bool = True,
            table: dict[str, int] | None = None) -> Column:
    """Tonnes CO2-equivalent: value x unit scale x GWP, in exact decimals.

    The two factors are combined into one integer first so the product is
    exact and is rounded only once, by :func:`round_measure`.
    """
    factor = F.lit(tonnes_per_unit)
    if use_gwp:
        factor = factor * gwp(gas, table)
    return _col(value).cast(PARSE_TYPE) * factor.cast(PARSE_TYPE)


def upper_gas(c) -> Column:
    """Stripped, upper-cased gas code."""
    return clean_key(c, "upper")

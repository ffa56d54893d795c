"""Text cleaning and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that counts at the edges of a text: spaces, tabs, line breaks.
_SPACE = " \t\n\x0b\f\r"
# A plain decimal number with optional sign and exponent; rejects NaN,
# Infinity, hexadecimal and Java-style suffixes such as "1.5d".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Exact decimal for measures read from text or raw columns, as wide as Spark has.
# The product of two such numbers keeps six decimals and is rounded once.
PARSE_TYPE = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing whitespace; null stays null."""
    return F.btrim(_col(c), F.lit(_SPACE))


def clean_key(c, case: str | None = None) -> Column:
    """Lookup key: null becomes blank, whitespace stripped, optional case fold."""
    out = strip(F.coalesce(_col(c), F.lit("")))
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    return out


def is_blank(c) -> Column:
    """True when the value is null or only whitespace."""
    return clean_key(c) == F.lit("")


def parse_decimal(c) -> Column:
    """Exact value of a numeric text, or null when blank, malformed or not finite.

    A finite number of more than 20 integer digits stops the job: reading it as
    missing would change results without a word.
    """
    text = strip(_col(c))
    too_large = F.raise_error(F.concat(F.lit("number too large to hold: "), text)).cast(PARSE_TYPE)
    return F.when(text.rlike(NUMBER_PATTERN), F.coalesce(text.try_cast(PARSE_TYPE), too_large))


def parse_number(c, default=None) -> Column:
    """Lenient number: the parsed value, else ``default`` (null when not given)."""
    value = parse_decimal(c)
    return value if default is None else F.coalesce(value, F.lit(default).cast(PARSE_TYPE))

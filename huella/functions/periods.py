"""Periods: parsing source timestamps and deriving calendar fields.

Annual periods use month 0 throughout the warehouse, so an annual member
never collides with January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huella.constants import MONTH_ABBREVIATIONS
from huella.functions.text import clean_key


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(start, granularity) -> tuple[Column, Column]:
    """(year, month) of a ``YYYY-MM-DD ...`` start time.

    The text needs 10 or more characters; the year is characters 1-4. The
    month is characters 6-7 when the granularity is ``month`` (stripped,
    any case) and they form a month 1-12; otherwise the period is annual
    (month 0). A year that does not parse gives a null year.
    """
    start = _col(start)
    long_enough = F.length(start) >= 10
    year = F.when(long_enough, F.substring(start, 1, 4).try_cast("int"))
    month_text = F.substring(start, 6, 2).try_cast("int")
    monthly = (clean_key(granularity, "lower") == "month") & month_text.between(1, 12)
    month = F.when(year.isNotNull(), F.when(monthly, month_text).otherwise(F.lit(0)))
    return year, month


def month_number(c) -> Column:
    """``Jan``..``Dec`` (exact case) to 1..12; anything else gives null."""
    pairs = []
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def calendar_fields(year, month) -> list[Column]:
    """granularidad, flag_mensual, trimestre and fecha_inicio of (year, month)."""
    year, month = _col(year), _col(month)
    monthly = month > 0
    first_day = F.when(year.between(1, 9999),
                       F.make_date(year, F.when(monthly, month).otherwise(F.lit(1)), F.lit(1)))
    return [
        F.when(monthly, F.lit("month")).otherwise(F.lit("year")).alias("granularidad"),
        monthly.cast("int").alias("flag_mensual"),
        F.when(monthly, F.floor((month - 1) / 3) + 1).otherwise(F.lit(0))
         .cast("int").alias("trimestre"),
        first_day.alias("fecha_inicio"),
    ]


def shift_month(year, month, steps) -> tuple[Column, Column]:
    """(year, month) ``steps`` months after (year, month)."""
    index = _col(year) * 12 + (_col(month) - 1) + _col(steps)
    return (F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))

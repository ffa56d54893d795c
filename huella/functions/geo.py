"""Geography: representative points, province codes and planar distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huella.functions.text import strip

_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# First "[x, y" pair of a GeoJSON coordinates text at any nesting depth,
# whitespace and line breaks allowed.
FIRST_PAIR = r"\[\s*(" + _NUM + r")\s*,\s*(" + _NUM + r")"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_vertex(coordinates) -> tuple[Column, Column]:
    """(lon, lat) of the first coordinate pair; both null when there is none."""
    text = _col(coordinates)
    found = text.rlike(FIRST_PAIR)
    lon = F.when(found, F.regexp_extract(text, FIRST_PAIR, 1).try_cast("double"))
    lat = F.when(found, F.regexp_extract(text, FIRST_PAIR, 2).try_cast("double"))
    return lon, lat


def source_province(geometry_ref) -> Column:
    """Province code of a source reference: drop a leading ``gadm_``, cut at ``_``.

    ``gadm_PER.1.2_1`` gives ``PER.1.2``. Null or blank references give null.
    """
    ref = _col(geometry_ref)
    named = F.when(ref.startswith("gadm_"), F.substring(ref, 6, 2_147_483_647)).otherwise(ref)
    return F.when(strip(ref) != "", F.substring_index(named, "_", 1))


def district_province(code) -> Column:
    """Province of a district code: its first three dotted parts."""
    return F.substring_index(_col(code), ".", 3)


def squared_distance(lat1, lon1, lat2, lon2) -> Column:
    """Squared planar distance in degrees (not geodesic)."""
    dlat = _col(lat1) - _col(lat2)
    dlon = _col(lon1) - _col(lon2)
    return dlat * dlat + dlon * dlon

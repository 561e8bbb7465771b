"""Coordinates and great-circle distance as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import _col

EARTH_RADIUS_KM = 6371.0

_POINT = T.StructType([T.StructField(k, T.DoubleType()) for k in ("lat", "lng", "x", "y")])
COORDINATES_SCHEMA = T.StructType([T.StructField("points", T.ArrayType(_POINT))])


def parse_coordinates(c) -> Column:
    """JSON ``{"points":[{lat,lng}]}`` (or x/y keys) to ``struct(lat, lng)``.

    The first point is used; a missing or zero lat falls back to x, a missing
    or zero lng to y. Invalid JSON, no points or a missing value give null.
    """
    parsed = F.from_json(_col(c), COORDINATES_SCHEMA, {"mode": "PERMISSIVE"})
    first = F.get(parsed["points"], 0)
    lat = F.coalesce(F.when(first["lat"] != 0, first["lat"]), first["x"])
    lng = F.coalesce(F.when(first["lng"] != 0, first["lng"]), first["y"])
    ok = lat.isNotNull() & lng.isNotNull()
    return F.when(ok, F.struct(lat.alias("lat"), lng.alias("lng")))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))

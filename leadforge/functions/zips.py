"""ZIP code and distance column functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
MILES_PER_DEGREE = EARTH_RADIUS_MILES * math.pi / 180.0


def normalize_zip(c: Column | str) -> Column:
    """Five-digit join form of a ZIP text.

    Trim, drop one trailing ``.0`` (a number that went through a float), left-pad an all-digit
    value shorter than 5 with zeros, keep anything else (ZIP+4 included) unchanged, and turn an
    empty result into NULL. Nothing is ever truncated.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(F.trim(c), r"\.0$", "")
    padded = F.when(t.rlike("^[0-9]+$") & (F.length(t) < 5), F.lpad(t, 5, "0")).otherwise(t)
    return F.when(padded != "", padded)


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))

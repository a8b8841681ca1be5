"""Great-circle distance and unit conversion as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.text import col_

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6371008.8
# Metres per mile as the reports divide by it (a whole number, not 1609.344).
METRES_PER_MILE = 1609


def haversine_m(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere; NULL if any input is NULL.

    The ``asin`` argument is capped at 1 so rounding never yields NaN for
    antipodal points.
    """
    lon1, lat1, lon2, lat2 = (col_(c) if not isinstance(c, (int, float)) else F.lit(float(c))
                              for c in (lon1, lat1, lon2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    root = F.sqrt(a)
    # ``least`` would skip a NULL argument; the CASE keeps NULL inputs NULL.
    return F.lit(2.0 * radius) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def whole_miles(metres: str | Column) -> Column:
    """``metres / 1609`` rounded half away from zero, as a whole number."""
    return F.round(col_(metres) / F.lit(METRES_PER_MILE)).cast("long")


def unit_vector(lon: str | Column, lat: str | Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere.

    Chord length between unit vectors grows monotonically with great-circle
    distance, so nearest-neighbour search can bucket points in a 3-D grid.
    """
    phi = F.radians(col_(lat))
    lam = F.radians(col_(lon))
    return (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))

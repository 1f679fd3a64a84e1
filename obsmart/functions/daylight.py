"""Whether the sun is above the horizon at a place and UTC instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_daylight(latitude: Column, longitude: Column, ts_utc: Column) -> Column:
    """Simple solar-elevation test, in degrees.

    declination = -23.44 * cos(360 * (day_of_year + 10) / 365)
    hour angle  = 15 * (hour + minute / 60 - 12) + longitude
    day when sin(lat) sin(decl) + cos(lat) cos(decl) cos(hour angle) > 0.

    The year always has 365 days, seconds are ignored and there is no
    equation-of-time or refraction term. Doubles throughout, so the result does
    not depend on decimal literal typing.
    """
    doy = F.dayofyear(ts_utc).cast("double")
    decl = F.radians(F.lit(-23.44) * F.cos(F.radians(F.lit(360.0) * (doy + F.lit(10.0)) / F.lit(365.0))))
    hour = F.hour(ts_utc).cast("double") + F.minute(ts_utc).cast("double") / F.lit(60.0)
    angle = F.radians(F.lit(15.0) * (hour - F.lit(12.0)) + longitude)
    lat = F.radians(latitude)
    return (F.sin(lat) * F.sin(decl) + F.cos(lat) * F.cos(decl) * F.cos(angle)) > F.lit(0.0)

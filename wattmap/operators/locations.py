"""Meter location history: current snapshot, as-of snapshot, shared points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.functions import finite_point

# A current location version never expires and carries the current flag.
OPEN_EXPIRY = dt.date(9999, 12, 31)
CURRENT_FLAG = "Y"


def current_rows(locations: DataFrame) -> DataFrame:
    """Location versions that never expire and are flagged current (exact ``'Y'``)."""
    return locations.filter(
        (F.col("expires_on") == F.lit(OPEN_EXPIRY)) & (F.col("current_flag") == CURRENT_FLAG)
    )


def current_locations(locations: DataFrame) -> DataFrame:
    """Distinct current (meter_id, lat, lon); null and NaN coordinates are kept."""
    return current_rows(locations).select("meter_id", "lat", "lon").distinct()


def location_as_of(locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (meter_id, substation_id, lat, lon) of versions in force on ``as_of``."""
    d = F.lit(as_of)
    return (
        locations.filter((F.col("effective_from") <= d) & (F.col("expires_on") >= d))
        .select("meter_id", "substation_id", "lat", "lon")
        .distinct()
    )


def duplicate_current_locations(locations: DataFrame) -> DataFrame:
    """Meters with two or more distinct current coordinates."""
    return (
        current_locations(locations)
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("locations"))
        .filter(F.col("locations") >= 2)
    )


def located_points(current: DataFrame) -> DataFrame:
    """Current rows with a usable coordinate."""
    return current.filter(finite_point("lon", "lat"))


def shared_points(locations: DataFrame) -> DataFrame:
    """Distinct meters per usable current coordinate."""
    return (
        located_points(current_locations(locations))
        .groupBy("lon", "lat")
        .agg(F.countDistinct("meter_id").alias("meters"))
    )

"""Standing data: class and coordinates of every billed meter, and its areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.operators.billing import latest_tariff, meter_class
from wattmap.operators.locations import current_locations
from wattmap.operators.spatial import DEFAULT_BAND, points_within
from wattmap.periods import Window


def standing_data(
    lines: DataFrame, tariff_classes: DataFrame, locations: DataFrame, window: Window
) -> DataFrame:
    """(meter_id, tariff, customer_class, lat, lon) for every meter billed in the window.

    Neither lookup is unique: a tariff listed twice or two current locations
    give the meter several rows, and the reports count each of them.
    """
    return standing_rows(latest_tariff(lines, window), tariff_classes, current_locations(locations))


def standing_rows(tariffs: DataFrame, tariff_classes: DataFrame, current: DataFrame) -> DataFrame:
    """:func:`standing_data` from each meter's latest tariff and the current locations."""
    return meter_class(tariffs, tariff_classes).join(current, "meter_id", "left").select(
        "meter_id", "tariff", "customer_class", "lat", "lon"
    )


def meter_area_map(
    standing: DataFrame, features: DataFrame, label: str, band: float = DEFAULT_BAND, points: DataFrame | None = None,
    one_area: bool = False,
) -> DataFrame:
    """(meter_id, customer_class, ``label``) per standing row and containing feature.

    Spatial work runs once per distinct coordinate, not per meter: many meters
    share a substation's point. The per-point result grows with the number of
    distinct points, so no broadcast is forced: AQE broadcasts it when the
    measured shuffle output is small, and otherwise keeps the shuffle join and
    splits a skewed partition (one point holding many meters).

    ``points`` may name a cheaper source that holds all points of ``standing``,
    such as the current locations, so that ``standing`` is computed once. With
    ``one_area``, a point in several features lies in that of the least id only.
    """
    points = standing if points is None else points
    placed = points_within(points.select("lon", "lat"), features, label, band)
    if one_area:
        placed = placed.groupBy("lon", "lat").agg(F.min_by(label, "feature_id").alias(label))
    return standing.join(
        placed, (standing["lon"] == placed["lon"]) & (standing["lat"] == placed["lat"]), "left"
    ).select("meter_id", "customer_class", F.col(label))

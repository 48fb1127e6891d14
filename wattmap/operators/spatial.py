"""Point-in-polygon join of meter coordinates to boundary features.

Spark has no spatial predicate, so the join is built from native expressions:

1. Every ring is cut into edges, and each edge is assigned to every latitude
   band of height ``band`` that it touches.
2. Edges are grouped per (feature, band) into an array with the band's
   longitude range. The layer has a fixed size, so this table is small and is
   broadcast after a size check.
3. Distinct usable points join the table on their band (an equi-join), and the
   longitude range prunes features that cannot contain the point.
4. The even-odd rule counts the edges of the band that cross the ray running
   east from the point; an odd count means inside, which handles holes and
   island parts. The crossing side comes from the sign of a cross product, so
   no division is needed. A point on any edge or vertex is not inside.

Every edge that can cross a point's ray or hold the point lies in the point's
band, so the result does not depend on the band height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.functions import finite_point

DEFAULT_BAND = 0.02  # degrees of latitude per band
# Largest estimated size of the band-edge table that is broadcast; beyond it
# the points and edges are shuffled on their band instead.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
_BYTES_PER_EDGE = 40
_BYTES_PER_BAND_ROW = 96


def feature_edges(features: DataFrame) -> DataFrame:
    """One row per ring edge: feature_id, area, x1, y1, x2, y2.

    Each ring is closed implicitly (last vertex back to the first); for a ring
    that is already closed that extra edge has zero length and changes nothing.
    Edges with a missing or NaN end are dropped.
    """
    rings = features.filter(F.col("rings").isNotNull()).select(
        "feature_id", "area", F.explode("rings").alias("ring")
    )
    edges = rings.filter(F.size("ring") >= 2).select(
        "feature_id",
        "area",
        F.explode(
            F.expr(
                "transform(ring, (v, i) -> named_struct("
                "'x1', v.x, 'y1', v.y, "
                "'x2', ring[(i + 1) % size(ring)].x, 'y2', ring[(i + 1) % size(ring)].y))"
            )
        ).alias("e"),
    ).select("feature_id", "area", "e.*")
    usable = finite_point("x1", "y1") & finite_point("x2", "y2")
    return edges.filter(usable)


def band_edges(features: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """Edges grouped per (feature_id, area, band) with the band's longitude range."""
    e = feature_edges(features)
    lo = F.floor(F.least("y1", "y2") / F.lit(band))
    hi = F.floor(F.greatest("y1", "y2") / F.lit(band))
    e = e.withColumn("band", F.explode(F.sequence(lo, hi)))
    return e.groupBy("feature_id", "area", "band").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.min(F.least("x1", "x2")).alias("xmin"),
        F.max(F.greatest("x1", "x2")).alias("xmax"),
    )


# Fold over the band's edges: count crossings of the eastward ray from (lon, lat)
# and note whether the point lies on an edge. orient > 0 means the point is to
# the left of the edge directed from (x1, y1) to (x2, y2); for an upward edge
# that is the west side, for a downward edge the east side.
_EVEN_ODD = """
aggregate(edges, named_struct('crossings', 0, 'on_edge', false), (acc, e) ->
  named_struct(
    'crossings', acc.crossings + CASE
        WHEN (e.y1 > lat) != (e.y2 > lat)
         AND (((e.x2 - e.x1) * (lat - e.y1) - (lon - e.x1) * (e.y2 - e.y1)) > 0) = (e.y2 > e.y1)
        THEN 1 ELSE 0 END,
    'on_edge', acc.on_edge OR (
        ((e.x2 - e.x1) * (lat - e.y1) - (lon - e.x1) * (e.y2 - e.y1)) = 0
        AND lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
        AND lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))))
"""


def points_within(
    points: DataFrame,
    features: DataFrame,
    area_col: str = "area",
    band: float = DEFAULT_BAND,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Features strictly containing each distinct usable point.

    ``points`` has ``lon`` and ``lat``; ``features`` has ``feature_id``,
    ``area`` and ``rings``. Output: lon, lat, feature_id, ``area_col``, one row
    per point and containing feature, or one row with nulls for a point in none.
    """
    pts = (
        points.filter(finite_point("lon", "lat"))
        .select("lon", "lat")
        .distinct()
        .withColumn("band", F.floor(F.col("lat") / F.lit(band)))
    )
    # The boundary layer is fixed-size reference data. Its band-edge table is
    # cached, measured (rows and edges), and broadcast only when the estimate
    # fits the budget, so the points are never shuffled for the spatial test.
    edges = band_edges(features, band).withColumnRenamed("area", "_area").cache()
    size = edges.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.size("edges")), F.lit(0)).alias("edges")
    ).first()
    estimate = size["rows"] * _BYTES_PER_BAND_ROW + size["edges"] * _BYTES_PER_EDGE
    if estimate <= broadcast_bytes:
        edges = F.broadcast(edges)
    cand = pts.join(
        edges,
        (pts["band"] == edges["band"])
        & (pts["lon"] >= edges["xmin"])
        & (pts["lon"] <= edges["xmax"]),
        "left",
    ).select(pts["lon"], pts["lat"], "feature_id", "_area", "edges")
    test = F.expr(_EVEN_ODD)
    cand = cand.withColumn("_t", F.when(F.col("edges").isNotNull(), test))
    inside = (F.col("_t.crossings") % 2 == 1) & ~F.col("_t.on_edge")
    # Grouping by the point reuses the distinct's partitioning, so this adds no
    # shuffle; each group holds the few features whose band range covers it.
    hits = cand.groupBy("lon", "lat").agg(
        F.collect_list(
            F.when(inside, F.struct(F.col("feature_id"), F.col("_area").alias(area_col)))
        ).alias("_hits")
    )
    return hits.select("lon", "lat", F.explode_outer("_hits").alias("_h")).select(
        "lon", "lat", F.col("_h.feature_id").alias("feature_id"), F.col(f"_h.{area_col}").alias(area_col)
    )

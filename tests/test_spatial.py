"""Point-in-polygon join: hand cases and properties against a brute-force test."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import square
from wattmap.operators.spatial import points_within

SCHEMA = "feature_id bigint, area string, rings array<array<struct<x:double,y:double>>>"


def features(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def points(spark, pts):
    return spark.createDataFrame(pts, "lon double, lat double")


def placed(df):
    out = {}
    for r in df.collect():
        out.setdefault((r["lon"], r["lat"]), set())
        if r["feature_id"] is not None:
            out[(r["lon"], r["lat"])].add(r["feature_id"])
    return out


def brute_inside(px, py, rings) -> bool:
    """Even-odd rule over all rings; points on an edge are outside."""
    crossings = 0
    for ring in rings:
        n = len(ring)
        for i in range(n):
            x1, y1 = ring[i]["x"], ring[i]["y"]
            x2, y2 = ring[(i + 1) % n]["x"], ring[(i + 1) % n]["y"]
            cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return False
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                crossings += 1
    return crossings % 2 == 1


HOLE = [{"x": 144.375, "y": -37.625}, {"x": 144.375, "y": -37.375}, {"x": 144.625, "y": -37.375},
        {"x": 144.625, "y": -37.625}, {"x": 144.375, "y": -37.625}]


def test_boundaries_holes_islands_and_overlaps(spark):
    feats = features(spark, [
        (1, "Alpha", [square(144.0, -38.0, 1.0), HOLE, square(146.0, -38.0, 0.5)]),
        (2, "Beta", [square(144.5, -38.0, 1.0)]),
        (3, "Empty", None),
    ])
    pts = [
        (144.2, -37.8),   # inside Alpha only
        (144.0, -37.8),   # on Alpha's west edge
        (144.0, -38.0),   # on a vertex
        (144.55, -37.5),  # in Alpha's hole, but inside Beta
        (144.4, -37.5),   # in Alpha's hole only
        (146.25, -37.75),  # on Alpha's island part
        (144.2, -37.625),  # level with the hole's vertices
        (144.7, -37.7),   # in both Alpha and Beta
        (150.0, -30.0),   # outside everything
        (float("nan"), -37.5),
        (None, -37.5),
    ]
    got = placed(points_within(points(spark, pts), feats))
    assert got == {
        (144.2, -37.8): {1}, (144.0, -37.8): set(), (144.0, -38.0): set(),
        (144.55, -37.5): {2}, (144.4, -37.5): set(), (146.25, -37.75): {1},
        (144.2, -37.625): {1}, (144.7, -37.7): {1, 2}, (150.0, -30.0): set(),
    }


def test_one_row_per_point_and_feature(spark):
    feats = features(spark, [(1, "A", [square(0.0, 0.0, 1.0)]), (2, "B", [square(0.0, 0.0, 1.0)])])
    df = points_within(points(spark, [(0.5, 0.5), (0.5, 0.5), (2.0, 2.0)]), feats, "name")
    got = sorted((r["lon"], r["feature_id"], r["name"]) for r in df.collect())
    assert got == [(0.5, 1, "A"), (0.5, 2, "B"), (2.0, None, None)]


coord = st.integers(min_value=0, max_value=64).map(lambda v: v / 16.0)


@st.composite
def polygon(draw):
    # a star-shaped ring around a centre, on a 1/16 grid so vertices are exact
    cx, cy = draw(coord), draw(coord)
    n = draw(st.integers(min_value=3, max_value=9))
    radii = draw(st.lists(st.integers(min_value=1, max_value=24), min_size=n, max_size=n))
    ring = []
    for i, r in enumerate(radii):
        a = 2 * math.pi * i / n
        ring.append({"x": round((cx + r / 16.0 * math.cos(a)) * 16) / 16, "y": round((cy + r / 16.0 * math.sin(a)) * 16) / 16})
    ring.append(dict(ring[0]))
    return ring


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rings=st.lists(polygon(), min_size=1, max_size=3),
    pts=st.lists(st.tuples(coord, coord), min_size=1, max_size=25),
    band=st.sampled_from([0.01, 0.1, 0.37, 5.0]),
    reverse=st.booleans(),
)
def test_matches_brute_force_for_any_band_and_direction(spark, rings, pts, band, reverse):
    if reverse:
        rings = [list(reversed(r)) for r in rings]
    feats = features(spark, [(7, "F", rings)])
    got = placed(points_within(points(spark, pts), feats, band=band))
    expected = {(x, y): ({7} if brute_inside(x, y, rings) else set()) for x, y in pts}
    assert got == expected


def test_shuffle_path_equals_broadcast_path(spark):
    from tests.conftest import data_dir
    from wattmap.operators.locations import current_locations
    from wattmap.plans.layers import LGA, features as layer_features

    folder = data_dir("odd")
    pts = current_locations(spark.read.parquet(f"{folder}/meter_locations.parquet"))
    feats = layer_features(spark.read.parquet(f"{folder}/lga_boundaries.parquet"), LGA)
    a = points_within(pts, feats, "lga_name")
    b = points_within(pts, feats, "lga_name", broadcast_bytes=0)
    assert "BroadcastHashJoin" not in b._jdf.queryExecution().executedPlan().toString().split("AdaptiveSparkPlan")[0]
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

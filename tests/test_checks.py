"""Hand-computed cases for the data-quality checks."""

from __future__ import annotations

from tests.builders import D, T, line, reading, status, tables
from wattmap import schemas
from wattmap.operators import billing, quality


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_unpaired_reversals_reasons(spark):
    t = tables(spark, billing=[
        line("M1", D(2022, 7, 1), 10, line_id=1, reversal=2),
        line("M1", D(2022, 7, 1), -10, line_id=2, reversal=1),   # mutual pair: fine
        line("M1", D(2022, 7, 1), 5, line_id=3, reversal=99),    # missing target
        line("M1", D(2022, 7, 1), 5, line_id=4, reversal=5),     # target points elsewhere
        line("M1", D(2022, 7, 1), 5, line_id=5, reversal=None),
        line("M1", D(2022, 7, 1), 5, line_id=6, reversal=6),     # points at itself
    ])
    got = rows(billing.unpaired_reversals(t.billing_lines), "line_id", "reversal_id", "reason")
    assert got == [(3, 99, "missing"), (4, 5, "not_mutual"), (6, 6, "self")]


def test_duplicate_loads_match_nulls_and_keep_smallest_id(spark):
    created = T(2022, 8, 1, 3)
    t = tables(spark, billing=[
        line("M1", D(2022, 7, 1), None, line_id=7, block=None, created=created),
        line("M1", D(2022, 7, 1), None, line_id=3, block=None, created=created),
        line("M1", D(2022, 7, 1), None, line_id=9, block=None, created=created),
        line("M1", D(2022, 7, 1), 1, line_id=4, block=None, created=created),
    ])
    got = rows(billing.duplicate_billing_loads(t.billing_lines), "line_id", "kept_line_id")
    assert got == [(7, 3), (9, 3)]


def test_overlap_counts_pairs_including_repeats_and_open_ends(spark):
    t = tables(spark, statuses=[
        status("M1", D(2020, 1, 1), D(2020, 12, 31)),
        status("M1", D(2020, 1, 1), D(2020, 12, 31)),   # exact repeat overlaps
        status("M1", D(2020, 12, 31), None),             # touches the end day, open-ended
        status("M1", D(2025, 1, 1), D(2025, 2, 1)),      # inside the open range
        status("M2", D(2020, 1, 1), D(2020, 6, 30)),
        status("M2", D(2020, 7, 1), D(2020, 12, 31)),    # adjacent, not overlapping
        status("M3", None, D(2020, 1, 1)),
    ])
    got = rows(quality.overlapping_status_ranges(t.meter_status), "meter_id", "n_rows", "overlaps")
    # M1 pairs: (1,2) (1,3) (2,3) (3,4) overlap; (1,4) (2,4) do not
    assert got == [("M1", 4, 4)]


def test_status_timeline_merges_overlapping_and_adjacent_ranges_per_state(spark):
    t = tables(spark, statuses=[
        status("M1", D(2020, 1, 1), D(2020, 3, 31)),
        status("M1", D(2020, 4, 1), D(2020, 6, 30)),               # adjacent: merged
        status("M1", D(2020, 5, 1), D(2020, 5, 31)),               # inside: merged
        status("M1", D(2020, 8, 1), None),                         # gap, open end
        status("M1", D(2020, 2, 1), D(2020, 2, 2), solar="No"),    # other state stays apart
    ])
    got = rows(quality.status_timeline(t.meter_status), "solar_installed", "valid_from", "valid_to")
    assert got == [
        ("No", D(2020, 2, 1), D(2020, 2, 2)),
        ("Yes", D(2020, 1, 1), D(2020, 6, 30)),
        ("Yes", D(2020, 8, 1), D(9999, 12, 31)),
    ]


def test_boundary_validation_counts(spark):
    closed = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]
    opened = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}]
    bad = [{"x": 0.0, "y": 0.0}, None, {"x": float("nan"), "y": 1.0}, {"x": 0.0, "y": 0.0}]
    df = spark.createDataFrame(
        [(1, [closed, opened]), (2, None), (3, [bad])],
        "feature_id bigint, rings array<array<struct<x:double,y:double>>>",
    )
    got = rows(quality.boundary_validation(df, "lga"), "feature_id", "null_shape", "rings", "vertices",
               "open_rings", "short_rings", "null_vertices")
    assert got == [(1, False, 2, 7, 1, 1, 0), (2, True, 0, 0, 0, 0, 0), (3, False, 1, 4, 0, 0, 2)]
    malformed = rows(quality.malformed_features(df.withColumn("area", df.feature_id.cast("string"))), "feature_id")
    assert malformed == [(1,)]


def test_conflicting_readings_ignore_exact_repeats(spark):
    at = T(2022, 7, 1, 12)
    t = tables(spark, readings=[
        reading("M1", at, 5, loaded=T(2022, 7, 2)), reading("M1", at, 5, loaded=T(2022, 7, 2)),
        reading("M2", at, 5, imp=None, loaded=T(2022, 7, 2)), reading("M2", at, 5, imp=None, loaded=T(2022, 7, 3)),
        reading("M2", at, 6, imp=None, loaded=T(2022, 7, 9)),
    ])
    got = rows(quality.conflicting_readings(t.interval_readings), "meter_id", "versions", "deliveries", "last_loaded")
    assert got == [("M2", 2, 3, T(2022, 7, 9))]


def test_conflicting_readings_count_a_null_as_a_value(spark):
    at = T(2022, 7, 1, 10)
    t = tables(spark, readings=[
        reading("null-and-value", at, None), reading("null-and-value", at, 5), reading("null-and-value", at, 5),
        reading("nulls", at, None), reading("nulls", at, None),
        reading("import", at, 5, imp=1), reading("import", at, 5, imp=2), reading("import", at, 6, imp=None),
        reading(None, at, 1), reading(None, at, 2),
    ])
    got = rows(quality.conflicting_readings(t.interval_readings), "meter_id", "versions", "deliveries")
    assert got == sorted([("null-and-value", 2, 3), ("import", 3, 3), (None, 2, 2)], key=str)


def test_conflicting_readings_hold_only_a_count_for_each_interval(spark):
    readings = spark.createDataFrame([], schemas.INTERVAL_READINGS)
    plan = quality.conflicting_readings(readings.union(readings))._jdf.queryExecution().analyzed().toString()
    over_all = [line for line in plan.splitlines() if "Aggregate [" in line][-1]
    assert "count(" in over_all and "min(" not in over_all

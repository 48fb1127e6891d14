"""Data-quality checks on the status history, lookups, boundaries and readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

OPEN_END = dt.date(9999, 12, 31)


def duplicate_tariff_codes(tariff_classes: DataFrame) -> DataFrame:
    """Tariff codes listed more than once (exact text; all null codes form one group)."""
    return (
        tariff_classes.groupBy("tariff")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("customer_class").alias("classes"))
        .filter(F.col("n_rows") >= 2)
    )


def overlapping_status_ranges(status: DataFrame) -> DataFrame:
    """Meters whose closed validity ranges overlap, with the number of overlapping pairs.

    Pairs are counted, never listed: a pair (i, j) does not overlap exactly
    when one range ends before the other starts, so
    ``overlaps = n(n-1)/2 - sum over starts s of #(ends < s)``. Rows are first
    reduced to counts per (meter, date); the running sum then walks the
    distinct dates of one meter, a number bounded by the calendar and not by
    the number of rows.
    """
    rows = status.filter(F.col("valid_from").isNotNull()).select(
        "meter_id",
        F.col("valid_from").alias("s"),
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END)).alias("e"),
    )
    forward, backward = rows.filter("s <= e"), rows.filter("s > e").withColumnsRenamed({"s": "s2", "e": "e2"})
    # A range that ends before it starts overlaps just the ranges that hold both of its dates.
    around = (
        forward.groupBy("meter_id", "s", "e").agg(F.count(F.lit(1)).alias("_n"))
        .join(backward.groupBy("meter_id", "s2", "e2").agg(F.count(F.lit(1)).alias("_m")), "meter_id")
        .filter("s <= e2 AND s2 <= e")
        .groupBy("meter_id").agg(F.sum(F.col("_n") * F.col("_m")).alias("_around"))
    )
    n_backward = backward.groupBy("meter_id").agg(F.count(F.lit(1)).alias("_backward"))
    rows = forward
    starts = rows.groupBy("meter_id", F.col("s").alias("d")).agg(F.count(F.lit(1)).alias("starts"))
    ends = rows.groupBy("meter_id", F.col("e").alias("d")).agg(F.count(F.lit(1)).alias("ends"))
    ev = starts.join(ends, ["meter_id", "d"], "full").fillna(0, ["starts", "ends"])
    before = F.sum("ends").over(
        W.partitionBy("meter_id").orderBy("d").rowsBetween(W.unboundedPreceding, -1)
    )
    ev = ev.withColumn("_ends_before", F.coalesce(before, F.lit(0)))
    per_meter = ev.groupBy("meter_id").agg(
        F.sum("starts").alias("_forward"),
        F.sum(F.col("starts") * F.col("_ends_before")).alias("_disjoint"),
    )
    per_meter = per_meter.join(n_backward, "meter_id", "left").join(around, "meter_id", "left").fillna(0)
    n_rows = F.col("_forward") + F.col("_backward")
    overlaps = F.col("_forward") * (F.col("_forward") - 1) / 2 - F.col("_disjoint") + F.col("_around")
    return per_meter.select(
        "meter_id", n_rows.cast("bigint").alias("n_rows"), overlaps.cast("bigint").alias("overlaps")
    ).filter(F.col("overlaps") > 0)


def status_timeline(status: DataFrame) -> DataFrame:
    """Merge overlapping or touching ranges of one state per meter (gaps and islands).

    A state is (supply_connected, solar_installed), nulls included. Ranges are
    reduced per start date first; a new island starts when a range begins more
    than one day after the running maximum end of the earlier ones.
    """
    state = ["meter_id", "supply_connected", "solar_installed"]
    rows = (
        status.filter(F.col("valid_from").isNotNull())
        .select(*state, "valid_from", F.coalesce("valid_to", F.lit(OPEN_END)).alias("valid_to"))
        .groupBy(*state, "valid_from")
        .agg(F.max("valid_to").alias("valid_to"))
    )
    w = W.partitionBy(*state).orderBy("valid_from")
    prev_end = F.max("valid_to").over(w.rowsBetween(W.unboundedPreceding, -1))
    starts_island = prev_end.isNull() | (F.col("valid_from") > F.date_add(prev_end, 1))
    rows = rows.withColumn("_new", starts_island.cast("int"))
    rows = rows.withColumn("_island", F.sum("_new").over(w.rowsBetween(W.unboundedPreceding, 0)))
    return rows.groupBy(*state, "_island").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
    ).drop("_island")


def boundary_validation(boundaries: DataFrame, layer: str) -> DataFrame:
    """Per feature: ring, vertex, open-ring, short-ring and bad-vertex counts."""
    r = F.col("rings")
    bad_vertex = "(v IS NULL OR v.x IS NULL OR v.y IS NULL OR isnan(v.x) OR isnan(v.y))"
    open_ring = "(size(r) > 0 AND NOT (r[0] <=> r[size(r) - 1]))"

    def count_rings(cond: str):
        return F.expr(f"size(filter(rings, r -> r IS NULL OR {cond}))")

    vertices = F.expr("aggregate(rings, 0L, (acc, r) -> acc + coalesce(size(r), 0))")
    null_vertices = F.expr(
        f"aggregate(rings, 0L, (acc, r) -> acc + coalesce(size(filter(r, v -> {bad_vertex})), 0))"
    )
    open_rings = F.expr(f"size(filter(rings, r -> r IS NOT NULL AND {open_ring}))")
    short_rings = count_rings("size(r) < 4")

    def zero_if_null(c):
        return F.when(r.isNull(), F.lit(0)).otherwise(c).cast("bigint")

    return boundaries.select(
        F.lit(layer).alias("layer"),
        "feature_id",
        r.isNull().alias("null_shape"),
        zero_if_null(F.size(r)).alias("rings"),
        zero_if_null(vertices).alias("vertices"),
        zero_if_null(open_rings).alias("open_rings"),
        zero_if_null(short_rings).alias("short_rings"),
        zero_if_null(null_vertices).alias("null_vertices"),
    )


def malformed_features(features: DataFrame) -> DataFrame:
    """Features with a non-null shape holding a ring that is short or not closed."""
    bad = F.expr("exists(rings, r -> r IS NULL OR size(r) < 4 OR NOT (r[0] <=> r[size(r) - 1]))")
    return features.filter(F.col("rings").isNotNull() & bad).select("feature_id")


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Meter intervals delivered with more than one distinct (export, import) pair.

    Almost every interval is delivered once. The first pass over all of them only
    counts deliveries, so that tasks hold little for each; values are compared
    for the others.
    """
    keys = ["meter_id", "element", "read_at"]
    repeated = readings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    repeated = repeated.select(*(F.col(k).alias(f"_{k}") for k in keys))
    return (
        readings.join(repeated, [readings[k].eqNullSafe(repeated[f"_{k}"]) for k in keys], "left_semi")
        .groupBy(*keys, "export_wh", "import_wh")
        .agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("versions"), F.sum("n").alias("deliveries"),
            F.min("first").alias("first_loaded"), F.max("last").alias("last_loaded"),
        )
        .filter("versions > 1")
    )

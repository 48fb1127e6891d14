"""What to know before the area reports are published.

* ``lga_usage_cutoff`` tells how much of the reported energy was used in
  another period, because bills do not end with the period.
* ``overlap_disclosure_check`` finds small groups of meters that can be worked
  out by subtracting the areas of one layer from an area of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.operators import billing
from wattmap.periods import Window
from wattmap.plans import reports
from wattmap.plans.jobs import meter_areas
from wattmap.plans.layers import LAYERS, LGA, features
from wattmap.plans.runs import shared_facts
from wattmap.plans.standing import meter_area_map
from wattmap.session import materialize, scratch_dir
from wattmap.sources.tables import Tables


def lga_usage_cutoff(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Reported energy per LGA and class, what of it was used earlier, and what was used but billed later."""
    t, w = Tables(spark, data_dir), Window.of(from_date, to_date)
    counted = meter_areas(t, w, LGA).where(F.col(LGA.label).isNotNull() & F.col("customer_class").isNotNull())
    parts = ["reported_kwh", "carried_in_kwh", "carried_out_kwh"]
    per_cell = billing.usage_across_periods(t.billing_lines, w).join(counted, "meter_id").groupBy(LGA.label, "customer_class").agg(
        *(F.sum(p).cast("decimal(38,3)").alias(p) for p in parts)
    )
    used = F.col("reported_kwh") - F.col("carried_in_kwh") + F.col("carried_out_kwh")
    return per_cell.withColumn("used_kwh", used.cast("decimal(38,3)"))


_ROW = ["layer", "report", "the_month", "area", "customer_class"]
_SHARED = ["report", "the_month", "_class", "meter_id"]


def disclosed_rests(members: DataFrame, min_meters: int = reports.MIN_METERS) -> DataFrame:
    """Published report rows whose rest, beside the other layer's rows inside them, is a group of few meters.

    ``members`` has one row for each time that a meter counts in a report row
    (layer, report, the_month, area, customer_class, meter_id, energy). A row is
    published if at least ``min_meters`` count in it and its area is not the pool.
    It is inside a published row of the other layer if all its meters are in that
    one too. Rows are compared through the meters they share, so the work grows
    with the meters, not with pairs of areas.
    """
    members = members.withColumn("_class", F.coalesce("customer_class", F.lit("")))
    row = ["layer", "report", "the_month", "area", "_class"]
    sizes = members.groupBy(*row).agg(F.count("*").alias("_count"), F.count_distinct("meter_id").alias("_meters"))
    published = sizes.where((F.col("_count") >= min_meters) & (F.col("area") != reports.POOL_LABEL))
    listed = members.groupBy(*row, "customer_class", "meter_id").agg(F.max("energy").alias("energy")).join(published, row).drop("_count")
    listed = listed.checkpoint()

    other = listed.select(*_SHARED, F.col("layer").alias("_layer"), F.col("area").alias("_area"), F.col("_meters").alias("_inner_meters"))
    shared = listed.join(other, _SHARED).where("layer <> _layer").select(*row, "_area", "_inner_meters", "meter_id")
    pair = [*row, "_area"]
    inner = shared.groupBy(*pair, "_inner_meters").agg(F.count("*").alias("_n")).where("_n = _inner_meters").select(*pair)
    inner = inner.checkpoint()
    covered = shared.join(inner, pair).select(*row, "meter_id").distinct().withColumn("_covered", F.lit(True))
    n_inner = inner.groupBy(*row).agg(F.count("*").alias("inner_areas"))
    rest = F.col("_covered").isNull()
    return (
        listed.join(n_inner, row).join(covered, [*row, "meter_id"], "left")
        .groupBy(*row, "customer_class", "inner_areas")
        .agg(
            F.count_if(rest).alias("rest_meters"),
            F.coalesce(F.sum(F.when(rest, F.col("energy"))), F.lit(0)).cast("decimal(38,3)").alias("rest_kwh"),
        )
        .where(F.col("rest_meters").between(1, min_meters - 1))
        .select(*_ROW, "inner_areas", "rest_meters", "rest_kwh")
    )


def overlap_disclosure_check(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Groups of fewer than ten meters that a reader could work out from the area reports of both layers."""
    t, w = Tables(spark, data_dir), Window.of(from_date, to_date)
    members = None
    with scratch_dir(spark, "overlap_disclosure_check") as scratch:
        standing, kwh, export = shared_facts(spark, t, w, scratch)
        for layer in LAYERS.values():
            areas = materialize(
                meter_area_map(standing, features(getattr(t, layer.table), layer), layer.label), f"{scratch}/{layer.name}"
            ).where(F.col(layer.label).isNotNull())
            for name, facts, energy, counted in (
                ("consumption", kwh, "kwh", areas.where("customer_class is not null")),
                ("solar", export, "solar_kwh_export", areas.withColumn("customer_class", F.lit(None).cast("string"))),
            ):
                rows = facts.join(counted, "meter_id").select(
                    F.lit(layer.name).alias("layer"), F.lit(name).alias("report"), "the_month", F.col(layer.label).alias("area"),
                    "customer_class", "meter_id", F.col(energy).cast("decimal(38,3)").alias("energy"),
                )
                members = rows if members is None else members.unionByName(rows)
        return disclosed_rests(members).checkpoint()  # few rows, kept beyond the scratch folder

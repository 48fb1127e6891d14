"""Interval-reading summaries: daily export, completeness, quality, energy balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.functions import month_start, wh_to_kwh
from wattmap.operators.billing import FEED_IN_BLOCKS, billable_lines, in_months
from wattmap.operators.solar import export_readings, in_reading_months
from wattmap.periods import Window


def meter_daily_export(readings: DataFrame) -> DataFrame:
    """Exported Wh and reading count per meter and local calendar day."""
    return (
        readings.filter(F.col("export_wh") > 0)
        .groupBy("meter_id", F.to_date("read_at").alias("read_date"))
        .agg(F.sum("export_wh").alias("export_wh"), F.count(F.lit(1)).alias("readings"))
    )


def readings_completeness(readings: DataFrame) -> DataFrame:
    """Distinct intervals and rows per meter element and local day."""
    return (
        readings.groupBy("meter_id", "element", F.to_date("read_at").alias("read_date"))
        .agg(F.countDistinct("read_at").alias("intervals"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("repeats", F.col("n_rows") - F.col("intervals"))
    )


def reading_quality_summary(readings: DataFrame) -> DataFrame:
    """Rows, meters, null exports and exported Wh per month and quality flag."""
    return readings.groupBy(month_start("read_at").alias("the_month"), "quality").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("meter_id").alias("meters"),
        F.count(F.when(F.col("export_wh").isNull(), F.lit(1))).alias("null_exports"),
        F.coalesce(F.sum("export_wh"), F.lit(0)).cast("bigint").alias("export_wh"),
    )


def meter_month_energy_balance(readings: DataFrame, window: Window) -> DataFrame:
    """Metered import and export kWh per meter-month, with a count of bad values."""
    zero = F.lit(0).cast("decimal(38,3)")
    good_imp = F.when(F.col("import_wh") >= 0, F.col("import_wh"))
    good_exp = F.when(F.col("export_wh") >= 0, F.col("export_wh"))
    bad = (
        F.col("import_wh").isNull()
        | F.col("export_wh").isNull()
        | (F.col("import_wh") < 0)
        | (F.col("export_wh") < 0)
    )
    return (
        in_reading_months(readings, window)
        .groupBy(month_start("read_at").alias("the_month"), "meter_id")
        .agg(
            F.sum(good_imp).alias("_imp"),
            F.sum(good_exp).alias("_exp"),
            F.count(F.when(bad, F.lit(1))).alias("bad_values"),
        )
        .select(
            "the_month",
            "meter_id",
            F.coalesce(wh_to_kwh("_imp"), zero).alias("import_kwh"),
            F.coalesce(wh_to_kwh("_exp"), zero).alias("export_kwh"),
            "bad_values",
        )
    )


def feed_in_reconciliation(lines: DataFrame, readings: DataFrame, window: Window) -> DataFrame:
    """Billed feed-in kWh beside metered export kWh per meter-month (either side may be 0)."""
    zero = F.lit(0).cast("decimal(38,3)")
    billed = (
        billable_lines(in_months(lines, window))
        .filter(F.col("time_block").isin(*FEED_IN_BLOCKS))
        .groupBy(month_start("end_date").alias("the_month"), "meter_id")
        .agg(F.sum("volume").cast("decimal(38,3)").alias("billed_kwh"))
    )
    metered = (
        export_readings(readings, window)
        .groupBy(month_start("read_at").alias("the_month"), "meter_id")
        .agg(wh_to_kwh(F.sum("export_wh")).alias("metered_kwh"))
    )
    j = billed.join(metered, ["the_month", "meter_id"], "full")
    return j.select(
        "the_month",
        "meter_id",
        F.coalesce("billed_kwh", zero).alias("billed_kwh"),
        F.coalesce("metered_kwh", zero).alias("metered_kwh"),
    )

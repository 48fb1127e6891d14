"""Area reports: consumption and solar export per month and area, and derivatives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.periods import Window

POOL_LABEL = "Other"
MIN_METERS = 10


def _zero():
    return F.lit(0).cast("decimal(38,3)")


def area_consumption(meter_month_kwh: DataFrame, meter_areas: DataFrame, label: str) -> DataFrame:
    """kWh and meter rows per (the_month, area, customer_class).

    Pairs with no area or no class are dropped before grouping. ``nmi_count``
    counts pairs, not distinct meters; an all-null kWh sum is 0.
    """
    m = meter_areas.filter(F.col(label).isNotNull() & F.col("customer_class").isNotNull())
    return (
        meter_month_kwh.join(m, "meter_id")
        .groupBy("the_month", label, "customer_class")
        .agg(
            F.coalesce(F.sum("kwh").cast("decimal(38,3)"), _zero()).alias("kwh"),
            F.count(F.lit(1)).alias("nmi_count"),
        )
    )


def area_solar(meter_month_export: DataFrame, meter_areas: DataFrame, label: str) -> DataFrame:
    """Exported kWh and exporting meter rows per (the_month, area); class is not needed."""
    m = meter_areas.filter(F.col(label).isNotNull()).select("meter_id", label)
    return (
        meter_month_export.join(m, "meter_id")
        .groupBy("the_month", label)
        .agg(
            F.sum("solar_kwh_export").cast("decimal(38,3)").alias("solar_kwh_export"),
            F.count(F.lit(1)).alias("nmi_count"),
        )
    )


def pool_small_cells(
    report: DataFrame,
    label: str,
    measure: str,
    group_cols: list[str],
    min_count: int = MIN_METERS,
    pool_label: str = POOL_LABEL,
) -> DataFrame:
    """Pool rows with fewer than ``min_count`` meters into ``pool_label`` per group.

    Rows already named ``pool_label`` join the pool. Totals per group are kept;
    ``small`` flags a pool that is itself still under ``min_count``.
    """
    pooled = (F.col("nmi_count") < min_count) | (F.col(label) == pool_label)
    r = report.withColumn(label, F.when(pooled, F.lit(pool_label)).otherwise(F.col(label)))
    out = r.groupBy("the_month", label, *group_cols).agg(
        F.sum(measure).cast("decimal(38,3)").alias(measure),
        F.sum("nmi_count").cast("bigint").alias("nmi_count"),
    )
    return out.withColumn(
        "small", (F.col(label) == pool_label) & (F.col("nmi_count") < min_count)
    )


def net_energy(consumption: DataFrame, solar: DataFrame, label: str) -> DataFrame:
    """Consumption (all classes) beside solar export per (the_month, area)."""
    c = consumption.groupBy("the_month", label).agg(
        F.sum("kwh").cast("decimal(38,3)").alias("consumption_kwh")
    )
    s = solar.select("the_month", label, F.col("solar_kwh_export").alias("export_kwh"))
    j = c.join(s, ["the_month", label], "full")
    cons = F.coalesce("consumption_kwh", _zero())
    exp = F.coalesce("export_kwh", _zero())
    return j.select(
        "the_month",
        label,
        cons.alias("consumption_kwh"),
        exp.alias("export_kwh"),
        (cons - exp).cast("decimal(38,3)").alias("net_kwh"),
    )


def solar_penetration(
    meter_areas: DataFrame, meter_month_export: DataFrame, label: str, window: Window
) -> DataFrame:
    """Share of billed, located meters per area that exported in each month."""
    billed = meter_areas.filter(F.col(label).isNotNull()).select("meter_id", label).distinct()
    per_area = billed.groupBy(label).agg(F.count(F.lit(1)).alias("billed_meters"))
    grid = per_area.select(
        F.explode(
            F.sequence(F.lit(window.first_month), F.lit(window.last_month), F.expr("INTERVAL 1 MONTH"))
        ).alias("the_month"),
        label,
        "billed_meters",
    )
    exporting = (
        billed.join(meter_month_export.select("the_month", "meter_id"), "meter_id")
        .groupBy("the_month", label)
        .agg(F.countDistinct("meter_id").alias("exporting_meters"))
    )
    j = grid.join(exporting, ["the_month", label], "left")
    n = F.coalesce("exporting_meters", F.lit(0)).cast("bigint")
    return j.select(
        "the_month",
        label,
        "billed_meters",
        n.alias("exporting_meters"),
        (n.cast("double") / F.col("billed_meters").cast("double")).alias("share"),
    )


def distinct_meter_areas(meter_areas: DataFrame, label: str) -> DataFrame:
    """Distinct (meter_id, area) pairs with a non-null area."""
    return meter_areas.filter(F.col(label).isNotNull()).select("meter_id", label).distinct()


def class_mix(meter_areas: DataFrame, label: str) -> DataFrame:
    """Distinct meters per (area, customer_class)."""
    return (
        meter_areas.filter(F.col(label).isNotNull() & F.col("customer_class").isNotNull())
        .groupBy(label, "customer_class")
        .agg(F.countDistinct("meter_id").alias("meters"))
    )


def meter_density(meter_areas: DataFrame, boundaries: DataFrame, label: str) -> DataFrame:
    """Distinct billed meters per square kilometre of each named area."""
    areas = (
        boundaries.filter(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.sum("area_sqkm").alias("area_sqkm"))
    )
    meters = distinct_meter_areas(meter_areas, label).groupBy(label).agg(
        F.count(F.lit(1)).alias("meters")
    )
    j = areas.join(meters, label, "left")
    m = F.coalesce("meters", F.lit(0)).cast("bigint")
    return j.select(
        label,
        m.alias("meters"),
        "area_sqkm",
        F.when(F.col("area_sqkm").isNull() | (F.col("area_sqkm") == 0), F.lit(None).cast("double"))
        .otherwise(m.cast("double") / F.col("area_sqkm"))
        .alias("density"),
    )


def unassigned_meters(
    latest: DataFrame,
    classes: DataFrame,
    current: DataFrame,
    meter_areas: DataFrame,
    label: str,
) -> DataFrame:
    """Billed meters the consumption report loses, with the reasons as flags."""
    has_class = (
        classes.filter(F.col("customer_class").isNotNull()).select("meter_id").distinct()
        .withColumn("_has_class", F.lit(True))
    )
    located = (
        current.filter(
            F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
        ).select("meter_id").distinct().withColumn("_located", F.lit(True))
    )
    with_area = (
        meter_areas.filter(F.col(label).isNotNull()).select("meter_id").distinct()
        .withColumn("_has_area", F.lit(True))
    )
    m = latest.select("meter_id").distinct()
    j = m.join(has_class, "meter_id", "left").join(located, "meter_id", "left").join(
        with_area, "meter_id", "left"
    )
    no_class = F.col("_has_class").isNull()
    no_location = F.col("_located").isNull()
    no_area = F.col("_located").isNotNull() & F.col("_has_area").isNull()
    return j.select(
        "meter_id",
        no_class.alias("no_class"),
        no_location.alias("no_location"),
        no_area.alias("no_area"),
    ).filter(F.col("no_class") | F.col("no_location") | F.col("no_area"))


def unmapped_tariffs(latest: DataFrame, classes: DataFrame) -> DataFrame:
    """Latest tariffs of meters without any class, with the number of such meters."""
    has_class = classes.filter(F.col("customer_class").isNotNull()).select("meter_id").distinct()
    return (
        latest.join(has_class, "meter_id", "left_anti")
        .groupBy("tariff")
        .agg(F.countDistinct("meter_id").alias("meters"))
    )

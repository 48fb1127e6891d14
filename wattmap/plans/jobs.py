"""Report jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
Parquet tables, plus the reporting parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wattmap.functions import wh_to_kwh
from wattmap.operators import billing, locations, solar
from wattmap.operators.spatial import points_within
from wattmap.periods import Window
from wattmap.plans import reports
from wattmap.plans.layers import LGA, POSTCODE, Layer, features
from wattmap.plans.standing import meter_area_map as _meter_area_map
from wattmap.plans.standing import standing_data as _standing_data
from wattmap.session import broadcast_if_small
from wattmap.sources.tables import Tables


def _setup(spark: SparkSession, data_dir: str, from_date=None, to_date=None):
    return Tables(spark, data_dir), Window.of(from_date, to_date)


# Billing lines -------------------------------------------------------------


def in_window_lines(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Billing lines whose billed period ends inside the window (both ends inclusive)."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return billing.in_window(t.billing_lines, w)


def billable_lines(spark, data_dir) -> DataFrame:
    """Usage lines in kWh that are not part of a reversal."""
    return billing.billable_lines(Tables(spark, data_dir).billing_lines)


def consumption_lines(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Billable lines counted as consumption: feed-in and null time blocks excluded."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return billing.consumption_lines(t.billing_lines, w)


def tariff_code(spark, data_dir) -> DataFrame:
    """Tariff code of every distinct tariff-and-block string."""
    return billing.tariff_codes(Tables(spark, data_dir).billing_lines)


def latest_tariff(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Tariff on each billed meter's newest billable line in the window."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return billing.latest_tariff(t.billing_lines, w)


def meter_class(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Customer class of each billed meter through its latest tariff."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return billing.meter_class(billing.latest_tariff(t.billing_lines, w), t.tariff_classes)


def meter_month_kwh(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Billed consumption per meter and month of the billed period's end."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return billing.meter_month_kwh(t.billing_lines, w)


# Locations and areas -------------------------------------------------------


def current_locations(spark, data_dir) -> DataFrame:
    """Current coordinates of each meter."""
    return locations.current_locations(Tables(spark, data_dir).meter_locations)


def standing_data(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Class and coordinates of every meter billed in the window."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return _standing_data(t.billing_lines, t.tariff_classes, t.meter_locations, w)


def _points_within(spark, data_dir, layer: Layer) -> DataFrame:
    t = Tables(spark, data_dir)
    feats = features(getattr(t, layer.table), layer)
    return points_within(locations.current_locations(t.meter_locations), feats, layer.label)


def lga_points_within(spark, data_dir) -> DataFrame:
    """LGA features strictly containing each distinct current meter coordinate."""
    return _points_within(spark, data_dir, LGA)


def postcode_points_within(spark, data_dir) -> DataFrame:
    """Postal area features strictly containing each distinct current meter coordinate."""
    return _points_within(spark, data_dir, POSTCODE)


def meter_areas(t: Tables, w: Window, layer: Layer) -> DataFrame:
    """(meter_id, customer_class, area label) for the meters billed in ``w``."""
    return _areas_from(t.billing_lines, t, w, layer)


def _areas_from(lines: DataFrame, t: Tables, w: Window, layer: Layer) -> DataFrame:
    standing = _standing_data(lines, t.tariff_classes, t.meter_locations, w)
    return _meter_area_map(
        standing, features(getattr(t, layer.table), layer), layer.label, points=locations.current_locations(t.meter_locations)
    )


def meter_lga_map(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Customer class and LGA name of every meter billed in the window."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return meter_areas(t, w, LGA)


def meter_postcode_map(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Customer class and postal area of every meter billed in the window."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return meter_areas(t, w, POSTCODE)


# Solar ---------------------------------------------------------------------


def solar_eligible(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Meters connected with solar installed at some point of each reporting month."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return solar.solar_eligible(t.meter_status, w)


def export_readings(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Readings in the reporting months that sent energy to the grid."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return solar.export_readings(t.interval_readings, w)


def eligible_readings(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Exporting readings of meters eligible for solar in the reading's month."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return solar.eligible_readings(t.interval_readings, t.meter_status, w)


def meter_month_export(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Solar kWh exported per eligible meter and month."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return solar.meter_month_export(t.interval_readings, t.meter_status, w)


# Area reports --------------------------------------------------------------


def consumption_report(t: Tables, w: Window, layer: Layer, areas: DataFrame | None = None):
    areas = meter_areas(t, w, layer) if areas is None else areas
    return reports.area_consumption(billing.meter_month_kwh(t.billing_lines, w), areas, layer.label)


def solar_report(t: Tables, w: Window, layer: Layer, areas: DataFrame | None = None):
    areas = meter_areas(t, w, layer) if areas is None else areas
    mme = solar.meter_month_export(t.interval_readings, t.meter_status, w)
    return reports.area_solar(mme, areas, layer.label)


def lga_consumption_report(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Monthly billed kWh and meter count per LGA and customer class."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return consumption_report(t, w, LGA)


def lga_solar_report(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Monthly solar export and exporting meter count per LGA."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return solar_report(t, w, LGA)


def postcode_consumption_report(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Monthly billed kWh and meter count per postal area and customer class."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return consumption_report(t, w, POSTCODE)


def postcode_solar_report(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Monthly solar export and exporting meter count per postal area."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return solar_report(t, w, POSTCODE)


def _pooled_consumption(spark, data_dir, layer, from_date, to_date, min_count):
    t, w = _setup(spark, data_dir, from_date, to_date)
    return reports.pool_small_cells(
        consumption_report(t, w, layer), layer.label, "kwh", ["customer_class"], min_count
    ).select("the_month", layer.label, "customer_class", "kwh", "nmi_count", "small")


def _pooled_solar(spark, data_dir, layer, from_date, to_date, min_count):
    t, w = _setup(spark, data_dir, from_date, to_date)
    return reports.pool_small_cells(
        solar_report(t, w, layer), layer.label, "solar_kwh_export", [], min_count
    ).select("the_month", layer.label, "solar_kwh_export", "nmi_count", "small")


def lga_consumption_pooled(spark, data_dir, from_date=None, to_date=None, min_count=10):
    """LGA consumption with rows under ``min_count`` meters pooled into 'Other'."""
    return _pooled_consumption(spark, data_dir, LGA, from_date, to_date, min_count)


def lga_solar_pooled(spark, data_dir, from_date=None, to_date=None, min_count=10):
    """LGA solar export with rows under ``min_count`` meters pooled into 'Other'."""
    return _pooled_solar(spark, data_dir, LGA, from_date, to_date, min_count)


def postcode_consumption_pooled(spark, data_dir, from_date=None, to_date=None, min_count=10):
    """Postal area consumption with rows under ``min_count`` meters pooled into 'Other'."""
    return _pooled_consumption(spark, data_dir, POSTCODE, from_date, to_date, min_count)


def postcode_solar_pooled(spark, data_dir, from_date=None, to_date=None, min_count=10):
    """Postal area solar export with rows under ``min_count`` meters pooled into 'Other'."""
    return _pooled_solar(spark, data_dir, POSTCODE, from_date, to_date, min_count)


def _net_energy(spark, data_dir, layer, from_date, to_date):
    t, w = _setup(spark, data_dir, from_date, to_date)
    areas = meter_areas(t, w, layer)
    return reports.net_energy(
        consumption_report(t, w, layer, areas), solar_report(t, w, layer, areas), layer.label
    )


def lga_net_energy(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Consumption and solar export side by side per LGA and month."""
    return _net_energy(spark, data_dir, LGA, from_date, to_date)


def postcode_net_energy(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Consumption and solar export side by side per postal area and month."""
    return _net_energy(spark, data_dir, POSTCODE, from_date, to_date)


def _penetration(spark, data_dir, layer, from_date, to_date):
    t, w = _setup(spark, data_dir, from_date, to_date)
    mme = solar.meter_month_export(t.interval_readings, t.meter_status, w)
    return reports.solar_penetration(meter_areas(t, w, layer), mme, layer.label, w)


def lga_solar_penetration(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Share of billed, located meters per LGA that exported solar each month."""
    return _penetration(spark, data_dir, LGA, from_date, to_date)


def postcode_solar_penetration(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Share of billed, located meters per postal area that exported solar each month."""
    return _penetration(spark, data_dir, POSTCODE, from_date, to_date)


def class_mix_by_lga(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Distinct billed meters per customer class in each LGA."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return reports.class_mix(meter_areas(t, w, LGA), LGA.label)


def meter_density_by_lga(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Billed meters per square kilometre in each LGA."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return reports.meter_density(meter_areas(t, w, LGA), t.lga_boundaries, LGA.label)


def unassigned_meters(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Billed meters lost by the LGA consumption report, with the reasons."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    latest = billing.latest_tariff(t.billing_lines, w)
    classes = billing.meter_class(latest, t.tariff_classes)
    return reports.unassigned_meters(
        latest, classes, locations.current_locations(t.meter_locations), meter_areas(t, w, LGA), LGA.label
    )


def unmapped_tariffs(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Latest tariffs of billed meters that have no customer class."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    latest = billing.latest_tariff(t.billing_lines, w)
    return reports.unmapped_tariffs(latest, billing.meter_class(latest, t.tariff_classes))


def lga_postcode_concordance(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Distinct billed meters per (LGA, postal area) pair."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    standing = _standing_data(t.billing_lines, t.tariff_classes, t.meter_locations, w)
    lga = reports.distinct_meter_areas(
        _meter_area_map(standing, features(t.lga_boundaries, LGA), LGA.label), LGA.label
    )
    poa = reports.distinct_meter_areas(
        _meter_area_map(standing, features(t.postcode_boundaries, POSTCODE), POSTCODE.label),
        POSTCODE.label,
    )
    return (
        lga.join(poa, "meter_id")
        .groupBy(LGA.label, POSTCODE.label)
        .agg(F.countDistinct("meter_id").alias("meters"))
    )


def new_solar_connections(
    spark, data_dir, from_date=None, to_date=None, since=dt.date(2000, 1, 1)
) -> DataFrame:
    """Meters whose first solar-eligible month falls in the window, per LGA and month."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    first = solar.first_solar_month(t.meter_status, since, w.last_month).filter(
        F.col("first_month").between(F.lit(w.first_month), F.lit(w.last_month))
    )
    areas = reports.distinct_meter_areas(meter_areas(t, w, LGA), LGA.label)
    return (
        first.join(areas, "meter_id")
        .groupBy(F.col("first_month").alias("the_month"), LGA.label)
        .agg(F.countDistinct("meter_id").alias("meters"))
    )


def _solar_candidates(t: Tables, w: Window, layer: Layer) -> DataFrame:
    """meter_month_export rows paired with each distinct area of their meter."""
    mme = solar.meter_month_export(t.interval_readings, t.meter_status, w)
    areas = reports.distinct_meter_areas(meter_areas(t, w, layer), layer.label)
    return mme.join(areas, "meter_id")


def top_exporting_meters(spark, data_dir, from_date=None, to_date=None, k=10) -> DataFrame:
    """The ``k`` largest exporting meters per LGA and month (ties by meter_id)."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    cands = _solar_candidates(t, w, LGA)
    rank = F.row_number().over(
        W.partitionBy("the_month", LGA.label).orderBy(F.desc("solar_kwh_export"), "meter_id")
    )
    # row_number() <= k is planned as a per-task group limit before the
    # shuffle, so a huge area only ships its top k rows per task.
    return (
        cands.withColumn("rank_no", rank)
        .filter(F.col("rank_no") <= k)
        .select("the_month", LGA.label, "rank_no", "meter_id", "solar_kwh_export")
    )


def lga_export_time_profile(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Exported kWh and exporting meters per LGA, month and time of day."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    per_meter = solar.eligible_time_of_day_export(t.interval_readings, t.meter_status, w)
    areas = reports.distinct_meter_areas(meter_areas(t, w, LGA), LGA.label)
    return (
        per_meter.join(areas, "meter_id")
        .groupBy("the_month", LGA.label, "slot")
        .agg(
            wh_to_kwh(F.sum("export_wh")).alias("export_kwh"),
            F.countDistinct("meter_id").alias("meters"),
        )
    )


def consumption_by_tariff(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Monthly consumption per tariff code as written on each line."""
    t, w = _setup(spark, data_dir, from_date, to_date)
    return billing.consumption_by_tariff(t.billing_lines, w)



def substation_solar_export(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Monthly solar export and exporting meters per substation, for network planning.

    Each meter_month_export row is paired with every distinct substation of
    the meter's current location rows; a meter listed under two substations
    counts in both.
    """
    t, w = _setup(spark, data_dir, from_date, to_date)
    mme = solar.meter_month_export(t.interval_readings, t.meter_status, w)
    subs = locations.current_rows(t.meter_locations).select("meter_id", "substation_id").distinct()
    return (
        mme.join(subs, "meter_id")
        .groupBy("the_month", "substation_id")
        .agg(
            F.sum("solar_kwh_export").cast("decimal(38,3)").alias("solar_kwh_export"),
            F.count(F.lit(1)).alias("meters"),
        )
    )


def consumption_by_monthly_class(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Monthly kWh per customer class, with the class of the tariff in force that month.

    The area reports apply one latest tariff to the whole window; this view
    shows how much consumption moves between classes when tariffs change
    during the year. Each meter-month of consumption takes that month's
    tariff (as in the tariff history) and every class listed for it; pairs
    without a class are dropped and ``nmi_count`` counts pairs.
    """
    t, w = _setup(spark, data_dir, from_date, to_date)
    kwh = billing.meter_month_kwh(t.billing_lines, w)
    pairs = kwh.join(_monthly_classes(t, w), ["meter_id", "the_month"])
    return pairs.groupBy("the_month", "customer_class").agg(
        F.coalesce(F.sum("kwh").cast("decimal(38,3)"), F.lit(0).cast("decimal(38,3)")).alias("kwh"),
        F.count(F.lit(1)).alias("nmi_count"),
    )


def _monthly_classes(t: Tables, w: Window) -> DataFrame:
    """(meter_id, the_month, customer_class) from the tariff in force each month."""
    monthly = billing.tariff_history(t.billing_lines, w).select("meter_id", "the_month", "tariff")
    lookup = broadcast_if_small(
        t.tariff_classes.select(F.col("tariff").alias("_code"), "customer_class")
    )
    return (
        monthly.join(lookup, monthly["tariff"].eqNullSafe(lookup["_code"]))
        .filter(F.col("customer_class").isNotNull())
        .select("meter_id", "the_month", "customer_class")
    )


def lga_consumption_by_monthly_class(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """LGA consumption report with each month's own tariff deciding the class.

    Each meter-month of consumption is paired with every class listed for
    that month's tariff and with every LGA containing one of the meter's
    current locations (one pair per location and feature, as in the report);
    ``nmi_count`` counts pairs. Compare with ``lga_consumption_report``, which
    applies the meter's latest tariff to every month.
    """
    return _consumption_by_monthly_class(spark, data_dir, LGA, from_date, to_date)


def postcode_consumption_by_monthly_class(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Postal area twin of :func:`lga_consumption_by_monthly_class`."""
    return _consumption_by_monthly_class(spark, data_dir, POSTCODE, from_date, to_date)


def _located(t: Tables, layer: Layer) -> DataFrame:
    """(meter_id, area) per current location and feature that contains it."""
    current = locations.current_locations(t.meter_locations)
    placed = points_within(current, features(getattr(t, layer.table), layer), layer.label)
    return current.join(placed, ["lon", "lat"]).filter(F.col(layer.label).isNotNull()).select("meter_id", layer.label)


def _consumption_by_monthly_class(spark, data_dir, layer: Layer, from_date, to_date) -> DataFrame:
    t, w = _setup(spark, data_dir, from_date, to_date)
    return (
        billing.meter_month_kwh(t.billing_lines, w)
        .join(_monthly_classes(t, w), ["meter_id", "the_month"])
        .join(_located(t, layer), "meter_id")
        .groupBy("the_month", layer.label, "customer_class")
        .agg(
            F.coalesce(F.sum("kwh").cast("decimal(38,3)"), F.lit(0).cast("decimal(38,3)")).alias("kwh"),
            F.count(F.lit(1)).alias("nmi_count"),
        )
    )


def lga_unbilled_exporters(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Exporting meters located in an LGA but without a billable line in the window.

    The solar report counts only billed meters, so it loses these. One row per
    month, LGA and meter with the meter's whole export.
    """
    t, w = _setup(spark, data_dir, from_date, to_date)
    billed = billing.latest_tariff(t.billing_lines, w).select("meter_id")
    export = solar.meter_month_export(t.interval_readings, t.meter_status, w)
    return (
        export.join(billed, "meter_id", "left_anti").join(_located(t, LGA).distinct(), "meter_id")
        .select("the_month", LGA.label, "meter_id", "solar_kwh_export")
    )


def lga_solar_export_share(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Exported kWh as a share of billed consumption per LGA and month.

    Built on ``lga_net_energy``; the share is null when the area billed no
    consumption that month.
    """
    net = lga_net_energy(spark, data_dir, from_date, to_date)
    share = F.when(
        F.col("consumption_kwh") != 0,
        F.col("export_kwh").cast("double") / F.col("consumption_kwh").cast("double"),
    )
    return net.select("the_month", LGA.label, "consumption_kwh", "export_kwh", share.alias("export_share"))


# When the financial year's reports are published, unless a run names another time.
PUBLISHED_AT = "2023-07-31T00:00:00Z"


def lga_consumption_restatement(
    spark, data_dir, from_date=None, to_date=None, published_at: str = PUBLISHED_AT
) -> DataFrame:
    """The LGA consumption report as published beside the one of today.

    Shows how far late lines, reversals and rebills have moved each cell. Give
    ``published_at`` with its time zone.
    """
    t, w = _setup(spark, data_dir, from_date, to_date)
    keys = ["the_month", LGA.label, "customer_class"]

    def report(lines: DataFrame, side: str) -> DataFrame:
        areas = _areas_from(lines, t, w, LGA)
        return reports.area_consumption(billing.meter_month_kwh(lines, w), areas, LGA.label).select(
            *keys, F.col("kwh").alias(f"{side}_kwh"), F.col("nmi_count").alias(f"{side}_count")
        )

    then = report(billing.lines_known_at(t.billing_lines, F.lit(published_at).cast("timestamp")), "published")
    both = then.join(report(t.billing_lines, "current"), keys, "full").na.fill(0, ["published_count", "current_count"])
    kwh = {side: F.coalesce(f"{side}_kwh", F.lit(0)).cast("decimal(38,3)") for side in ("published", "current")}
    return both.select(
        *keys,
        kwh["published"].alias("published_kwh"),
        kwh["current"].alias("current_kwh"),
        (kwh["current"] - kwh["published"]).cast("decimal(38,3)").alias("change_kwh"),
        "published_count",
        "current_count",
    )

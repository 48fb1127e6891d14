"""Data-quality and monitoring jobs over a folder of input tables.

These find the rows that silently change report totals (duplicates, broken
reversals, overlapping histories, unplaceable meters) and summarise the
readings feed, so a data team can fix sources before publishing reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.operators import billing, locations, quality, readings, solar
from wattmap.operators.spatial import points_within
from wattmap.plans.layers import LGA, POSTCODE, features
from wattmap.periods import Window
from wattmap.sources.tables import Tables


def duplicate_current_locations(spark, data_dir) -> DataFrame:
    """Meters with more than one current location."""
    return locations.duplicate_current_locations(Tables(spark, data_dir).meter_locations)


def duplicate_tariff_codes(spark, data_dir) -> DataFrame:
    """Tariff codes listed more than once in the lookup."""
    return quality.duplicate_tariff_codes(Tables(spark, data_dir).tariff_classes)


def unpaired_reversals(spark, data_dir) -> DataFrame:
    """Lines whose reversal reference is missing, one-sided or self-referencing."""
    return billing.unpaired_reversals(Tables(spark, data_dir).billing_lines)


def duplicate_billing_loads(spark, data_dir) -> DataFrame:
    """Lines loaded twice under different ids, with the id to keep."""
    return billing.duplicate_billing_loads(Tables(spark, data_dir).billing_lines)


def undeclared_solar_exporters(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Meter-months exporting energy while the status does not admit solar."""
    t, w = Tables(spark, data_dir), Window.of(from_date, to_date)
    return solar.undeclared_solar_exporters(t.interval_readings, t.meter_status, w)


def overlapping_status_ranges(spark, data_dir) -> DataFrame:
    """Meters whose status history has overlapping validity ranges."""
    return quality.overlapping_status_ranges(Tables(spark, data_dir).meter_status)


def status_timeline(spark, data_dir) -> DataFrame:
    """Status history with repeated, overlapping and adjacent ranges of one state merged."""
    return quality.status_timeline(Tables(spark, data_dir).meter_status)


def boundary_validation(spark, data_dir) -> DataFrame:
    """Ring structure of every feature of both boundary layers."""
    t = Tables(spark, data_dir)
    return quality.boundary_validation(t.lga_boundaries, LGA.name).unionByName(
        quality.boundary_validation(t.postcode_boundaries, POSTCODE.name)
    )


def location_as_of(spark, data_dir, as_of=dt.date(2023, 6, 30)) -> DataFrame:
    """Location versions in force on ``as_of``, whatever their current flag."""
    return locations.location_as_of(Tables(spark, data_dir).meter_locations, as_of)


def shared_points(spark, data_dir) -> DataFrame:
    """Coordinates shared by several meters' current locations."""
    return locations.shared_points(Tables(spark, data_dir).meter_locations)


def meter_location_moves(spark, data_dir) -> DataFrame:
    """Meters whose location versions fall in two or more LGAs."""
    t = Tables(spark, data_dir)
    rows = locations.located_points(t.meter_locations)
    placed = points_within(rows.select("lon", "lat"), features(t.lga_boundaries, LGA), LGA.label)
    j = rows.join(placed, ["lon", "lat"])
    return (
        j.groupBy("meter_id")
        .agg(
            F.countDistinct("effective_from", "lat", "lon").alias("versions"),
            F.countDistinct(LGA.label).alias("lgas"),
        )
        .filter(F.col("lgas") >= 2)
    )


def substation_lga_spread(spark, data_dir) -> DataFrame:
    """Substations whose current meters lie in two or more LGAs."""
    t = Tables(spark, data_dir)
    cur = locations.current_rows(t.meter_locations)
    placed = points_within(cur.select("lon", "lat"), features(t.lga_boundaries, LGA), LGA.label)
    j = cur.join(
        placed, (cur["lon"] == placed["lon"]) & (cur["lat"] == placed["lat"]), "left"
    )
    return (
        j.groupBy("substation_id")
        .agg(
            F.countDistinct("meter_id").alias("meters"),
            F.countDistinct(LGA.label).alias("lgas"),
        )
        .filter(F.col("lgas") >= 2)
    )


def conflicting_readings(spark, data_dir) -> DataFrame:
    """Meter intervals delivered with differing values."""
    return quality.conflicting_readings(Tables(spark, data_dir).interval_readings)


def tariff_history(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Tariff per meter and month, flagging changes from the previous month."""
    return billing.tariff_history(
        Tables(spark, data_dir).billing_lines, Window.of(from_date, to_date)
    )


def billing_net_reconciliation(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Billable kWh against the net of all usage lines per meter-month."""
    return billing.billing_net_reconciliation(
        Tables(spark, data_dir).billing_lines, Window.of(from_date, to_date)
    )


def late_billing_lines(spark, data_dir) -> DataFrame:
    """Lines per billed month that arrived more than 30 days after the period."""
    return billing.late_billing_lines(Tables(spark, data_dir).billing_lines)


def feed_in_reconciliation(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Billed feed-in kWh against metered export kWh per meter-month."""
    t = Tables(spark, data_dir)
    return readings.feed_in_reconciliation(
        t.billing_lines, t.interval_readings, Window.of(from_date, to_date)
    )


def meter_month_energy_balance(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Metered import and export per meter-month, all meters."""
    return readings.meter_month_energy_balance(
        Tables(spark, data_dir).interval_readings, Window.of(from_date, to_date)
    )


def meter_daily_export(spark, data_dir) -> DataFrame:
    """Exported Wh per meter and day, over all elements."""
    return readings.meter_daily_export(Tables(spark, data_dir).interval_readings)


def reading_quality_summary(spark, data_dir) -> DataFrame:
    """Readings per month and quality flag."""
    return readings.reading_quality_summary(Tables(spark, data_dir).interval_readings)


def readings_completeness(spark, data_dir) -> DataFrame:
    """Distinct intervals per meter element and day."""
    return readings.readings_completeness(Tables(spark, data_dir).interval_readings)

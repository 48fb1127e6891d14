"""Solar eligibility, exporting readings and monthly export per meter.

A meter is eligible in a month when one status row says it is connected with
solar installed and overlaps the month by at least one day. Readings belong to
the calendar month of their local ``read_at`` (half-open months).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmap.functions import month_start, wh_to_kwh
from wattmap.periods import Window

# Status values that admit solar export, compared exactly.
CONNECTED = "TRUE"
SOLAR_INSTALLED = "Yes"



def _admits_solar() -> Column:
    return (
        (F.col("supply_connected") == CONNECTED)
        & (F.col("solar_installed") == SOLAR_INSTALLED)
        & F.col("valid_from").isNotNull()
        & F.col("valid_to").isNotNull()
    )


def solar_eligible(status: DataFrame, window: Window) -> DataFrame:
    """Distinct (the_month, meter_id) pairs eligible for solar in the window.

    Each qualifying status row expands to the months it overlaps within the
    window (a ``sequence``), so no join against a calendar is needed.
    """
    first, last = F.lit(window.first_month), F.lit(window.last_month)
    rows = status.filter(
        _admits_solar()
        & (F.col("valid_to") >= first)
        & (F.col("valid_from") <= F.lit(window.month_end))
    )
    lo = F.greatest(F.trunc("valid_from", "MM"), first)
    hi = F.least(F.trunc("valid_to", "MM"), last)
    return (
        rows.filter(lo <= hi)  # a range may end before it starts
        .select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("the_month"), "meter_id")
        .distinct()
    )


def first_solar_month(status: DataFrame, since: dt.date, until_month: dt.date) -> DataFrame:
    """Earliest eligible month per meter, testing every month from ``since`` on.

    Computed as a minimum over status rows instead of expanding every month.
    """
    s, u = F.lit(since.replace(day=1)), F.lit(until_month.replace(day=1))
    rows = status.filter(_admits_solar()).filter(
        (F.trunc("valid_to", "MM") >= s) & (F.trunc("valid_from", "MM") <= u)
        & (F.trunc("valid_from", "MM") <= F.trunc("valid_to", "MM"))
    )
    return rows.groupBy("meter_id").agg(
        F.min(F.greatest(F.trunc("valid_from", "MM"), s)).alias("first_month")
    )


def in_reading_months(readings: DataFrame, window: Window) -> DataFrame:
    """Readings from 00:00 of ``from``'s month to before 00:00 after ``to``'s month."""
    # Local wall-time bounds, parsed from text so the session time zone plays no part.
    start = F.lit(window.reading_start.isoformat(sep=" ")).cast("timestamp_ntz")
    end = F.lit(window.reading_end.isoformat(sep=" ")).cast("timestamp_ntz")
    return readings.filter((F.col("read_at") >= start) & (F.col("read_at") < end))


def export_readings(readings: DataFrame, window: Window) -> DataFrame:
    """Readings in the reporting months that sent energy to the grid."""
    return in_reading_months(readings, window).filter(F.col("export_wh") > 0)


def eligible_readings(readings: DataFrame, status: DataFrame, window: Window) -> DataFrame:
    """Exporting readings whose (month, meter) is a solar-eligible pair (semi join)."""
    r = export_readings(readings, window).withColumn("_month", month_start("read_at"))
    e = solar_eligible(status, window).withColumnRenamed("the_month", "_month")
    return r.join(e, ["_month", "meter_id"], "left_semi").drop("_month").select(*readings.columns)


def export_wh_by_meter_month(readings: DataFrame, window: Window) -> DataFrame:
    """Exported Wh and exporting readings per (the_month, meter_id), all meters.

    The sum is combined within each task before the shuffle, which also tames
    the single large site that holds a big share of all readings.
    """
    return (
        export_readings(readings, window)
        .groupBy(month_start("read_at").alias("the_month"), "meter_id")
        .agg(F.sum("export_wh").alias("export_wh"), F.count(F.lit(1)).alias("readings"))
    )


def meter_month_export(readings: DataFrame, status: DataFrame, window: Window) -> DataFrame:
    """Exported kWh per eligible (the_month, meter_id).

    Readings are summed per meter and month before they meet the eligible
    pairs; eligibility depends only on those two keys, so the result is the
    same and the join sees one row per meter-month instead of every reading.
    The eligible pairs are distinct, so an inner join keeps each meter-month
    once. It is written as an inner join on purpose: the optimizer moves a
    semi join below the aggregate, which would shuffle every reading (and the
    hot site's readings into one task) whenever the pairs are too many to
    broadcast.
    """
    sums = export_wh_by_meter_month(readings, window)
    elig = solar_eligible(status, window)
    return sums.join(elig, ["the_month", "meter_id"]).select(
        "the_month", "meter_id", wh_to_kwh("export_wh").alias("solar_kwh_export")
    )


def undeclared_solar_exporters(readings: DataFrame, status: DataFrame, window: Window) -> DataFrame:
    """Meter-months with exporting readings but no solar eligibility.

    A left join with a null test keeps the aggregate below the join (see
    ``meter_month_export``).
    """
    sums = export_wh_by_meter_month(readings, window)
    elig = solar_eligible(status, window).withColumn("_eligible", F.lit(True))
    return (
        sums.join(elig, ["the_month", "meter_id"], "left")
        .filter(F.col("_eligible").isNull())
        .select("the_month", "meter_id", wh_to_kwh("export_wh").alias("export_kwh"), "readings")
    )


def eligible_time_of_day_export(readings: DataFrame, status: DataFrame, window: Window) -> DataFrame:
    """Eligible exported Wh per (the_month, meter_id, slot), slot being 'HH:mm'.

    Summed per meter, month and time of day before meeting the eligible pairs.
    """
    sums = (
        export_readings(readings, window)
        .groupBy(
            month_start("read_at").alias("the_month"),
            "meter_id",
            # Not date_format, which moves times that the session's zone skips in spring.
            F.format_string("%02d:%02d", F.hour("read_at"), F.minute("read_at")).alias("slot"),
        )
        .agg(F.sum("export_wh").alias("export_wh"))
    )
    return sums.join(solar_eligible(status, window), ["the_month", "meter_id"])

"""Complete interval readings: estimate what is missing or invalid from the nearest like day.

A day runs from after 00:00 to the next 00:00, because readings carry the end of
their interval. Clock changes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wattmap.functions import wall_time_epoch_micros

_MINUTE = 60_000_000
_DAY = 1440 * _MINUTE


def reading_fault() -> Column:
    """Why a reading is invalid, or null if it is valid."""
    return (
        F.when(F.col("export_wh").isNull(), "missing_export").when(F.col("import_wh").isNull(), "missing_import")
        .when(F.col("export_wh") < 0, "negative_export").when(F.col("import_wh") < 0, "negative_import")
    )


def interval_lengths(meter_intervals: DataFrame) -> DataFrame:
    """(meter_id, interval_minutes) of the meters with one listed length that divides a day."""
    return (
        meter_intervals.groupBy("meter_id")
        .agg(F.min("interval_minutes").alias("interval_minutes"), F.max("interval_minutes").alias("_longest"))
        .where((F.col("interval_minutes") == F.col("_longest")) & (F.col("interval_minutes") > 0))
        .where(F.lit(1440) % F.col("interval_minutes") == 0)
        .drop("_longest")
    )


def _wall_time(day: Column, micros: Column) -> Column:
    """The local time some microseconds after a day (counted from 1970) begins."""
    since = F.make_dt_interval(day.cast("int"), secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def complete_readings(current: DataFrame, meter_intervals: DataFrame) -> DataFrame:
    """All valid readings, and an estimate for every other interval on the days that an element has.

    ``current`` has one row per meter, element and interval. An element's days
    are those with a reading, valid or not. A missing interval takes both values
    from the valid reading at the same time of the nearest day, the earlier on a
    tie, and null if there is none. Meters without a usable interval length keep
    their valid readings only. Adds ``read_date`` (the day), ``estimated`` and
    ``source_read_at``.

    Expected intervals and readings meet in one shuffle, by element and time of
    day: each such group has one row per day, however many rows a meter has.
    """
    micros = wall_time_epoch_micros("read_at")
    at = F.pmod(micros - 1, F.lit(_DAY)) + 1
    keys = ["meter_id", "element"]
    placed = current.where(F.col("read_at").isNotNull()).select(
        *keys, ((micros - at) / _DAY).cast("bigint").alias("day"), at.alias("at"), "export_wh", "import_wh", reading_fault().isNull().alias("valid")
    )
    steps = F.sequence(F.lit(1), F.floor(F.lit(1440) / F.col("interval_minutes")))
    expected = placed.select(*keys, "day").distinct().join(interval_lengths(meter_intervals), "meter_id").select(
        *keys, "day", F.explode(F.transform(steps, lambda i: i * F.col("interval_minutes") * _MINUTE)).alias("at")
    )
    value = F.struct("day", "export_wh", "import_wh")
    slots = (
        placed.where("valid").select(*keys, "at", "day", value.alias("value"))
        .unionByName(expected.select(*keys, "at", "day", F.lit(None).cast("struct<day: bigint, export_wh: bigint, import_wh: bigint>").alias("value")))
        .repartition(*keys, "at")
        .groupBy(*keys, "at", "day").agg(F.max("value").alias("value"))
    )
    by_day = W.partitionBy(*keys, "at").orderBy("day")
    before = F.last("value", ignorenulls=True).over(by_day.rowsBetween(W.unboundedPreceding, 0))
    after = F.first("value", ignorenulls=True).over(by_day.rowsBetween(0, W.unboundedFollowing))
    found = slots.select(*keys, "at", "day", F.col("value").isNull().alias("estimated"), before.alias("before"), after.alias("after"))
    later_is_nearer = F.col("before").isNull() | (F.col("after.day") - F.col("day") < F.col("day") - F.col("before.day"))
    source = F.when(later_is_nearer & F.col("after").isNotNull(), F.col("after")).otherwise(F.col("before"))
    return found.withColumn("source", source).select(
        *keys, _wall_time(F.col("day"), F.col("at")).alias("read_at"), "source.export_wh", "source.import_wh", "estimated",
        F.when(F.col("estimated") & F.col("source").isNotNull(), _wall_time(F.col("source.day"), F.col("at"))).alias("source_read_at"),
        F.date_from_unix_date(F.col("day").cast("int")).alias("read_date"),
    )

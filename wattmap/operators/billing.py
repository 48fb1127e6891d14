"""Billing-line operators: windows, billable filters, latest tariff, monthly sums.

A billing line belongs to the month of its ``end_date``; its whole volume goes
to that month. Consumption counts usage lines (category ``100``, units ``KWH``)
that are not part of a reversal and whose time block is not a feed-in block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wattmap.functions import month_start, tariff_code
from wattmap.periods import Window
from wattmap.session import broadcast_if_small

# Billing codes that select energy usage lines.
USAGE_CATEGORY = "100"
ENERGY_UNITS = "KWH"
# Feed-in time blocks: energy sent to the grid, not consumed.
FEED_IN_BLOCKS = ("PFI", "GOP", "GPK")


def in_window(lines: DataFrame, window: Window) -> DataFrame:
    """Lines whose ``end_date`` lies in ``[from_date, to_date]``, both inclusive."""
    return lines.filter(F.col("end_date").between(F.lit(window.from_date), F.lit(window.to_date)))


def in_months(lines: DataFrame, window: Window) -> DataFrame:
    """Lines whose ``end_date`` lies from ``from_date``'s month to ``to_date``'s month."""
    return lines.filter(
        F.col("end_date").between(F.lit(window.first_month), F.lit(window.month_end))
    )


def lines_known_at(lines: DataFrame, at: Column) -> DataFrame:
    """``lines`` as they stood at a time: later ones are gone, and so are references to them.

    A line reversed later was not yet part of a reversal. Only the ids of later
    lines and the lines with a reference meet in the join.
    """
    later = lines.filter(F.col("created_at") > at).select(F.col("line_id").alias("_later")).distinct()
    known = lines.filter(F.col("created_at") <= at)
    referring = known.filter(F.col("reversal_id").isNotNull())
    referring = referring.join(later, referring["reversal_id"] == later["_later"], "left").withColumn(
        "reversal_id", F.when(F.col("_later").isNull(), F.col("reversal_id"))
    )
    return known.filter(F.col("reversal_id").isNull()).unionByName(referring.drop("_later"))


def is_usage(category: str = USAGE_CATEGORY, units: str = ENERGY_UNITS) -> Column:
    return (F.col("category_id") == category) & (F.col("units") == units)


def billable_lines(
    lines: DataFrame, category: str = USAGE_CATEGORY, units: str = ENERGY_UNITS
) -> DataFrame:
    """Usage lines that are not part of a reversal (exact code comparison)."""
    return lines.filter(is_usage(category, units) & F.col("reversal_id").isNull())


def not_feed_in(blocks=FEED_IN_BLOCKS) -> Column:
    """Time block present and not a feed-in block; a null block is excluded."""
    return F.col("time_block").isNotNull() & ~F.col("time_block").isin(*blocks)


def consumption_lines(lines: DataFrame, window: Window, blocks=FEED_IN_BLOCKS) -> DataFrame:
    """Billable lines ending in ``[from_date, last day of to's month]``, feed-in blocks out."""
    return billable_lines(
        lines.filter(
            F.col("end_date").between(F.lit(window.from_date), F.lit(window.month_end))
        )
    ).filter(not_feed_in(blocks))


def _newest_tariff(cands: DataFrame, keys: list[str]) -> DataFrame:
    # max(struct(end_date, tariff)) picks the newest line and, among lines tied
    # on that date, the greatest tariff with nulls lowest. It is an ordinary
    # aggregate, so each task combines its rows before the shuffle and a meter
    # with a huge number of lines costs one row per task.
    return cands.groupBy(*keys).agg(
        F.max(F.struct("end_date", "tariff")).getField("tariff").alias("tariff")
    )


def latest_tariff(lines: DataFrame, window: Window) -> DataFrame:
    """One row per billed meter: the tariff code on its newest billable line.

    Feed-in lines count here (only consumption drops them), so a line excluded
    from kWh can still decide the class.
    """
    cands = billable_lines(in_window(lines, window)).select(
        "meter_id", "end_date", tariff_code("tariff_block").alias("tariff")
    )
    return _newest_tariff(cands, ["meter_id"])


def meter_class(latest: DataFrame, tariff_classes: DataFrame) -> DataFrame:
    """Attach the customer class of each meter's tariff.

    Null-safe on the tariff code; a code listed twice yields two rows. The lookup
    has a fixed size, so it is broadcast after a size check.
    """
    lookup = broadcast_if_small(
        tariff_classes.select(F.col("tariff").alias("_code"), "customer_class")
    )
    return latest.join(lookup, latest["tariff"].eqNullSafe(lookup["_code"]), "left").select(
        "meter_id", "tariff", "customer_class"
    )


def meter_month_kwh(lines: DataFrame, window: Window) -> DataFrame:
    """Summed volume per (the_month, meter_id) over consumption lines."""
    return (
        consumption_lines(lines, window)
        .groupBy(month_start("end_date").alias("the_month"), "meter_id")
        .agg(F.sum("volume").alias("kwh"))
    )


def tariff_history(lines: DataFrame, window: Window) -> DataFrame:
    """Tariff per meter and month, chosen as the latest tariff within the month.

    ``changed`` compares with the meter's previous month that has a row; the
    window runs over at most one row per month of one meter.
    """
    cands = billable_lines(in_months(lines, window)).select(
        "meter_id",
        month_start("end_date").alias("the_month"),
        "end_date",
        tariff_code("tariff_block").alias("tariff"),
    )
    monthly = _newest_tariff(cands, ["meter_id", "the_month"])
    w = W.partitionBy("meter_id").orderBy("the_month")
    prev_month = F.lag("the_month").over(w)
    prev_tariff = F.lag("tariff").over(w)
    return monthly.select(
        "meter_id",
        "the_month",
        "tariff",
        F.when(prev_month.isNull(), F.lit(None).cast("boolean"))
        .otherwise(~prev_tariff.eqNullSafe(F.col("tariff")))
        .alias("changed"),
    )


def consumption_by_tariff(lines: DataFrame, window: Window) -> DataFrame:
    """kWh, line count and distinct meters per month and the line's own tariff code."""
    return (
        consumption_lines(lines, window)
        .groupBy(month_start("end_date").alias("the_month"), tariff_code("tariff_block").alias("tariff"))
        .agg(
            F.sum("volume").alias("kwh"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("meter_id").alias("meters"),
        )
    )


def billing_net_reconciliation(lines: DataFrame, window: Window) -> DataFrame:
    """Net of all usage lines (reversals included) against billable kWh per meter-month."""
    usage = lines.filter(
        F.col("end_date").between(F.lit(window.from_date), F.lit(window.month_end))
        & is_usage()
        & not_feed_in()
    )
    reversed_ = F.col("reversal_id").isNotNull()
    return usage.groupBy(month_start("end_date").alias("the_month"), "meter_id").agg(
        F.sum("volume").alias("net_kwh"),
        F.sum(F.when(~reversed_, F.col("volume"))).alias("billable_kwh"),
        F.count(F.when(reversed_, F.lit(1))).alias("reversed_lines"),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def late_billing_lines(lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Lines per billed month, how many arrived more than ``late_days`` after the period."""
    delay = F.datediff(utc_date("created_at"), F.col("end_date"))
    return (
        lines.filter(F.col("end_date").isNotNull())
        .groupBy(month_start("end_date").alias("the_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(delay > late_days, F.lit(1))).alias("late_lines"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )


LINE_VALUE_COLUMNS = [
    "invoice_id",
    "meter_id",
    "start_date",
    "end_date",
    "volume",
    "units",
    "category_id",
    "time_block",
    "tariff_block",
    "reversal_id",
    "created_at",
]


def duplicate_billing_loads(lines: DataFrame) -> DataFrame:
    """Lines equal to another in every column but ``line_id``: (line_id, kept_line_id).

    Copies are grouped with an aggregate (combined per task before the shuffle,
    so one huge group of copies never lands whole in one task), then the lines
    are joined back to the groups that have copies.
    """
    groups = (
        lines.groupBy(*LINE_VALUE_COLUMNS)
        .agg(F.min("line_id").alias("kept_line_id"), F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in LINE_VALUE_COLUMNS], "kept_line_id")
    cond = reduce(
        lambda a, b: a & b, [lines[c].eqNullSafe(g[f"_g_{c}"]) for c in LINE_VALUE_COLUMNS]
    )
    return (
        lines.join(g, cond, "inner")
        .filter(F.col("line_id") != F.col("kept_line_id"))
        .select("line_id", "kept_line_id")
    )


def unpaired_reversals(lines: DataFrame) -> DataFrame:
    """Reversal references that are missing, one-sided or point at the line itself."""
    refs = lines.filter(F.col("reversal_id").isNotNull()).select("line_id", "reversal_id")
    target = lines.select(
        F.col("line_id").alias("_target_id"), F.col("reversal_id").alias("_target_ref")
    )
    j = refs.join(target, refs["reversal_id"] == target["_target_id"], "left")
    reason = (
        F.when(F.col("reversal_id") == F.col("line_id"), F.lit("self"))
        .when(F.col("_target_id").isNull(), F.lit("missing"))
        .when(~F.col("_target_ref").eqNullSafe(F.col("line_id")), F.lit("not_mutual"))
    )
    return (
        j.select("line_id", "reversal_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def tariff_codes(lines: DataFrame) -> DataFrame:
    """Distinct non-null tariff blocks with their tariff code."""
    return (
        lines.select("tariff_block")
        .filter(F.col("tariff_block").isNotNull())
        .distinct()
        .select("tariff_block", tariff_code("tariff_block").alias("tariff"))
    )


def monthly_slices(lines: DataFrame, window: Window, month_col: str | None = None) -> DataFrame:
    """Union of one scan per reporting month, each tagged with ``the_month``.

    Each slice is its own filtered scan, so every partition holds one month.
    On a table partitioned by ``month_col`` the slice filter prunes to that
    month's files; otherwise the ``end_date`` range is pushed to the scan.
    """
    slices = []
    for m in window.months():
        if month_col is not None:
            s = lines.filter(F.col(month_col) == F.lit(m))
        else:
            s = lines.filter(F.col("end_date").between(F.lit(m), F.last_day(F.lit(m))))
        slices.append(s.withColumn("the_month", F.lit(m).cast("date")))
    return reduce(lambda a, b: a.unionByName(b), slices)


def usage_across_periods(lines: DataFrame, window: Window) -> DataFrame:
    """Per meter: volume of lines ending in the period, their part used before it, and what later lines hold of it.

    Columns: meter_id, reported_kwh, carried_in_kwh, carried_out_kwh. The period
    ends with ``to_date``'s month. A line's volume is spread evenly over its days;
    without a usable start it falls on its last day. Parts are rounded per line
    to three decimals. Feed-in and reversed lines don't count, and a meter whose
    lines neither end in the period nor have days in it is left out.
    """
    first, last = F.lit(window.from_date), F.lit(window.month_end)
    start = F.when(F.col("start_date") <= F.col("end_date"), F.col("start_date")).otherwise(F.col("end_date"))
    volume = F.coalesce("volume", F.lit(0).cast("decimal(18,3)"))
    days = F.datediff(F.col("end_date"), F.col("_start")) + 1

    def part(n_days: Column) -> Column:
        return F.round(volume * n_days / days, 3).cast("decimal(18,3)")

    ends_inside = F.col("end_date") <= last
    before = F.greatest(F.datediff(first, F.col("_start")), F.lit(0))
    inside = F.datediff(last, F.greatest("_start", first)) + 1
    kwh = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,3)")
    return (
        billable_lines(lines).where(not_feed_in()).where(F.col("end_date") >= first)
        .withColumn("_start", start).where(ends_inside | (F.col("_start") <= last))
        .groupBy("meter_id").agg(
            kwh(F.when(ends_inside, volume)).alias("reported_kwh"),
            kwh(F.when(ends_inside, part(before))).alias("carried_in_kwh"),
            kwh(F.when(~ends_inside, part(inside))).alias("carried_out_kwh"),
        )
    )

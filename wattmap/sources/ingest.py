"""Ingest jobs: read raw extracts with declared schemas, quarantine bad rows, land tables.

Each job splits its input into valid rows and a quarantine that keeps the row
unchanged with a ``reason``. Both land as committed versions below ``out_dir``
(see ``wattmap.sinks.commits``). A rerun lands the rows of new files only; if a
file has changed or is gone, everything is landed again and replaces the old
contents, so rows are never doubled. The output of each job is the landed table
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmap import schemas
from wattmap.functions import month_start
from wattmap.operators.quality import malformed_features
from wattmap.plans.layers import LGA, POSTCODE, Layer, features
from wattmap.session import in_ranges, job_dir
from wattmap.sinks.commits import CommitLog
from wattmap.sources.arrivals import arrivals
from wattmap.sources.tables import read_table

# Additions after which a table is written anew, so that its files don't get ever more and smaller.
MAX_ADDITIONS = 32


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """First failed check's label, or null when the row is valid."""
    expr = None
    for ok, label in checks:
        expr = F.when(~ok, F.lit(label)) if expr is None else expr.when(~ok, F.lit(label))
    return expr


def land(
    spark: SparkSession,
    df: DataFrame,
    checks: list[tuple[Column, str]],
    out_dir: str,
    partition_by: list[str] | None = None,
    schema=None,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Split the rows of ``df``'s new files by ``checks``, add them to table and quarantine, return the table.

    ``spread_by`` deals the valid rows out in ranges of these columns, so that
    a partition gets few files and a large one several tasks.
    """
    log = CommitLog(spark, out_dir)
    new = arrivals(log, df)
    if new.files:
        anew = new.restart or len(log.versions("table")) >= MAX_ADDITIONS
        tagged = (df if anew else new.rows).withColumn("_reason", _reason(checks))
        valid = tagged.filter(F.col("_reason").isNull()).drop("_reason")
        bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
        if spread_by:
            valid = in_ranges(valid, *spread_by)
        parts = {"quarantine": log.store(bad), "table": log.store(valid, partition_by)}
        log.commit_all({"files": new.files} | (parts if anew else {k: log.extended(k, v) for k, v in parts.items()}))
    return log.read("table", schema)


def _out(spark, name, data_dir, out_dir):
    return out_dir or job_dir(spark, name, data_dir)


def ingest_billing_lines(spark, data_dir, out_dir=None) -> DataFrame:
    """Land billing lines partitioned by billed month; keyless or inverted periods quarantined."""
    lines = read_table(spark, data_dir, "billing_lines").withColumn(
        "the_month", month_start("end_date")
    )
    checks = [
        (F.col("line_id").isNotNull(), "missing_line_id"),
        (F.col("meter_id").isNotNull(), "missing_meter_id"),
        (F.col("end_date").isNotNull(), "missing_end_date"),
        (F.col("start_date").isNull() | (F.col("start_date") <= F.col("end_date")), "start_after_end"),
    ]
    out = land(
        spark, lines, checks, _out(spark, "ingest_billing_lines", data_dir, out_dir), ["the_month"],
        spread_by=["the_month", "meter_id", "line_id"],
    )
    return out.select(*schemas.BILLING_LINES.fieldNames(), "the_month")


def ingest_interval_readings(spark, data_dir, out_dir=None) -> DataFrame:
    """Land readings partitioned by local read date; keyless or negative readings quarantined.

    A busy day, and a single site's day, is spread over several tasks while
    each day still gets few files.
    """
    r = read_table(spark, data_dir, "interval_readings").withColumn(
        "read_date", F.to_date("read_at")
    )
    checks = [
        (F.col("meter_id").isNotNull(), "missing_meter_id"),
        (F.col("element").isNotNull(), "missing_element"),
        (F.col("read_at").isNotNull(), "missing_read_at"),
        (F.col("export_wh").isNull() | (F.col("export_wh") >= 0), "negative_export"),
        (F.col("import_wh").isNull() | (F.col("import_wh") >= 0), "negative_import"),
    ]
    out = land(
        spark, r, checks, _out(spark, "ingest_interval_readings", data_dir, out_dir), ["read_date"],
        spread_by=["read_date", "meter_id", "element", "read_at"],
    )
    return out.select(*schemas.INTERVAL_READINGS.fieldNames(), "read_date")


def ingest_meter_status(spark, data_dir, out_dir=None) -> DataFrame:
    """Land the status history; rows without a start or ending before they start quarantined."""
    s = read_table(spark, data_dir, "meter_status")
    checks = [
        (F.col("meter_id").isNotNull(), "missing_meter_id"),
        (F.col("valid_from").isNotNull(), "missing_valid_from"),
        (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")), "ends_before_start"),
    ]
    return land(
        spark, s, checks, _out(spark, "ingest_meter_status", data_dir, out_dir), schema=schemas.METER_STATUS
    )


def ingest_meter_locations(spark, data_dir, out_dir=None) -> DataFrame:
    """Land location versions; missing, non-finite, out-of-range or (0, 0) points quarantined."""
    loc = read_table(spark, data_dir, "meter_locations")
    lat, lon = F.col("lat"), F.col("lon")
    inf = F.lit(float("inf"))

    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != inf)

    checks = [
        (finite(lat) & finite(lon), "missing_or_not_finite"),
        (lat.between(-90.0, 90.0), "latitude_out_of_range"),
        (lon.between(-180.0, 180.0), "longitude_out_of_range"),
        (~((lat == 0.0) & (lon == 0.0)), "null_island"),
    ]
    return land(
        spark, loc, checks, _out(spark, "ingest_meter_locations", data_dir, out_dir),
        schema=schemas.METER_LOCATIONS,
    )


def ingest_tariff_classes(spark, data_dir, out_dir=None) -> DataFrame:
    """Land the tariff lookup exactly as it is: no filter, no deduplication."""
    t = read_table(spark, data_dir, "tariff_classes")
    log = CommitLog(spark, _out(spark, "ingest_tariff_classes", data_dir, out_dir))
    log.write(t, "table")
    return log.read("table", schemas.TARIFF_CLASSES)


def load_boundaries(spark, data_dir, layer: Layer, out_dir=None) -> DataFrame:
    """Land one boundary layer as (feature_id, area, rings), listing malformed rings.

    Features with a short or unclosed ring stay in the table and are also
    listed in the quarantine by ``feature_id``.
    """
    feats = features(read_table(spark, data_dir, layer.table), layer)
    log = CommitLog(spark, _out(spark, f"load_{layer.name}_boundaries", data_dir, out_dir))
    log.write(malformed_features(feats), "quarantine")
    log.write(feats, "table")
    return log.read("table", schemas.FEATURES)


def load_lga_boundaries(spark, data_dir, out_dir=None) -> DataFrame:
    """Land the LGA layer with the LGA name as the area label."""
    return load_boundaries(spark, data_dir, LGA, out_dir)


def load_postcode_boundaries(spark, data_dir, out_dir=None) -> DataFrame:
    """Land the postal area layer with the four-character postcode as the area label."""
    return load_boundaries(spark, data_dir, POSTCODE, out_dir)

"""Land what the reports need from the operational systems, and report from it.

The inputs live in four systems: billing, the tariff lookup, meter locations
and metering. A reader gives each table by name, from Parquet files or from a
database over JDBC; the same operators as in the reports reduce them, so that
only meter-months and lookups are landed. Filters on dates and codes reach
either source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmap.operators import billing, locations, solar
from wattmap.periods import Window
from wattmap.plans import reports
from wattmap.plans.layers import Layer, features
from wattmap.plans.standing import meter_area_map, standing_rows
from wattmap.session import job_dir
from wattmap.sinks.commits import CommitLog
from wattmap.sources.tables import read_table

Reader = Callable[[str], DataFrame]


def jdbc_reader(spark: SparkSession, urls: dict[str, str], properties: dict[str, str] | None = None) -> Reader:
    """Read tables from databases; ``urls`` names the database of each table."""
    return lambda table: spark.read.jdbc(urls[table], table, properties=properties or {})


def extracts(read: Reader, window: Window) -> dict[str, DataFrame]:
    """The reduced inputs of the area reports, by name."""
    lines = read("billing_lines")
    return {
        "meter_month_kwh": billing.meter_month_kwh(lines, window),
        "latest_tariff": billing.latest_tariff(lines, window),
        "tariff_classes": read("tariff_classes"),
        "current_locations": locations.current_locations(read("meter_locations")),
        "meter_month_export": solar.meter_month_export(read("interval_readings"), read("meter_status"), window),
    }


def land_extracts(log: CommitLog, read: Reader, window: Window) -> dict[str, DataFrame]:
    """Store every extract, commit all of them at once, and read them back."""
    versions = {name: log.store(rows) for name, rows in extracts(read, window).items()}
    log.commit_all(versions)
    return {name: log.read(name) for name in versions}


def area_reports(landed: dict[str, DataFrame], boundaries: DataFrame, layer: Layer) -> tuple[DataFrame, DataFrame]:
    """Consumption and solar report of one layer from landed extracts."""
    standing = standing_rows(landed["latest_tariff"], landed["tariff_classes"], landed["current_locations"])
    areas = meter_area_map(standing, features(boundaries, layer), layer.label)
    return (
        reports.area_consumption(landed["meter_month_kwh"], areas, layer.label),
        reports.area_solar(landed["meter_month_export"], areas, layer.label),
    )


def database_source_extract(
    spark: SparkSession, data_dir: str, from_date=None, to_date=None, out_dir: str | None = None, read: Reader | None = None
) -> DataFrame:
    """Land the extracts of a reporting window; one row per extract with its row count.

    Reads the folder's Parquet tables unless another reader is given.
    """
    w = Window.of(from_date, to_date)
    log = CommitLog(spark, out_dir or job_dir(spark, "database_source_extract", data_dir, w))
    landed = land_extracts(log, read or (lambda table: read_table(spark, data_dir, table)), w)
    counts = [rows.agg(F.lit(name).alias("extract"), F.count("*").alias("rows")) for name, rows in landed.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

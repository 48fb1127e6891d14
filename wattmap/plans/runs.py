"""Report runs that write files, and restartable incremental jobs.

* ``lga_report_run`` / ``postcode_report_run`` / ``all_reports_run`` write the
  named CSV reports for one period and return the rows read back.
* ``monthly_backfill_reports`` rebuilds the LGA reports month by month into
  committed month partitions and skips finished months on restart.
* ``incremental_meter_month_kwh`` keeps meter-month consumption current as
  billing lines arrive, recomputing only the months new lines touch.
* ``readings_upsert`` merges arriving readings into one current version per
  meter element and interval.

Outputs go below a folder of the cluster's shared ``spark.checkpoint.dir``
unless ``out_dir`` is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from wattmap import schemas
from wattmap.functions import month_start
from wattmap.operators import billing, solar
from wattmap.periods import Window
from wattmap.plans import reports
from wattmap.plans.layers import LGA, POSTCODE, Layer, features
from wattmap.plans.standing import meter_area_map, standing_data
from wattmap.session import in_ranges, job_dir, materialize, scratch_dir
from wattmap.sinks.commits import CommitLog
from wattmap.sinks.csv_report import EXACT_CSV, write_named_csv
from wattmap.sources.arrivals import arrivals, fingerprint
from wattmap.sources.tables import Tables


def _report_schema(layer: Layer, kind: str, pooled: bool) -> StructType:
    fields = [StructField("the_month", DateType()), StructField(layer.label, StringType())]
    if kind == "consumption":
        fields += [StructField("customer_class", StringType()), StructField("kwh", DecimalType(38, 3))]
    else:
        fields += [StructField("solar_kwh_export", DecimalType(38, 3))]
    fields.append(StructField("nmi_count", LongType()))
    if pooled:
        fields.append(StructField("small", BooleanType()))
    return StructType(fields)


def _layer_reports(kwh: DataFrame, export: DataFrame, areas: DataFrame, layer: Layer, pool: bool):
    cons = reports.area_consumption(kwh, areas, layer.label)
    sol = reports.area_solar(export, areas, layer.label)
    return pooled(cons, sol, layer) if pool else (cons, sol)


def pooled(cons: DataFrame, sol: DataFrame, layer: Layer) -> tuple[DataFrame, DataFrame]:
    """Both reports of one layer with their small cells pooled."""
    return (
        reports.pool_small_cells(cons, layer.label, "kwh", ["customer_class"]),
        reports.pool_small_cells(sol, layer.label, "solar_kwh_export", []),
    )


def _write_layer(spark, out_dir, layer, window, cons, sol, pool) -> DataFrame:
    f, t = window.compact()
    order_c = ["the_month", layer.label, "customer_class"]
    order_s = ["the_month", layer.label]
    c_path = write_named_csv(cons, out_dir, f"{layer.name}_consumption_kwh_{f}_{t}.csv", order_c)
    s_path = write_named_csv(sol, out_dir, f"{layer.name}_solar_kwh_{f}_{t}.csv", order_s)
    c = spark.read.schema(_report_schema(layer, "consumption", pool)).options(**EXACT_CSV).csv(c_path)
    s = spark.read.schema(_report_schema(layer, "solar", pool)).options(**EXACT_CSV).csv(s_path)
    return _both_reports(c, s, layer)


def _both_reports(cons: DataFrame, sol: DataFrame, layer: Layer) -> DataFrame:
    """Consumption and solar rows of one layer in one table."""
    return cons.select(
        F.lit("consumption").alias("report"),
        "the_month",
        layer.label,
        "customer_class",
        F.col("kwh").alias("energy_kwh"),
        "nmi_count",
    ).unionByName(
        sol.select(
            F.lit("solar").alias("report"),
            "the_month",
            layer.label,
            F.lit(None).cast("string").alias("customer_class"),
            F.col("solar_kwh_export").alias("energy_kwh"),
            "nmi_count",
        )
    )


def shared_facts(spark: SparkSession, t: Tables, w: Window, scratch: str):
    """Standing data and meter-month facts, computed once and materialised."""
    standing = materialize(
        standing_data(t.billing_lines, t.tariff_classes, t.meter_locations, w), f"{scratch}/standing"
    )
    kwh = materialize(billing.meter_month_kwh(t.billing_lines, w), f"{scratch}/meter_month_kwh")
    export = materialize(
        solar.meter_month_export(t.interval_readings, t.meter_status, w), f"{scratch}/meter_month_export"
    )
    return standing, kwh, export


def report_run(spark, data_dir, layer: Layer, from_date=None, to_date=None, pool=False, out_dir=None):
    """Write one layer's consumption and solar CSV reports; return their rows read back."""
    w = Window.of(from_date, to_date)  # refuses from >= to before anything is read
    t = Tables(spark, data_dir)
    out_dir = out_dir or job_dir(spark, f"{layer.name}_report_run", data_dir)
    with scratch_dir(spark, f"{layer.name}_report_run") as scratch:
        standing, kwh, export = shared_facts(spark, t, w, scratch)
        areas = materialize(
            meter_area_map(standing, features(getattr(t, layer.table), layer), layer.label),
            f"{scratch}/meter_areas",
        )
        cons, sol = _layer_reports(kwh, export, areas, layer, pool)
        return _write_layer(spark, out_dir, layer, w, cons, sol, pool)


def lga_report_run(spark, data_dir, from_date=None, to_date=None, pool=False, out_dir=None):
    """Write lga_consumption_kwh_FROM_TO.csv and lga_solar_kwh_FROM_TO.csv."""
    return report_run(spark, data_dir, LGA, from_date, to_date, pool, out_dir)


def postcode_report_run(spark, data_dir, from_date=None, to_date=None, pool=False, out_dir=None):
    """Write postcode_consumption_kwh_FROM_TO.csv and postcode_solar_kwh_FROM_TO.csv."""
    return report_run(spark, data_dir, POSTCODE, from_date, to_date, pool, out_dir)


def all_reports_run(spark, data_dir, from_date=None, to_date=None, pool=False, out_dir=None):
    """Write all four reports; both layers share one computation of standing data and facts."""
    w = Window.of(from_date, to_date)
    t = Tables(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "all_reports_run", data_dir)
    return write_all_reports(spark, t, w, pool, out_dir)


def write_all_reports(spark, t: Tables, w: Window, pool: bool, out_dir: str, one_area: bool = False) -> DataFrame:
    """All four report files from the tables of ``t``; returns their rows read back.

    With ``one_area``, a point counts in one feature of each layer only.
    """
    out = []
    with scratch_dir(spark, "all_reports_run") as scratch:
        standing, kwh, export = shared_facts(spark, t, w, scratch)
        for layer in (LGA, POSTCODE):
            areas = materialize(
                meter_area_map(standing, features(getattr(t, layer.table), layer), layer.label, one_area=one_area),
                f"{scratch}/meter_areas_{layer.name}",
            )
            cons, sol = _layer_reports(kwh, export, areas, layer, pool)
            out.append(write_layer(spark, out_dir, layer, w, cons, sol, pool))
    return out[0].unionByName(out[1])


def write_layer(spark, out_dir, layer: Layer, w: Window, cons, sol, pool: bool) -> DataFrame:
    """Both files of one layer; returns their rows under column names that all layers share."""
    return _named_alike(_write_layer(spark, out_dir, layer, w, cons, sol, pool), layer)


def _named_alike(rows: DataFrame, layer: Layer) -> DataFrame:
    return rows.select(
        F.lit(layer.name).alias("layer"), "report", "the_month", F.col(layer.label).alias("area"), "customer_class",
        "energy_kwh", "nmi_count",
    )


def area_figures(spark, t: Tables, w: Window, scratch: str, layers: Iterable[Layer]) -> DataFrame:
    """The rows of all reports without writing files; facts are kept in ``scratch``."""
    standing, kwh, export = shared_facts(spark, t, w, scratch)
    rows = []
    for layer in layers:
        areas = meter_area_map(standing, features(getattr(t, layer.table), layer), layer.label)
        cons, sol = _layer_reports(kwh, export, materialize(areas, f"{scratch}/{layer.name}"), layer, False)
        rows.append(_named_alike(_both_reports(cons, sol, layer), layer))
    return reduce(DataFrame.unionByName, rows)


def _month_window(w: Window, m: dt.date) -> Window:
    """The part of ``w`` that falls in month ``m`` (billing facts start at ``from_date``)."""
    start = max(w.from_date, m)
    end = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return Window(start, end) if start < end else Window(start, start)


def monthly_backfill_reports(spark, data_dir, from_date=None, to_date=None, pool=False, out_dir=None):
    """Rebuild the LGA reports one month partition at a time, restartably.

    Meter areas are computed once for the whole window and committed, so every
    month uses the same map. A month is committed only after both of its
    report partitions are written; a restart skips committed months.
    """
    w = Window.of(from_date, to_date)
    t = Tables(spark, data_dir)
    inputs = (t.billing_lines, t.tariff_classes, t.meter_locations, t.lga_boundaries, t.meter_status, t.interval_readings)
    log = CommitLog(
        spark, out_dir or job_dir(spark, "monthly_backfill_reports", data_dir, w, pool, fingerprint(*inputs))
    )
    areas = log.read("meter_areas")
    if areas is None:
        standing = standing_data(t.billing_lines, t.tariff_classes, t.meter_locations, w)
        log.write(meter_area_map(standing, features(t.lga_boundaries, LGA), LGA.label), "meter_areas")
        areas = log.read("meter_areas")
    done = log.commits()
    for m in w.months():
        key = f"month-{m.isoformat()}"
        if key in done:
            continue
        mw = _month_window(w, m)
        kwh = billing.meter_month_kwh(t.billing_lines, mw).filter(F.col("the_month") == F.lit(m))
        export = solar.meter_month_export(t.interval_readings, t.meter_status, mw)
        cons, sol = _layer_reports(kwh, export, areas, LGA, pool)
        rows = _both_reports(cons, sol, LGA)
        log.write(rows, key, partition_by=["report"])
    commits = log.commits()
    parts = [
        spark.read.parquet(log.data_path(commits[f"month-{m.isoformat()}"]))
        for m in w.months()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("report", "the_month", LGA.label, "customer_class", "energy_kwh", "nmi_count")


_MMK_SCHEMA = StructType(
    [
        StructField("the_month", DateType()),
        StructField("meter_id", StringType()),
        StructField("kwh", DecimalType(28, 3)),
    ]
)


def incremental_meter_month_kwh(spark, data_dir, from_date=None, to_date=None, out_dir=None):
    """Keep meter-month consumption current as files of billing lines arrive.

    Each run takes the files not yet recorded, finds the billed months their
    lines touch and recomputes only those months from all lines received so
    far; a late line therefore changes its own month. Results and record are
    committed together, so a restart redoes an unfinished run.
    """
    w = Window.of(from_date, to_date)
    lines = Tables(spark, data_dir).billing_lines
    log = CommitLog(spark, out_dir or job_dir(spark, "incremental_meter_month_kwh", data_dir, w))
    new = arrivals(log, lines)
    if new.files:
        # The touched months are bounded by the window, not by the data.
        touched = w.months() if new.restart else [
            r[0] for r in billing.consumption_lines(new.rows, w).select(month_start("end_date")).distinct().collect()
        ]
        commits = {"files": new.files}
        if touched:
            received = lines.where(F.col("end_date").between(F.lit(min(touched)), F.last_day(F.lit(max(touched)))))
            rows = billing.meter_month_kwh(received, w).where(F.col("the_month").isin(touched))
            commits |= dict.fromkeys([f"month-{m.isoformat()}" for m in touched], log.store(rows, ["the_month"]))
        log.commit_all(commits)
    out = _newest_partitions(log, "month", "the_month", _MMK_SCHEMA)
    return out.select("the_month", "meter_id", "kwh")


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per (meter_id, element, read_at): greatest loaded_at, then values.

    An aggregate, so it combines rows within each task before the shuffle.
    """
    keys = ["meter_id", "element", "read_at"]
    best = F.max(F.struct("loaded_at", "export_wh", "import_wh", "quality")).alias("_v")
    return rows.groupBy(*keys).agg(best).select(*keys, "_v.export_wh", "_v.import_wh", "_v.quality", "_v.loaded_at")


# Day under which readings without a time are stored.
_NO_DAY = dt.date(1900, 1, 1)


def readings_upsert(spark, data_dir, out_dir=None) -> DataFrame:
    """Merge arriving readings into one current version per meter element and interval.

    Each run merges the files not yet recorded into the read dates they touch:
    the stored rows of those days and the new rows are reduced to the newest
    version per key and committed, with the record, as the new version of each
    day. The merge is a maximum, so merging a file twice changes nothing.
    """
    readings = Tables(spark, data_dir).interval_readings
    log = CommitLog(spark, out_dir or job_dir(spark, "readings_upsert", data_dir))
    schema = StructType([*schemas.INTERVAL_READINGS.fields, StructField("read_date", DateType())])
    day = F.coalesce(F.to_date("read_at"), F.lit(_NO_DAY))
    new = arrivals(log, readings)
    if new.files:
        days = {r[0] for r in new.rows.select(day).distinct().collect()}
        rows = new.rows
        if new.restart:
            days |= {dt.date.fromisoformat(k[len("day-"):]) for k in log.commits() if k.startswith("day-")}
        else:
            stored = _newest_partitions(log, "day", "read_date", schema, days)
            rows = stored.drop("read_date").unionByName(rows)
        merged = newest_versions(rows).withColumn("read_date", day)
        version = log.store(in_ranges(merged, "read_date", "meter_id", "element", "read_at"), ["read_date"])
        log.commit_all({"files": new.files} | dict.fromkeys([f"day-{d.isoformat()}" for d in days], version))
    return _newest_partitions(log, "day", "read_date", schema).select(*schemas.INTERVAL_READINGS.fieldNames())


def _newest_partitions(log: CommitLog, key: str, column: str, schema: StructType, only: set[dt.date] | None = None) -> DataFrame:
    """Rows of every date of ``column`` from the version committed last under ``<key>-<date>``."""
    by_version: dict[str, list[dt.date]] = {}
    for k, v in log.commits().items():
        if k.startswith(f"{key}-") and (only is None or dt.date.fromisoformat(k[len(key) + 1 :]) in only):
            by_version.setdefault(v, []).append(dt.date.fromisoformat(k[len(key) + 1 :]))
    out = log.spark.createDataFrame([], schema)
    for v, dates in by_version.items():
        out = out.unionByName(log.spark.read.schema(schema).parquet(log.data_path(v)).where(F.col(column).isin(dates)))
    return out

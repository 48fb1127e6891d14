"""Reports from stored inputs: landed tables, dated extracts, council statements, control totals.

* ``landed_reports_run`` lands every raw table once and reports from the
  partitions of the period.
* ``extract_reports_run`` reports from a dated set of extracts, which can be
  used again when published figures must be rebuilt.
* ``council_statements_run`` writes one file per local government area.
* ``report_control_totals`` reconciles the reports with the energy of their meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmap.periods import Window
from wattmap.plans import reports
from wattmap.plans.layers import LAYERS, LGA, Layer, features
from wattmap.plans.runs import pooled, shared_facts, write_all_reports, write_layer
from wattmap.plans.standing import meter_area_map
from wattmap.session import job_dir, materialize, scratch_dir
from wattmap.sinks.commits import CommitLog
from wattmap.sinks.csv_report import EXACT_CSV
from wattmap.sources import extract, ingest
from wattmap.sources.tables import Tables, read_table

ENERGY = "decimal(38,3)"
_STATEMENT = (
    "report string, lga_name string, customer_class string, energy_kwh decimal(38,3), meters bigint, small boolean"
)


class LandedTables(Tables):
    """The input tables as the ingest jobs land them; lines and readings of one period only.

    The rows of new raw files are landed first. The period's range on the
    partition column lets scans skip all other months and days.
    """

    def __init__(self, spark: SparkSession, data_dir: str, window: Window):
        super().__init__(spark, data_dir)
        self.window = window

    def _read(self, name: str) -> DataFrame:
        return getattr(ingest, f"ingest_{name}")(self.spark, self.data_dir)

    @property
    def billing_lines(self) -> DataFrame:
        months = F.col("the_month").between(F.lit(self.window.first_month), F.lit(self.window.last_month))
        return self._read("billing_lines").where(months).drop("the_month")

    @property
    def interval_readings(self) -> DataFrame:
        days = F.col("read_date").between(F.lit(self.window.first_month), F.lit(self.window.month_end))
        return self._read("interval_readings").where(days).drop("read_date")

    def _layer(self, layer: Layer) -> DataFrame:
        return getattr(ingest, f"load_{layer.table}")(self.spark, self.data_dir).withColumnRenamed("area", layer.label)

    @property
    def lga_boundaries(self) -> DataFrame:
        return self._layer(LAYERS["lga"])

    @property
    def postcode_boundaries(self) -> DataFrame:
        return self._layer(LAYERS["postcode"])


def landed_reports_run(spark, data_dir, from_date=None, to_date=None, pool=False, out_dir=None) -> DataFrame:
    """Land the raw tables where that is due, then write all four reports from them."""
    w = Window.of(from_date, to_date)
    out_dir = out_dir or job_dir(spark, "landed_reports_run", data_dir)
    return write_all_reports(spark, LandedTables(spark, data_dir, w), w, pool, out_dir)


def extract_reports_run(
    spark, data_dir, from_date=None, to_date=None, pool=False, reuse=False, out_dir=None
) -> DataFrame:
    """Write all four reports from the period's extracts, taken anew or, with ``reuse``, as stored earlier."""
    w = Window.of(from_date, to_date)
    out_dir = out_dir or job_dir(spark, "extract_reports_run", data_dir)
    f, t = w.compact()
    log = CommitLog(spark, f"{out_dir}/extracts/{f}_{t}")
    if reuse:
        landed = {name: log.read(name) for name in log.commits()}
        if not landed:
            raise LookupError(f"no extracts are stored for {w.from_date} to {w.to_date}")
    else:
        landed = extract.land_extracts(log, lambda table: read_table(spark, data_dir, table), w)
    out = []
    for layer in LAYERS.values():
        cons, sol = extract.area_reports(landed, read_table(spark, data_dir, layer.table), layer)
        if pool:
            cons, sol = pooled(cons, sol, layer)
        out.append(write_layer(spark, out_dir, layer, w, cons, sol, pool))
    return out[0].unionByName(out[1])


def council_statements(kwh: DataFrame, export: DataFrame, areas: DataFrame, min_meters: int = reports.MIN_METERS) -> DataFrame:
    """Energy and distinct meters of a whole period per LGA and class, and solar export per LGA.

    Classes with few meters are pooled within their area. Energy is summed per
    meter first, so that every later step sees one row per meter and class.
    """
    located = areas.where(F.col(LGA.label).isNotNull())
    cell = [LGA.label, "customer_class"]

    def totals(by_meter: DataFrame, keys: list[str]) -> DataFrame:
        return by_meter.groupBy(*keys).agg(
            F.coalesce(F.sum("energy_kwh"), F.lit(0)).cast(ENERGY).alias("energy_kwh"),
            F.count_distinct("meter_id").alias("meters"),
        )

    billed = kwh.join(located.where("customer_class is not null"), "meter_id").groupBy(*cell, "meter_id").agg(
        F.sum("kwh").alias("energy_kwh")
    )
    few = totals(billed, cell).where(F.col("meters") < min_meters).select(*cell, F.lit(True).alias("_few"))
    label = F.when(F.col("_few"), F.lit(reports.POOL_LABEL)).otherwise(F.col("customer_class"))
    consumption = totals(billed.join(few, cell, "left").withColumn("customer_class", label), cell)
    exported = export.join(located.select("meter_id", LGA.label), "meter_id").withColumnRenamed("solar_kwh_export", "energy_kwh")
    solar = totals(exported, [LGA.label]).withColumn("customer_class", F.lit(None).cast("string"))
    return (
        consumption.withColumn("report", F.lit("consumption"))
        .unionByName(solar.withColumn("report", F.lit("solar")))
        .select("report", *cell, "energy_kwh", "meters", (F.col("meters") < min_meters).alias("small"))
    )


def council_statements_run(spark, data_dir, from_date=None, to_date=None, out_dir=None) -> DataFrame:
    """Write one CSV file per LGA for the period; returns the rows of all files read back.

    Each file lies in a folder named for the area: its letters and digits, then
    a digest that tells areas apart whatever their names hold. The files of a
    run become current together and replace those of an earlier run.
    """
    w = Window.of(from_date, to_date)
    t = Tables(spark, data_dir)
    log = CommitLog(spark, out_dir or job_dir(spark, "council_statements_run", data_dir, w))
    with scratch_dir(spark, "council_statements_run") as scratch:
        standing, kwh, export = shared_facts(spark, t, w, scratch)
        areas = materialize(meter_area_map(standing, features(t.lga_boundaries, LGA), LGA.label), f"{scratch}/areas")
        folder = F.concat_ws(
            "-", F.substring(F.regexp_replace(LGA.label, "[^A-Za-z0-9]+", "_"), 1, 60), F.substring(F.sha2(LGA.label, 256), 1, 16)
        )
        version = log.new_version()
        council_statements(kwh, export, areas).withColumn("council", folder).repartition("council").sortWithinPartitions(
            "council", "report", "customer_class"
        ).write.partitionBy("council").options(**EXACT_CSV).csv(log.data_path(version))
    log.commit("statements", version)
    rows = spark.read.schema(f"{_STATEMENT}, council string").options(**EXACT_CSV).csv(log.data_path(version))
    return rows.drop("council")


def control_totals(facts: DataFrame, entries: DataFrame, report: DataFrame) -> DataFrame:
    """Energy per month that a report should hold, lost, counted repeatedly and held.

    ``facts`` holds (the_month, meter_id, energy), ``entries`` one row for each
    time that a meter enters the report, ``report`` (the_month, energy).
    """
    energy = F.coalesce("energy", F.lit(0)).cast(ENERGY)
    times = entries.groupBy("meter_id").agg(F.count(F.lit(1)).alias("times"))
    lost = F.col("times").isNull()
    per_month = facts.join(times, "meter_id", "left").groupBy("the_month").agg(
        F.sum(energy).alias("source_kwh"),
        F.sum(F.when(lost, energy)).alias("lost_kwh"),
        F.count(F.when(lost, 1)).alias("lost_meters"),
        F.sum(F.when(F.col("times") > 1, energy * (F.col("times") - 1))).alias("repeated_kwh"),
    )
    reported = report.groupBy("the_month").agg(F.sum("energy").alias("reported_kwh"))
    kwh = lambda name: F.coalesce(name, F.lit(0)).cast(ENERGY).alias(name)
    return per_month.join(reported, "the_month", "left").select(
        "the_month", kwh("source_kwh"), kwh("lost_kwh"), "lost_meters", kwh("repeated_kwh"), kwh("reported_kwh")
    )


def report_control_totals(spark, data_dir, from_date=None, to_date=None) -> DataFrame:
    """Control totals of all four area reports by month."""
    w = Window.of(from_date, to_date)
    t = Tables(spark, data_dir)
    out = None
    with scratch_dir(spark, "report_control_totals") as scratch:
        standing, kwh, export = shared_facts(spark, t, w, scratch)
        kwh, export = kwh.withColumnRenamed("kwh", "energy"), export.withColumnRenamed("solar_kwh_export", "energy")
        for layer in LAYERS.values():
            areas = materialize(
                meter_area_map(standing, features(getattr(t, layer.table), layer), layer.label), f"{scratch}/{layer.name}"
            )
            located = areas.where(F.col(layer.label).isNotNull())
            cons = reports.area_consumption(kwh.withColumnRenamed("energy", "kwh"), areas, layer.label)
            sol = reports.area_solar(export.withColumnRenamed("energy", "solar_kwh_export"), areas, layer.label)
            for name, facts, entries, report in (
                ("consumption", kwh, located.where("customer_class is not null"), cons.withColumnRenamed("kwh", "energy")),
                ("solar", export, located, sol.withColumnRenamed("solar_kwh_export", "energy")),
            ):
                rows = control_totals(facts, entries, report).select(
                    F.lit(layer.name).alias("layer"), F.lit(name).alias("report"), "*"
                )
                out = rows if out is None else out.unionByName(rows)
        return out.checkpoint()  # a few rows a month, kept beyond the scratch folder

"""Jobs that repair the source data before it is reported.

* ``completed_readings_run`` fills gaps in the interval readings.
* ``cleaned_reports_run`` reports from tables in which every meter, bill and
  reading counts once, beside the figures reported from the tables as they are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattmap.functions import finite_point
from wattmap.operators import billing, completion, locations, solar
from wattmap.periods import Window
from wattmap.plans.layers import LAYERS
from wattmap.plans.runs import area_figures, newest_versions, readings_upsert, write_all_reports
from wattmap.session import in_ranges, job_dir, scratch_dir
from wattmap.sinks.commits import CommitLog
from wattmap.sources.tables import Tables, read_table

_COMPLETED = ["meter_id", "element", "read_at", "export_wh", "import_wh", "estimated", "source_read_at"]


def completed_readings_run(spark, data_dir, out_dir=None) -> DataFrame:
    """Land the current readings with their gaps estimated, partitioned by day; returns the landed table.

    Invalid readings go to a quarantine with a reason. A rerun replaces both.
    """
    current = readings_upsert(spark, data_dir)
    log = CommitLog(spark, out_dir or job_dir(spark, "completed_readings_run", data_dir))
    faulty = current.withColumn("reason", completion.reading_fault()).where(F.col("reason").isNotNull())
    complete = completion.complete_readings(current, read_table(spark, data_dir, "meter_intervals"))
    complete = in_ranges(complete, "read_date", "meter_id", "element", "read_at")
    log.commit_all({"quarantine": log.store(faulty), "table": log.store(complete, ["read_date"])})
    return log.read("table").select(*_COMPLETED)


_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def same_text(table: DataFrame, keep_case: tuple[str, ...] = ()) -> DataFrame:
    """All text without outer spaces and, but for ``keep_case``, in capitals (A-Z)."""
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]
    trimmed = {c: F.trim(F.col(c)) for c in texts}
    return table.withColumns({c: t if c in keep_case else F.translate(t, _LOWER, _UPPER) for c, t in trimmed.items()})


class RepairedTables(Tables):
    """The input tables with one spelling of each text, and one class, location, bill and reading where there were several."""

    def _read(self, name: str) -> DataFrame:
        table = super()._read(name)
        return table if name.endswith("_boundaries") else same_text(table, ("customer_class",))

    @cached_property
    def _copied_lines(self) -> DataFrame:
        return billing.duplicate_billing_loads(super().billing_lines).select("line_id").checkpoint()

    @property
    def billing_lines(self) -> DataFrame:
        return super().billing_lines.join(self._copied_lines, "line_id", "left_anti")

    @property
    def interval_readings(self) -> DataFrame:
        return newest_versions(super().interval_readings)

    @property
    def tariff_classes(self) -> DataFrame:
        return super().tariff_classes.groupBy("tariff").agg(F.min("customer_class").alias("customer_class"))

    @property
    def meter_locations(self) -> DataFrame:
        """The newest usable one of each meter's current locations."""
        usable = locations.current_rows(super().meter_locations).where(finite_point("lon", "lat"))
        newest = F.max(F.struct("effective_from", "lat", "lon", "substation_id", "expires_on", "current_flag"))
        return usable.groupBy("meter_id").agg(newest.alias("_l")).select("meter_id", "_l.*")

    @property
    def meter_status(self) -> DataFrame:
        installed = F.when(F.col("solar_installed") == solar.SOLAR_INSTALLED.upper(), solar.SOLAR_INSTALLED)
        return super().meter_status.withColumn("solar_installed", installed.otherwise(F.col("solar_installed")))


def cleaned_reports_run(spark: SparkSession, data_dir: str, from_date=None, to_date=None, out_dir=None) -> DataFrame:
    """Write all four area reports from repaired tables; returns them beside the reports as they are today.

    A point that lies in several features of a layer counts in the first one, by
    ``feature_id``, so every meter counts once. A row that one side lacks is 0 there.
    """
    w = Window.of(from_date, to_date)
    out_dir = out_dir or job_dir(spark, "cleaned_reports_run", data_dir)
    corrected = write_all_reports(spark, RepairedTables(spark, data_dir), w, False, out_dir, one_area=True)
    keys = ["layer", "report", "the_month", "area", "customer_class"]
    with scratch_dir(spark, "cleaned_reports_run") as scratch:
        today = area_figures(spark, Tables(spark, data_dir), w, scratch, LAYERS.values())
        both = (
            today.withColumn("_corrected", F.lit(False)).unionByName(corrected.withColumn("_corrected", F.lit(True)))
            .groupBy(*keys).pivot("_corrected", [False, True]).agg(F.sum("energy_kwh").alias("kwh"), F.sum("nmi_count").alias("count"))
        )
        figure = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind)
        return both.select(
            *keys, figure("false_kwh", "decimal(38,3)").alias("reported_kwh"), figure("true_kwh", "decimal(38,3)").alias("corrected_kwh"),
            figure("false_count", "bigint").alias("reported_count"), figure("true_count", "bigint").alias("corrected_count"),
        ).checkpoint()

"""Streaming jobs over arriving readings and billing lines.

Each job takes a streaming DataFrame (for example ``spark.readStream`` over a
landing folder), keeps its state in a checkpoint below ``out_dir`` and runs
with ``availableNow``: it processes everything that has arrived, in as many
micro-batches as the source allows, and stops. Run it again later and it
resumes from its checkpoint without loss or double counting.

Aggregates use update mode: the rows a micro-batch changes are committed per
batch id (``wattmap.sinks.commits``), and the current table is the newest
committed row per key; every few batches it is compacted into a snapshot so
reads stay bounded. A re-executed batch commits the same rows again, so
replays are harmless. Groups are keyed by the reading's own month, so a late
row updates the month it belongs to; there is no watermark on that key, and
state stays bounded by meters x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmap.functions import month_start, wall_time_epoch_micros, wh_to_kwh
from wattmap.operators import billing, solar
from wattmap.operators.billing import utc_date
from wattmap.periods import Window
from wattmap.plans import reports
from wattmap.sinks.commits import CommitLog

LATE_READING_MICROS = 7 * 86_400_000_000
HOUR_MICROS = 3_600_000_000


def _run(stream: DataFrame, out_dir: str, on_batch, mode: str = "update") -> None:
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


COMPACT_EVERY = 10  # micro-batches between snapshots of the current table


def _current(spark: SparkSession, log: CommitLog, keys: list[str], value_cols: list[str]):
    """Current table: newest row per key over the latest snapshot and later batches.

    Snapshots bound the work: a read touches one snapshot and at most
    ``COMPACT_EVERY`` batch deltas, however long the stream has run.
    """
    commits = log.commits()
    snaps = sorted(int(k[len("snapshot-"):]) for k in commits if k.startswith("snapshot-"))
    last = snaps[-1] if snaps else -1
    paths = [
        log.data_path(v)
        for k, v in commits.items()
        if k.startswith("batch-") and int(k[len("batch-"):]) > last
    ]
    if last >= 0:
        paths.append(log.data_path(commits[f"snapshot-{last:012d}"]))
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    newest = F.max_by(F.struct(*value_cols), F.col("_batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(newest, F.max("_batch_id").alias("_batch_id")).select(
        *keys, *[f"_v.{c}" for c in value_cols], "_batch_id"
    )


def _commit_batch(spark, log: CommitLog, df: DataFrame, batch_id: int, keys, value_cols) -> None:
    """Commit a micro-batch's changed rows; every ``COMPACT_EVERY`` batches, a snapshot."""
    log.write(df.withColumn("_batch_id", F.lit(batch_id)), f"batch-{batch_id:012d}")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        log.write(_current(spark, log, keys, value_cols), f"snapshot-{batch_id:012d}")


def _aggregate_to_table(spark, stream_agg: DataFrame, out_dir: str, keys, value_cols, schema):
    log = CommitLog(spark, out_dir)

    def on_batch(df: DataFrame, batch_id: int):
        _commit_batch(spark, log, df, batch_id, keys, value_cols)

    _run(stream_agg, out_dir, on_batch)
    table = _current(spark, log, keys, value_cols)
    return table.drop("_batch_id") if table is not None else spark.createDataFrame([], schema)


def meter_month_export_stream(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Running exported kWh and exporting readings per meter and month, all meters."""
    agg = (
        readings.filter(F.col("export_wh") > 0)
        .groupBy(month_start("read_at").alias("the_month"), "meter_id")
        .agg(F.sum("export_wh").alias("_wh"), F.count(F.lit(1)).alias("readings"))
        .select("the_month", "meter_id", wh_to_kwh("_wh").alias("export_kwh"), "readings")
    )
    schema = "the_month date, meter_id string, export_kwh decimal(38,3), readings bigint"
    return _aggregate_to_table(
        spark, agg, out_dir, ["the_month", "meter_id"], ["export_kwh", "readings"], schema
    )


def billing_month_kwh_stream(
    spark: SparkSession, lines: DataFrame, window: Window, out_dir: str
) -> DataFrame:
    """Meter-month consumption maintained from billing lines as they arrive."""
    agg = (
        billing.consumption_lines(lines, window)
        .groupBy(month_start("end_date").alias("the_month"), "meter_id")
        .agg(F.sum("volume").alias("kwh"))
    )
    schema = "the_month date, meter_id string, kwh decimal(28,3)"
    return _aggregate_to_table(spark, agg, out_dir, ["the_month", "meter_id"], ["kwh"], schema)


def late_readings_stream(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Rows, rows arriving over a week late, and the longest delay per reading month.

    ``read_at`` is local wall time; the delay reads it as UTC so the figure
    does not depend on the session time zone.
    """
    with_delay = readings.withColumn(
        "_delay", F.unix_micros("loaded_at") - wall_time_epoch_micros("read_at")
    )
    agg = with_delay.groupBy(month_start("read_at").alias("the_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > LATE_READING_MICROS, F.lit(1))).alias("late_rows"),
        # div truncates toward zero: whole hours of delay
        F.max(F.expr(f"_delay div {HOUR_MICROS}")).alias("max_delay_hours"),
    )
    schema = "the_month date, n_rows bigint, late_rows bigint, max_delay_hours bigint"
    return _aggregate_to_table(
        spark, agg, out_dir, ["the_month"], ["n_rows", "late_rows", "max_delay_hours"], schema
    )


def unseen_rows(rows: DataFrame, before: DataFrame | None) -> DataFrame:
    """The distinct rows that are not among those ``before``, null equal to null, found in one shuffle."""
    marked = rows.withColumn("_seen", F.lit(False))
    if before is not None:
        marked = marked.unionByName(before.withColumn("_seen", F.lit(True)))
    return marked.groupBy(*rows.columns).agg(F.max("_seen").alias("_seen")).where(~F.col("_seen")).select(*rows.columns)


def distinct_readings_stream(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Emit each reading once: exact repeats (all seven columns equal) are dropped.

    Repeats of a row share its ``loaded_at``, so a micro-batch is compared only
    with the rows emitted before for the load dates it holds, however late it
    arrives. Batches are committed by their id: one that runs again after a
    stop replaces its own rows.
    """
    cols, log = readings.columns, CommitLog(spark, out_dir)
    load_date = F.coalesce(utc_date("loaded_at"), F.lit("1900-01-01").cast("date"))  # stands for no load time

    def emitted(but: str = "") -> DataFrame | None:
        paths = [log.data_path(v) for k, v in log.commits().items() if k != but]
        return spark.read.parquet(*paths) if paths else None

    def on_batch(df: DataFrame, batch_id: int):
        key = f"batch-{batch_id:012d}"
        rows, before = df.withColumn("load_date", load_date), emitted(key)
        if before is not None:
            dates = [r[0] for r in df.select(load_date).distinct().collect()]
            before = before.filter(F.col("load_date").isin(dates))
        rows = unseen_rows(rows, before)
        # Files that hold few load dates each are skipped by the filter above.
        log.write(rows.repartitionByRange("load_date", "meter_id").sortWithinPartitions("load_date"), key)

    _run(readings, out_dir, on_batch, "append")
    out = emitted()
    return spark.createDataFrame([], readings.schema) if out is None else out.select(*cols)


def lga_solar_report_stream(
    spark: SparkSession,
    readings: DataFrame,
    eligible: DataFrame,
    meter_areas: DataFrame,
    label: str,
    window: Window,
    out_dir: str,
) -> DataFrame:
    """Area solar report kept current while readings stream in.

    The stream keeps exported Wh per (month, meter) for readings in the
    window. After every micro-batch the changed meter-months are committed
    and the report is recomputed from the current meter-month table, the
    eligible pairs and the meter areas (both read once at start), then
    committed as the latest report.
    """
    log = CommitLog(spark, out_dir)
    agg = (
        solar.export_readings(readings, window)
        .groupBy(month_start("read_at").alias("the_month"), "meter_id")
        .agg(F.sum("export_wh").alias("export_wh"))
    )

    keys, values = ["the_month", "meter_id"], ["export_wh"]

    def report_now() -> DataFrame | None:
        sums = _current(spark, log, keys, values)
        if sums is None:
            return None
        mme = sums.join(eligible, ["the_month", "meter_id"]).select(
            "the_month", "meter_id", wh_to_kwh("export_wh").alias("solar_kwh_export")
        )
        return reports.area_solar(mme, meter_areas, label)

    def on_batch(df: DataFrame, batch_id: int):
        _commit_batch(spark, log, df, batch_id, keys, values)
        rep = report_now()
        if rep is not None:
            log.write(rep, "report")

    _run(agg, out_dir, on_batch)
    rep = log.read("report")
    if rep is None:
        return spark.createDataFrame(
            [], f"the_month date, {label} string, solar_kwh_export decimal(38,3), nmi_count bigint"
        )
    return rep

"""Report runs, restartable jobs and ingest: outputs, reruns and restarts."""

from __future__ import annotations

import glob
import os

import duckdb
from pyspark.sql import functions as F

from tests.conftest import bag, data_dir
from wattmap.plans import jobs, runs
from wattmap.sinks.commits import CommitLog
from wattmap.sources import ingest

ODD = data_dir("odd")


def test_lga_report_run_writes_two_named_files_and_reruns_in_place(spark, scratch):
    out = runs.lga_report_run(spark, ODD, out_dir=scratch)
    files = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/*.csv"))
    assert files == ["lga_consumption_kwh_20220701_20230630.csv", "lga_solar_kwh_20220701_20230630.csv"]
    header = open(f"{scratch}/lga_consumption_kwh_20220701_20230630.csv").readline().strip()
    assert header == "the_month,lga_name,customer_class,kwh,nmi_count"
    cons = jobs.lga_consumption_report(spark, ODD)
    sol = jobs.lga_solar_report(spark, ODD)
    expected = bag(
        [("consumption", r[0], r[1], r[2], r[3], r[4]) for r in cons.collect()]
        + [("solar", r[0], r[1], None, r[2], r[3]) for r in sol.collect()]
    )
    assert bag(out.collect()) == expected
    again = runs.lga_report_run(spark, ODD, out_dir=scratch)
    assert bag(again.collect()) == expected
    assert len(glob.glob(f"{scratch}/*.csv")) == 2


def test_report_rows_are_sorted(spark, scratch):
    runs.postcode_report_run(spark, ODD, out_dir=scratch)
    lines = open(f"{scratch}/postcode_consumption_kwh_20220701_20230630.csv").read().splitlines()[1:]
    keys = [tuple(line.split(",")[:3]) for line in lines]
    assert keys == sorted(keys)
    assert all(len(k[1]) == 4 for k in keys)


def test_pooled_run_keeps_totals(spark, scratch):
    plain = runs.lga_report_run(spark, ODD, out_dir=f"{scratch}/plain")
    pooled = runs.lga_report_run(spark, ODD, pool=True, out_dir=f"{scratch}/pooled")

    def totals(df):
        return bag(df.groupBy("report", "the_month", "customer_class").agg(
            F.sum("energy_kwh"), F.sum("nmi_count")).collect())

    assert totals(plain) == totals(pooled)
    assert pooled.filter((F.col("lga_name") != "Other") & (F.col("nmi_count") < 10)).count() == 0


def test_all_reports_run_equals_each_layer_run(spark, scratch):
    allr = runs.all_reports_run(spark, ODD, out_dir=f"{scratch}/all")
    lga = runs.lga_report_run(spark, ODD, out_dir=f"{scratch}/lga")
    got = allr.filter("layer = 'lga'").drop("layer").withColumnRenamed("area", "lga_name")
    assert bag(got.collect()) == bag(lga.collect())
    assert len(glob.glob(f"{scratch}/all/*.csv")) == 4


def test_backfill_equals_reports_and_skips_done_months(spark, scratch):
    full = runs.monthly_backfill_reports(spark, ODD, out_dir=scratch)
    expected = runs.lga_report_run(spark, ODD, out_dir=f"{scratch}/run")
    assert bag(full.collect()) == bag(expected.collect())
    log = CommitLog(spark, scratch)
    before = log.commits()
    again = runs.monthly_backfill_reports(spark, ODD, out_dir=scratch)
    assert log.commits() == before
    assert bag(again.collect()) == bag(expected.collect())


def test_backfill_restart_after_a_stop_finishes_only_missing_months(spark, scratch, monkeypatch):
    real = runs._month_window
    calls = []

    def stop_after_four(w, m):
        calls.append(m)
        if len(calls) > 4:
            raise RuntimeError("stopped")  # simulated crash in the fifth month
        return real(w, m)

    monkeypatch.setattr(runs, "_month_window", stop_after_four)
    try:
        runs.monthly_backfill_reports(spark, ODD, out_dir=scratch)
    except RuntimeError:
        pass
    log = CommitLog(spark, scratch)
    first = {k: v for k, v in log.commits().items() if k.startswith("month-")}
    assert len(first) == 4
    monkeypatch.setattr(runs, "_month_window", real)
    full = runs.monthly_backfill_reports(spark, ODD, out_dir=scratch)
    after = log.commits()
    assert all(after[k] == v for k, v in first.items())
    assert len([k for k in after if k.startswith("month-")]) == 12
    expected = runs.lga_report_run(spark, ODD, out_dir=f"{scratch}/run")
    assert bag(full.collect()) == bag(expected.collect())


def test_incremental_kwh_equals_batch_and_is_restartable(spark, scratch):
    got = runs.incremental_meter_month_kwh(spark, ODD, out_dir=scratch)
    expected = jobs.meter_month_kwh(spark, ODD)
    assert bag(got.collect()) == bag(expected.collect())
    again = runs.incremental_meter_month_kwh(spark, ODD, out_dir=scratch)
    assert bag(again.collect()) == bag(expected.collect())


def test_readings_upsert_keeps_newest_version(spark, scratch):
    got = runs.readings_upsert(spark, ODD, out_dir=scratch)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    expected = con.execute(f"""
        SELECT meter_id, element, read_at, export_wh, import_wh, quality, loaded_at FROM (
          SELECT *, row_number() OVER (PARTITION BY meter_id, element, read_at
              ORDER BY loaded_at DESC, export_wh DESC NULLS LAST, import_wh DESC NULLS LAST,
                       quality DESC NULLS LAST) AS rn
          FROM read_parquet('{ODD}/interval_readings.parquet')) WHERE rn = 1""").fetchall()
    assert bag(got.collect()) == bag(expected)
    again = runs.readings_upsert(spark, ODD, out_dir=scratch)
    assert bag(again.collect()) == bag(expected)


def test_ingest_quarantines_and_reruns_without_doubling(spark, scratch):
    first = ingest.ingest_interval_readings(spark, ODD, out_dir=scratch)
    n = first.count()
    second = ingest.ingest_interval_readings(spark, ODD, out_dir=scratch)
    assert second.count() == n
    quarantine = CommitLog(spark, scratch).read("quarantine")
    raw = spark.read.parquet(f"{ODD}/interval_readings.parquet").count()
    assert n + quarantine.count() == raw
    assert quarantine.filter("reason IS NULL").count() == 0
    assert first.filter("export_wh < 0 OR import_wh < 0").count() == 0


def test_ingest_billing_is_month_partitioned(spark, scratch):
    out = ingest.ingest_billing_lines(spark, ODD, out_dir=scratch)
    assert out.filter(F.col("the_month") != F.trunc("end_date", "MM")).count() == 0
    assert glob.glob(f"{scratch}/data/*/the_month=2022-07-01")


def test_ingest_locations_rejects_unusable_points(spark, scratch):
    out = ingest.ingest_meter_locations(spark, ODD, out_dir=scratch)
    bad = out.filter("lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR (lat = 0 AND lon = 0)")
    assert bad.count() == 0


def test_monthly_scan_returns_every_line_of_the_months_once(spark, scratch):
    from wattmap.sources.monthly import monthly_scan_billing

    scan = monthly_scan_billing(spark, ODD, out_dir=scratch)
    raw = spark.read.parquet(f"{ODD}/billing_lines.parquet").filter(
        "end_date BETWEEN DATE '2022-07-01' AND DATE '2023-06-30'"
    )
    assert bag(scan.select("line_id", "meter_id", "end_date").collect()) == bag(
        raw.select("line_id", "meter_id", "end_date").collect()
    )
    per_partition = scan.groupBy(F.spark_partition_id()).agg(F.countDistinct("the_month").alias("m"))
    assert per_partition.agg(F.max("m")).first()[0] == 1


def test_state_folder_follows_parameters_and_not_files(spark, scratch):
    from wattmap.session import job_dir

    a = job_dir(spark, "readings_upsert", scratch)
    spark.range(1).write.parquet(f"{scratch}/new.parquet")
    assert job_dir(spark, "readings_upsert", scratch) == a
    assert job_dir(spark, "readings_upsert", scratch, "2022-07-01") != a


def test_ingest_reasons_on_hand_built_rows(spark, scratch):
    from tests.builders import D, T, line, location, reading, status, tables

    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 31), 1, start=D(2022, 7, 1)),
                 line("M1", D(2022, 7, 31), 1, start=D(2022, 8, 1)),
                 line(None, D(2022, 7, 31), 1)],
        readings=[reading("M1", T(2022, 7, 1, 12), -1), reading("M1", T(2022, 7, 1, 12), None, imp=None),
                  reading("M1", T(2022, 7, 1, 13), 3, imp=-2)],
        statuses=[status("M1", D(2022, 1, 1), D(2021, 1, 1)), status("M1", D(2022, 1, 1), None)],
        locations=[location("M1", 0.0, 0.0), location("M2", float("nan"), 1.0), location("M3", -37.5, 200.0),
                   location("M4", -37.5, 144.5)],
    )
    data = f"{scratch}/tables"
    for name in ("billing_lines", "interval_readings", "meter_status", "meter_locations"):
        getattr(t, name).write.parquet(f"{data}/{name}.parquet")

    def reasons(job, out):
        job(spark, data, out_dir=out)
        return sorted(r["reason"] for r in CommitLog(spark, out).read("quarantine").collect())

    assert reasons(ingest.ingest_billing_lines, f"{scratch}/b") == ["missing_meter_id", "start_after_end"]
    assert reasons(ingest.ingest_interval_readings, f"{scratch}/r") == ["negative_export", "negative_import"]
    assert reasons(ingest.ingest_meter_status, f"{scratch}/s") == ["ends_before_start"]
    assert reasons(ingest.ingest_meter_locations, f"{scratch}/l") == [
        "longitude_out_of_range", "missing_or_not_finite", "null_island"]

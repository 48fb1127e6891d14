"""Rows that arrive between runs, impossible status ranges and other inputs that once lost or bent rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt


from tests.builders import D, T, lga, line, location, poa, reading, square, status, tables
from tests.conftest import bag, data_dir
from wattmap import schemas
from wattmap.operators import profiles, quality, solar
from wattmap.periods import Window
from wattmap.plans import jobs, runs
from wattmap.plans.layers import LGA
from wattmap.sinks.commits import CommitLog
from wattmap.sinks.csv_report import write_named_csv
from wattmap.sources import extract
from wattmap.sources.tables import read_table
from wattmap.streaming import jobs as streaming

ODD = data_dir("odd")


def arrive(spark, folder, mode="append", **rows):
    """Add files with the given rows to a folder of tables."""
    made = tables(spark, **rows)
    names = {"billing": "billing_lines", "readings": "interval_readings", "statuses": "meter_status", "locations": "meter_locations",
             "tariffs": "tariff_classes", "lgas": "lga_boundaries", "poas": "postcode_boundaries"}
    for key in rows:
        getattr(made, names[key]).coalesce(1).write.mode(mode).parquet(f"{folder}/{names[key]}.parquet")


def test_upsert_merges_rows_of_a_load_date_that_was_merged_before(spark, scratch):
    data, out = f"{scratch}/in", f"{scratch}/out"
    at, loaded = T(2022, 7, 1, 12), T(2022, 7, 2, 1)
    arrive(spark, data, readings=[reading("M1", at, 5, loaded=loaded), reading("M9", None, 5, loaded=loaded)])
    assert runs.readings_upsert(spark, data, out_dir=out).count() == 2
    arrive(spark, data, readings=[reading("M2", at, 7, loaded=loaded), reading("M1", at, 9, loaded=loaded)])
    for _ in range(2):
        got = {r["meter_id"]: r["export_wh"] for r in runs.readings_upsert(spark, data, out_dir=out).collect()}
        assert got == {"M1": 9, "M2": 7, "M9": 5}
    versions = CommitLog(spark, out).commits()
    runs.readings_upsert(spark, data, out_dir=out)
    assert CommitLog(spark, out).commits() == versions


def test_new_files_are_merged_without_reading_old_ones(spark, scratch):
    from wattmap.sources.arrivals import arrivals

    data, log = f"{scratch}/in", CommitLog(spark, f"{scratch}/out")
    arrive(spark, data, readings=[reading("M1", T(2022, 7, 1, 12), 5)])
    log.commit("files", arrivals(log, read_table(spark, data, "interval_readings")).files)
    arrive(spark, data, readings=[reading("M2", T(2022, 7, 1, 12), 5)])
    new = arrivals(log, read_table(spark, data, "interval_readings"))
    assert not new.restart and [r["meter_id"] for r in new.rows.collect()] == ["M2"]
    assert new.rows.select("_metadata.file_path").distinct().count() == 1


def test_incremental_kwh_adds_lines_created_later_on_one_day(spark, scratch):
    data, out = f"{scratch}/in", f"{scratch}/out"
    arrive(spark, data, billing=[line("M1", D(2022, 7, 31), 5, line_id=1, created=T(2022, 8, 1, 1))])
    assert [r["kwh"] for r in runs.incremental_meter_month_kwh(spark, data, out_dir=out).collect()] == [5]
    arrive(spark, data, billing=[line("M1", D(2022, 7, 31), 7, line_id=2, created=T(2022, 8, 1, 9))])
    assert [r["kwh"] for r in runs.incremental_meter_month_kwh(spark, data, out_dir=out).collect()] == [12]
    arrive(spark, data, "overwrite", billing=[line("M1", D(2022, 9, 30), 3, line_id=3)])
    got = runs.incremental_meter_month_kwh(spark, data, out_dir=out).collect()
    assert [(r["the_month"], r["kwh"]) for r in got] == [(D(2022, 9, 1), 3)]


def test_distinct_stream_keeps_a_reading_loaded_long_before_the_others(spark, scratch):
    for day in (10, 20, 28, 1):
        rows = [reading(f"M{day}", T(2022, 7, 1, 12), 5, loaded=T(2022, 8, day))] * 2
        tables(spark, readings=rows).interval_readings.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(schemas.INTERVAL_READINGS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    assert streaming.distinct_readings_stream(spark, stream, f"{scratch}/out").count() == 4


def test_ranges_that_end_before_they_start(spark):
    t = tables(spark, statuses=[
        status("M1", D(2022, 8, 10), D(2022, 7, 20)),
        status("M2", D(2022, 1, 1), D(2022, 3, 1)), status("M2", D(2022, 2, 1), D(2022, 4, 1)), status("M2", D(2022, 6, 1), D(2022, 5, 1)),
        status("M3", D(2022, 1, 1), D(2022, 12, 1)), status("M3", D(2022, 6, 1), D(2022, 5, 1)),
        status("M4", D(2022, 6, 1), D(2022, 5, 1)), status("M4", D(2022, 5, 20), D(2022, 5, 21)),
    ])
    assert "M1" not in {r["meter_id"] for r in solar.solar_eligible(t.meter_status, Window.of()).collect()}
    first = solar.first_solar_month(t.meter_status, D(2022, 1, 1), D(2023, 6, 1))
    assert "M1" not in {r["meter_id"] for r in first.collect()}
    overlaps = {r["meter_id"]: (r["n_rows"], r["overlaps"]) for r in quality.overlapping_status_ranges(t.meter_status).collect()}
    assert overlaps == {"M2": (3, 1), "M3": (2, 1)}


def test_time_of_day_ignores_the_session_zone(spark):
    t = tables(spark, readings=[reading("M1", T(2022, 10, 2, 2, 30), 5)], statuses=[status("M1", D(2022, 1, 1), D(2023, 12, 1))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Melbourne")
    try:
        rows = solar.eligible_time_of_day_export(t.interval_readings, t.meter_status, Window.of()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["slot"] for r in rows] == ["02:30"]


def test_csv_keeps_outer_spaces(spark, scratch):
    path = write_named_csv(spark.createDataFrame([(" Alpha ", 1)], "name string, n int"), scratch, "r.csv", ["name"])
    assert spark.read.option("header", True).csv(path).first()["name"] == " Alpha "


def test_clusters_of_equal_profiles_are_not_empty(spark):
    def shape(i):
        return [1.0 if j == i else 0.0 for j in range(profiles.SLOTS)]

    for kinds in (1, 3):
        rows = [(f"M{i:02d}", shape(i % kinds)) for i in range(12)]
        found = profiles.kmeans_fixed_point(spark.createDataFrame(rows, "meter_id string, profile array<double>"), 8).collect()
        members = {}
        for r in found:
            members.setdefault(r["cluster"], set()).add(int(r["meter_id"][1:]) % kinds)
        assert len(found) == 12 and sorted(members) == list(range(8)) and all(len(m) == 1 for m in members.values())


def test_reports_from_landed_extracts(spark, scratch):
    log = CommitLog(spark, scratch)
    landed = extract.land_extracts(log, lambda table: read_table(spark, ODD, table), Window.of())
    consumption, export = extract.area_reports(landed, read_table(spark, ODD, "lga_boundaries"), LGA)
    assert bag(consumption.collect()) == bag(jobs.lga_consumption_report(spark, ODD).collect())
    assert bag(export.collect()) == bag(jobs.lga_solar_report(spark, ODD).collect())


def test_monthly_classes_of_postcodes_and_exporters_without_a_bill(spark, scratch):
    noon = dt.datetime(2022, 7, 5, 12)
    arrive(
        spark, scratch,
        billing=[line("M1", D(2022, 7, 31), 5, tariff="T1_A", line_id=1), line("M1", D(2022, 8, 31), 6, tariff="T2_A", line_id=2)],
        tariffs=[("T1", "Residential"), ("T2", "Commercial")],
        locations=[location("M1", 0.5, 0.5), location("M2", 0.5, 0.5), location("M2", 0.6, 0.6), location("M3", 5.0, 5.0)],
        lgas=[lga(1, "Alpha", [square(0.0, 0.0, 1.0)]), lga(2, "Alpha", [square(0.0, 0.0, 2.0)])], poas=[poa(1, "0810", [square(0.0, 0.0, 1.0)])],
        readings=[reading(m, noon, 1500) for m in ("M1", "M2", "M3")],
        statuses=[status(m, D(2022, 1, 1), D(2023, 12, 1)) for m in ("M1", "M2", "M3")],
    )
    found = jobs.postcode_consumption_by_monthly_class(spark, scratch).orderBy("the_month").collect()
    assert [(r["poa_code"], r["customer_class"], int(r["kwh"]), r["nmi_count"]) for r in found] == [
        ("0810", "Residential", 5, 1), ("0810", "Commercial", 6, 1)]
    found = jobs.lga_unbilled_exporters(spark, scratch).collect()
    assert [(r["lga_name"], r["meter_id"], float(r["solar_kwh_export"])) for r in found] == [("Alpha", "M2", 1.5)]

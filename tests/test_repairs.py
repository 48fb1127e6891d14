"""Landing of new files, exact report files, completed readings, and checks before publishing, on small tables."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tests.builders import line, lga, location, poa, reading, square, status, tables
from tests.conftest import bag, data_dir
from wattmap import schemas
from wattmap.operators import completion
from wattmap.plans import archives, publication, repairs, runs
from wattmap.plans.layers import LAYERS
from wattmap.sinks.commits import CommitLog
from wattmap.sources import ingest, monthly

T, D = dt.datetime, dt.date
#: Made-up names that break careless text files.
NAMES = ['Two\nlines "quoted"', "Back\\slash, comma", " outer ", "end\\", "", '"', "Zoë\t ", "a\r\nb"]


def _folder(spark, root, **changes):
    """The odd tables in a folder of their own, with some of them replaced."""
    for name in schemas.TABLES:
        table = changes.get(name)
        table = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet") if table is None else table
        table.write.parquet(f"{root}/{name}.parquet")
    return root


def test_month_slices_show_lines_of_new_files(spark, scratch):
    rows = lambda ids, **more: tables(spark, [line("m", D(2022, 8, i), 1, line_id=i, **more) for i in ids]).billing_lines
    path, out = f"{scratch}/in/billing_lines.parquet", f"{scratch}/out"
    found = lambda: sorted(r["line_id"] for r in monthly.monthly_scan_billing(spark, f"{scratch}/in", out_dir=out).collect())
    rows(range(1, 11)).write.parquet(path)
    assert found() == [*range(1, 11)]
    rows(range(11, 16), start=D(2022, 9, 1)).write.mode("append").parquet(path)  # these begin after they end
    assert found() == [*range(1, 16)] == found()
    log = CommitLog(spark, out)
    assert len(log.versions("table")) == 2 and log.read("quarantine").count() == 5
    rows([3]).write.mode("overwrite").parquet(path)
    assert found() == [3] and len(log.versions("table")) == 1


def test_many_additions_are_written_anew(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "MAX_ADDITIONS", 2)
    path = f"{scratch}/in/meter_status.parquet"
    for i in range(4):
        tables(spark, statuses=[status(f"m{i}", D(2022, 1, 1), None)]).meter_status.write.mode("append").parquet(path)
        assert ingest.ingest_meter_status(spark, f"{scratch}/in", f"{scratch}/out").count() == i + 1
        assert len(CommitLog(spark, f"{scratch}/out").versions("table")) <= 2


@pytest.fixture(scope="module")
def oddly_named(spark, tmp_path_factory):
    """The odd tables with names that need care in text files."""
    name = F.element_at(F.array(*map(F.lit, NAMES)), (F.col("feature_id") % len(NAMES) + 1).cast("int"))
    odd = lambda t: spark.read.parquet(f"{data_dir('odd')}/{t}.parquet")
    return _folder(
        spark, str(tmp_path_factory.mktemp("names")), lga_boundaries=odd("lga_boundaries").withColumn("lga_name", name),
        postcode_boundaries=odd("postcode_boundaries").withColumn("poa_code", name),
        tariff_classes=odd("tariff_classes").withColumn("customer_class", F.concat("customer_class", F.lit('\n"x"\\'))),
    )


def test_report_files_keep_names_exactly(spark, oddly_named, scratch):
    w = runs.Window.of()
    wanted = bag(runs.area_figures(spark, runs.Tables(spark, oddly_named), w, f"{scratch}/facts", LAYERS.values()).collect())
    assert len({k[3] for k in wanted}) > 4
    for job in (runs.all_reports_run, archives.landed_reports_run, archives.extract_reports_run):
        assert bag(job(spark, oddly_named, out_dir=f"{scratch}/{job.__name__}").collect()) == wanted
    for job, layer in ((runs.lga_report_run, "lga"), (runs.postcode_report_run, "postcode")):
        rows = bag((layer, *r) for r in job(spark, oddly_named, out_dir=f"{scratch}/{layer}").collect())
        assert rows == {k: n for k, n in wanted.items() if k[0] == layer}


def test_gaps_take_the_nearest_like_day(spark):
    at = lambda day, hour: T(2023, 1, day) + dt.timedelta(hours=hour)
    rows = [
        *(reading("m", at(1, h), h, imp=1) for h in (8, 16, 24)), reading("m", at(2, 8), -5), reading("m", at(2, 16), None),
        reading("m", at(3, 8), 80, imp=2), reading("m", at(3, 9), 7), reading("off", at(1, 8), 1), reading("two", at(1, 8), 1),
    ]
    lengths = spark.createDataFrame([("m", 480), ("m", 480), ("m", None), ("off", 7 * 60), ("two", 30), ("two", 60)], schemas.METER_INTERVALS)
    found = completion.complete_readings(tables(spark, readings=rows).interval_readings, lengths)
    got = {(r["meter_id"], r["read_at"]): (r["export_wh"], r["import_wh"], r["source_read_at"]) for r in found.where("estimated").collect()}
    assert got == {
        ("m", at(2, 8)): (8, 1, at(1, 8)), ("m", at(2, 16)): (16, 1, at(1, 16)), ("m", at(2, 24)): (24, 1, at(1, 24)),
        ("m", at(3, 16)): (16, 1, at(1, 16)), ("m", at(3, 24)): (24, 1, at(1, 24)),
    }
    valid = found.where("not estimated").collect()
    assert len(valid) == 7 and all(r["source_read_at"] is None for r in valid)
    assert {r["read_date"] for r in valid if r["read_at"] == at(1, 24)} == {D(2023, 1, 1)}


def test_completed_table_is_replaced_and_faults_are_kept_apart(spark, scratch):
    first = repairs.completed_readings_run(spark, data_dir("odd"), scratch)
    rows, log = bag(first.collect()), CommitLog(spark, scratch)
    assert bag(repairs.completed_readings_run(spark, data_dir("odd"), scratch).collect()) == rows
    reasons = {r["reason"] for r in log.read("quarantine").select("reason").distinct().collect()}
    assert reasons and reasons <= {"missing_export", "missing_import", "negative_export", "negative_import"}


def test_repairs_count_everything_once(spark, scratch):
    july = D(2022, 7, 31)
    t = tables(
        spark, billing=[line("m ", july, 5, units="kWh"), line("M", july, 5), line("m", july, 2, block="pfi"), line("m", july, 1)],
        tariffs=[("t1", "B"), ("T1", "A "), (" T1", "A")], lgas=[lga(2, "Big", [square(0.0, 0.0, 10.0)]), lga(1, "Small", [square(1.0, 1.0, 2.0)])],
        poas=[poa(1, "0800", [square(0.0, 0.0, 10.0)])], locations=[location("m", 2.0, 2.0), {**location("M", 5.0, 5.0), "effective_from": D(2019, 1, 1), "current_flag": "y"}],
        readings=[reading("M", T(2022, 7, 5), 1000, loaded=T(2023, 1, 1)), reading("m", T(2022, 7, 5), 3000, loaded=T(2023, 2, 1))],
        statuses=[status("m", D(2022, 1, 1), D(2023, 1, 1), connected="true", solar="YES")],
    )
    root = f"{scratch}/in"
    for name in schemas.TABLES:
        table = getattr(t, name, None)
        (spark.createDataFrame([], schemas.TABLES[name]) if table is None else table).write.parquet(f"{root}/{name}.parquet")
    found = repairs.cleaned_reports_run(spark, root, out_dir=f"{scratch}/out").where("corrected_count > 0").collect()
    assert {(r["area"], r["report"], r["customer_class"], str(r["corrected_kwh"]), r["corrected_count"]) for r in found} == {
        (area, *rest) for area in ("Small", "0800") for rest in (("consumption", "A", "6.000", 1), ("solar", None, "3.000", 1))
    }
    assert len(glob.glob(f"{scratch}/out/*.csv")) == 4


def test_rest_beside_inner_areas_is_disclosed(spark):
    member = lambda layer, area, ids: [(layer, "solar", D(2022, 7, 1), area, None, f"m{i}", 1.5) for i in ids]
    rows = [
        *member("lga", "A", range(35)), *member("postcode", "1", range(12)), *member("postcode", "2", range(10, 30)),
        *member("postcode", "few", range(30, 34)), *member("postcode", "out", [34, *range(40, 52)]), *member("postcode", "Other", range(30, 35)),
        *member("lga", "whole", range(60, 75)), *member("postcode", "3", range(60, 75)),
    ]
    kind = "layer string, report string, the_month date, area string, customer_class string, meter_id string, energy double"
    found = publication.disclosed_rests(spark.createDataFrame(rows, kind)).collect()
    assert [(r["layer"], r["area"], r["inner_areas"], r["rest_meters"], float(r["rest_kwh"])) for r in found] == [("lga", "A", 2, 5, 7.5)]


def test_periods_that_end_before_they_start_are_refused(spark):
    for job in (repairs.cleaned_reports_run, publication.lga_usage_cutoff, publication.overlap_disclosure_check):
        with pytest.raises(ValueError):
            job(spark, "/nowhere", "2022-08-01", "2022-07-01")

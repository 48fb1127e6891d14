"""Reports from landed tables and extracts, council statements, restatement and control totals."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import line, tables
from tests.conftest import bag, data_dir
from wattmap.operators import billing
from wattmap.periods import Window
from wattmap.plans import archives, jobs, runs

SMALL, ODD = data_dir("sf0.001"), data_dir("odd")
JULY, AUGUST = dt.date(2022, 7, 1), dt.date(2022, 8, 1)
KWH = "the_month date, meter_id string, {} decimal(28,3)"


def _facts(spark, rows, name="kwh"):
    return spark.createDataFrame([(m, i, None if e is None else Decimal(e)) for m, i, e in rows], KWH.format(name))


def test_reports_from_landed_tables_equal_those_from_raw_tables(spark, scratch):
    landed = archives.landed_reports_run(spark, SMALL, out_dir=f"{scratch}/landed")
    expected = bag(runs.all_reports_run(spark, SMALL, out_dir=f"{scratch}/raw").collect())
    assert bag(landed.collect()) == expected
    assert len(glob.glob(f"{scratch}/landed/*.csv")) == 4


def test_landed_tables_skip_other_months_and_days(spark):
    t = archives.LandedTables(spark, SMALL, Window.of("2022-08-01", "2022-09-30"))
    for table, column in ((t.billing_lines, "the_month"), (t.interval_readings, "read_date")):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            table.explain("formatted")
        filters = [x for x in plan.getvalue().splitlines() if "PartitionFilters" in x]
        assert filters and all(f"{column}#" in x and "2022-08-01" in x for x in filters)


def test_extracts_can_be_used_again(spark, scratch):
    with pytest.raises(LookupError):
        archives.extract_reports_run(spark, ODD, reuse=True, out_dir=scratch)
    expected = bag(runs.all_reports_run(spark, ODD, out_dir=f"{scratch}/raw").collect())
    assert bag(archives.extract_reports_run(spark, ODD, out_dir=scratch).collect()) == expected
    assert bag(archives.extract_reports_run(spark, ODD, reuse=True, out_dir=scratch).collect()) == expected


def test_periods_that_end_before_they_start_are_refused(spark):
    for job in (archives.landed_reports_run, archives.extract_reports_run, archives.council_statements_run):
        with pytest.raises(ValueError):
            job(spark, "/nowhere", "2022-08-01", "2022-07-01")


def test_statements_pool_small_classes_and_count_meters_once(spark):
    kwh = _facts(spark, [(m, f"R{i}", "1") for i in range(10) for m in (JULY, AUGUST)] + [(JULY, "C", "5"), (JULY, "I", None)])
    export = _facts(spark, [(JULY, "R1", "3"), (AUGUST, "R1", "4")], "solar_kwh_export")
    areas = spark.createDataFrame(
        [(f"R{i}", "Residential", "A/b ") for i in range(10)]
        + [("C", "Commercial", "A/b "), ("C", "Industrial", "A/b "), ("I", "Industrial", "A/b "), ("I", None, "A/b ")],
        "meter_id string, customer_class string, lga_name string",
    )
    assert bag(archives.council_statements(kwh, export, areas).collect()) == bag([
        ("consumption", "A/b ", "Residential", Decimal(20), 10, False),
        ("consumption", "A/b ", "Other", Decimal(10), 2, True),
        ("solar", "A/b ", None, Decimal(7), 1, True),
    ])


def test_each_council_gets_one_file_with_the_monthly_totals(spark, scratch):
    archives.council_statements_run(spark, ODD, out_dir=scratch)
    out = archives.council_statements_run(spark, ODD, out_dir=scratch)
    got = out.groupBy("report", "lga_name").agg(F.sum("energy_kwh")).collect()
    cons, sol = jobs.lga_consumption_report(spark, ODD), jobs.lga_solar_report(spark, ODD)
    expected = [("consumption", *r) for r in cons.groupBy("lga_name").agg(F.sum("kwh")).collect()]
    expected += [("solar", *r) for r in sol.groupBy("lga_name").agg(F.sum("solar_kwh_export")).collect()]
    assert bag(got) == bag(expected)
    assert len(out.inputFiles()) == len({r["lga_name"] for r in got})


def test_lines_are_restored_to_an_earlier_time(spark):
    early, late = dt.datetime(2023, 7, 1), dt.datetime(2023, 9, 1)
    rows = [
        line("M", JULY, 5, line_id=1, reversal=2, created=early), line("M", JULY, -5, line_id=2, reversal=1, created=late),
        line("M", JULY, 7, line_id=3, reversal=4, created=early), line("M", JULY, -7, line_id=4, reversal=3, created=early),
        line("M", JULY, 9, line_id=5, reversal=99, created=early), line("M", JULY, 1, line_id=6, created=late),
    ]
    known = billing.lines_known_at(tables(spark, billing=rows).billing_lines, F.lit(jobs.PUBLISHED_AT).cast("timestamp"))
    assert bag(known.select("line_id", "reversal_id").collect()) == bag([(1, None), (3, 4), (4, 3), (5, 99)])


def test_nothing_is_restated_when_all_lines_were_known(spark):
    out = jobs.lga_consumption_restatement(spark, ODD, published_at="2100-01-01T00:00:00Z")
    report = jobs.lga_consumption_report(spark, ODD)
    assert out.where("change_kwh <> 0 or published_count <> current_count").isEmpty()
    assert bag(out.select("the_month", "lga_name", "customer_class", "current_kwh", "current_count").collect()) == bag(
        report.select("the_month", "lga_name", "customer_class", "kwh", "nmi_count").collect()
    )


def test_control_totals_tell_lost_from_repeated_energy(spark):
    facts = _facts(spark, [(JULY, "once", "1"), (JULY, "thrice", "10"), (JULY, "lost", "5"), (JULY, None, None), (AUGUST, "lost", "2")], "energy")
    entries = spark.createDataFrame([("once",), ("thrice",), ("thrice",), ("thrice",)], "meter_id string")
    report = _facts(spark, [(JULY, "area", "31")], "energy").drop("meter_id")
    assert bag(archives.control_totals(facts, entries, report).collect()) == bag([
        (JULY, Decimal(16), Decimal(5), 2, Decimal(20), Decimal(31)),
        (AUGUST, Decimal(2), Decimal(2), 1, Decimal(0), Decimal(0)),
    ])


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_control_totals_balance(spark, folder):
    out = archives.report_control_totals(spark, folder)
    assert out.select("layer", "report").distinct().count() == 4
    assert out.where("source_kwh - lost_kwh + repeated_kwh <> reported_kwh").isEmpty()

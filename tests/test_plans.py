"""Plan shape: filters reach the scan, the spatial join stays an equi-join, no Python in reports."""

from __future__ import annotations

from tests.conftest import data_dir
from wattmap.plans import jobs

SF = data_dir("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_billing_date_filter_is_pushed_to_parquet(spark):
    p = plan(jobs.meter_month_kwh(spark, SF))
    assert "PushedFilters" in p and "end_date" in p.split("PushedFilters")[1].split("]")[0]


def test_reading_time_filter_is_pushed_and_columns_pruned(spark):
    p = plan(jobs.meter_month_export(spark, SF))
    scan = [line for line in p.splitlines() if "interval_readings" in line][0]
    assert "read_at" in scan.split("PushedFilters")[1]
    assert "quality" not in scan.split("ReadSchema")[1]


def test_reports_have_no_cartesian_or_python(spark):
    for job in (jobs.lga_consumption_report, jobs.lga_solar_report, jobs.postcode_consumption_report):
        p = plan(job(spark, SF))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in p, (job.__name__, bad)


def test_spatial_join_broadcasts_the_edge_table(spark):
    p = plan(jobs.lga_points_within(spark, SF))
    assert "BroadcastHashJoin" in p

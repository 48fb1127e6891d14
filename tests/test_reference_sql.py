"""Every job with reference SQL returns exactly the rows DuckDB computes from that SQL."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import bag, data_dir
from wattmap.plans import checks, jobs, publication, repairs, runs
from wattmap.plans import reference_sql as R
from wattmap.sources import ingest, monthly

TABLES = [
    "billing_lines",
    "interval_readings",
    "meter_status",
    "meter_locations",
    "meter_intervals",
    "tariff_classes",
    "lga_boundaries",
    "postcode_boundaries",
]

# Statements checked against jobs whose names differ from the statement's.
OTHER_JOBS = {
    "INGEST_BILLING_LINES": ingest.ingest_billing_lines,
    "INGEST_INTERVAL_READINGS": ingest.ingest_interval_readings,
    "INGEST_METER_STATUS": ingest.ingest_meter_status,
    "INGEST_METER_LOCATIONS": ingest.ingest_meter_locations,
    "INGEST_TARIFF_CLASSES": ingest.ingest_tariff_classes,
    "MONTHLY_SCAN_BILLING": monthly.monthly_scan_billing,
    "NEWEST_READING_VERSIONS": runs.readings_upsert,
    "LGA_REPORT_ROWS": runs.lga_report_run,
    "POSTCODE_REPORT_ROWS": runs.postcode_report_run,
    "ALL_REPORT_ROWS": runs.all_reports_run,
    "LGA_USAGE_CUTOFF": publication.lga_usage_cutoff,
    "OVERLAP_DISCLOSURE_CHECK": publication.overlap_disclosure_check,
    "COMPLETED_READINGS": repairs.completed_readings_run,
    "CLEANED_REPORT_ROWS": repairs.cleaned_reports_run,
}
# Stream results; compared in test_streaming.py.
STREAMS = {"EXPORT_BY_METER_MONTH_ALL_METERS", "LATE_READINGS_BY_MONTH", "DISTINCT_READINGS"}

NAMES = sorted(n for n in dir(R) if n.isupper() and not n.startswith("_") and n not in STREAMS)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, _duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    job = OTHER_JOBS.get(name) or getattr(jobs, name.lower(), None) or getattr(checks, name.lower())
    got = job(spark, folder)
    expected = con.execute(getattr(R, name)).fetchall()
    assert bag(got.collect()) == bag(expected)
    assert len(got.columns) == len(con.execute(getattr(R, name)).description)

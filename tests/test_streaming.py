"""Streaming jobs: final results equal the batch jobs, and restarts resume cleanly."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tests.conftest import bag, data_dir
from wattmap import schemas
from wattmap.functions import wall_time_epoch_micros
from wattmap.operators import solar
from wattmap.periods import Window
from wattmap.plans import jobs
from wattmap.plans import reference_sql as R
from wattmap.plans.layers import LGA
from wattmap.sources.tables import Tables, read_table
from wattmap.streaming import jobs as streaming

ODD = data_dir("odd")


def _duck(sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW interval_readings AS SELECT * FROM read_parquet('{ODD}/interval_readings.parquet')")
    return con.execute(sql).fetchall()


def land(spark, table, time_col, folder, months=None):
    """Write ``table`` into ``folder`` as one file per arrival month, oldest first."""
    df = read_table(spark, ODD, table)
    month = F.trunc(F.to_date(time_col), "MM")
    all_months = sorted(r[0] for r in df.select(month).distinct().collect())
    for m in all_months if months is None else all_months[months]:
        df.filter(month == F.lit(m)).coalesce(1).write.parquet(f"{folder}/{m.isoformat()}")
    return len(all_months)


def stream(spark, table, folder):
    return spark.readStream.schema(schemas.TABLES[table]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_billing_stream_equals_batch_after_restart(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    n = land(spark, "billing_lines", "created_at", landing, slice(0, 5))
    streaming.billing_month_kwh_stream(spark, stream(spark, "billing_lines", landing), Window.of(), state)
    land(spark, "billing_lines", "created_at", landing, slice(5, n))
    got = streaming.billing_month_kwh_stream(spark, stream(spark, "billing_lines", landing), Window.of(), state)
    assert bag(got.collect()) == bag(jobs.meter_month_kwh(spark, ODD).collect())


def test_export_stream_counts_every_row(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    land(spark, "interval_readings", "loaded_at", landing)
    got = streaming.meter_month_export_stream(spark, stream(spark, "interval_readings", landing), state)
    assert bag(got.collect()) == bag(_duck(R.EXPORT_BY_METER_MONTH_ALL_METERS))


def test_late_readings_stream(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    land(spark, "interval_readings", "loaded_at", landing)
    got = streaming.late_readings_stream(spark, stream(spark, "interval_readings", landing), state)
    assert bag(got.collect()) == bag(_duck(R.LATE_READINGS_BY_MONTH))


def test_distinct_stream_drops_exact_repeats_only(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    n = land(spark, "interval_readings", "loaded_at", landing, slice(0, 4))
    streaming.distinct_readings_stream(spark, stream(spark, "interval_readings", landing), state)
    land(spark, "interval_readings", "loaded_at", landing, slice(4, n))
    got = streaming.distinct_readings_stream(spark, stream(spark, "interval_readings", landing), state)
    assert bag(got.collect()) == bag(_duck(R.DISTINCT_READINGS))


def test_lga_solar_stream_equals_report(spark, scratch):
    landing, state = f"{scratch}/in", f"{scratch}/state"
    land(spark, "interval_readings", "loaded_at", landing)
    t, w = Tables(spark, ODD), Window.of()
    got = streaming.lga_solar_report_stream(
        spark, stream(spark, "interval_readings", landing), solar.solar_eligible(t.meter_status, w),
        jobs.meter_areas(t, w, LGA), LGA.label, w, state,
    )
    assert bag(got.collect()) == bag(jobs.lga_solar_report(spark, ODD).collect())


def test_unseen_rows_take_one_shuffle(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a string, b bigint")
    found = streaming.unseen_rows(table(("x", 1), ("x", 1), ("x", None), (None, 2), (None, 3)), table(("x", None), (None, 2), ("y", 5)))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(found.collect(), key=str) == sorted([("x", 1), (None, 3)], key=str)


def test_wall_time_micros_are_computed_without_text(spark):
    times = spark.sql("SELECT explode(array(timestamp_ntz'1970-01-02 00:00:01.000007', timestamp_ntz'1969-12-31 23:59:59.999999')) AS t")
    found = times.select(wall_time_epoch_micros("t").alias("n"))
    assert [r["n"] for r in found.collect()] == [86_401_000_007, -1]
    assert "date_format" not in found._jdf.queryExecution().analyzed().toString()

"""Month-sliced scans of the billing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmap.operators.billing import monthly_slices
from wattmap.periods import Window
from wattmap.session import job_dir
from wattmap.sinks.commits import CommitLog
from wattmap.sources.ingest import ingest_billing_lines

SCAN_COLUMNS = [
    "the_month", "line_id", "meter_id", "end_date", "volume", "units",
    "category_id", "time_block", "tariff_block", "reversal_id",
]


def monthly_scan_billing(spark, data_dir, from_date=None, to_date=None, out_dir=None) -> DataFrame:
    """Billing lines of the reporting months, read one month slice at a time.

    Reads the month-partitioned table of ``ingest_billing_lines``, to which the
    lines of new files are added first. Each slice reads one ``the_month``
    partition (partition pruning), so no Spark partition mixes two months. The
    few lines that ingest keeps out of the table are read from its quarantine.
    """
    w = Window.of(from_date, to_date)
    out_dir = out_dir or job_dir(spark, "ingest_billing_lines", data_dir)
    table = ingest_billing_lines(spark, data_dir, out_dir)
    apart = CommitLog(spark, out_dir).read("quarantine", table.schema)
    apart = apart.where(F.col("the_month").between(F.lit(w.first_month), F.lit(w.last_month)))
    return monthly_slices(table, w, month_col="the_month").unionByName(apart).select(*SCAN_COLUMNS)

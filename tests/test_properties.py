"""Properties: pooling keeps totals; the spatial join ignores input partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import square
from wattmap.operators.spatial import points_within
from wattmap.plans.reports import pool_small_cells

REPORT = "the_month date, lga_name string, customer_class string, kwh decimal(38,3), nmi_count bigint"

cells = st.lists(
    st.tuples(
        st.sampled_from([dt.date(2022, 7, 1), dt.date(2022, 8, 1)]),
        st.sampled_from(["A", "B", "C", "D", "Other"]),
        st.sampled_from(["Residential", "Commercial"]),
        st.integers(min_value=-5000, max_value=50000),
        st.integers(min_value=1, max_value=30),
    ),
    max_size=20,
    unique_by=lambda c: c[:3],
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=cells, min_count=st.integers(min_value=1, max_value=15))
def test_pooling_keeps_totals_and_pools_only_small_rows(spark, rows, min_count):
    rep = spark.createDataFrame(
        [(m, a, c, Decimal(k) / 1000, n) for m, a, c, k, n in rows], REPORT
    )
    out = pool_small_cells(rep, "lga_name", "kwh", ["customer_class"], min_count)

    def totals(df):
        return sorted(
            df.groupBy("the_month", "customer_class").agg(F.sum("kwh"), F.sum("nmi_count")).collect()
        )

    assert totals(out) == totals(rep)
    for r in out.collect():
        if r["lga_name"] != "Other":
            assert r["nmi_count"] >= min_count and r["small"] is False
        else:
            assert r["small"] == (r["nmi_count"] < min_count)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=7))
def test_spatial_join_does_not_depend_on_partitioning(spark, parts):
    feats = spark.createDataFrame(
        [(1, "A", [square(0.0, 0.0, 1.0)]), (2, "B", [square(0.5, 0.5, 1.0)])],
        "feature_id bigint, area string, rings array<array<struct<x:double,y:double>>>",
    )
    pts = spark.range(200).select(
        ((F.col("id") % 20) / 12.0).alias("lon"), ((F.col("id") / 20).cast("int") / 6.0).alias("lat")
    )
    base = sorted(map(tuple, points_within(pts.coalesce(1), feats).collect()), key=str)
    got = sorted(map(tuple, points_within(pts.repartition(parts), feats).collect()), key=str)
    assert got == base

"""Approximate summaries, audit sample, clustering fixed point and classifier accuracy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattmap.operators import solar
from wattmap.periods import Window
from wattmap.plans import analytics, jobs, reports
from wattmap.plans.layers import LGA
from wattmap.sources.tables import Tables

SF = data_dir("sf0.01")


def _pairs(spark):
    t, w = Tables(spark, SF), Window.of()
    mme = solar.meter_month_export(t.interval_readings, t.meter_status, w)
    return mme.join(reports.distinct_meter_areas(jobs.meter_areas(t, w, LGA), LGA.label), "meter_id")


def test_approx_distinct_within_five_percent(spark):
    exact = {
        (r[0], r[1]): r[2]
        for r in _pairs(spark).groupBy("the_month", "lga_name").agg(F.countDistinct("meter_id")).collect()
    }
    est = {(r[0], r[1]): r[2] for r in analytics.approx_exporting_meters_by_lga(spark, SF).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_one_percent_rank(spark):
    values = {}
    for r in _pairs(spark).collect():
        values.setdefault((r["the_month"], r["lga_name"]), []).append(float(r["solar_kwh_export"]))
    for r in analytics.approx_export_quantiles_by_lga(spark, SF).collect():
        vs = sorted(values[(r["the_month"], r["lga_name"])])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_sample_sizes_exact_and_seeded(spark):
    a = analytics.stratified_meter_sample(spark, SF, size=5, seed=1)
    b = analytics.stratified_meter_sample(spark, SF, size=5, seed=1)
    c = analytics.stratified_meter_sample(spark, SF, size=5, seed=2)
    t, w = Tables(spark, SF), Window.of()
    strata = reports.distinct_meter_areas(jobs.meter_areas(t, w, LGA), LGA.label)
    sizes = {r[0]: r[1] for r in strata.groupBy("lga_name").count().collect()}
    got = {r[0]: r[1] for r in a.groupBy("lga_name").count().collect()}
    assert got == {k: min(5, v) for k, v in sizes.items()}
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    assert a.join(strata, ["lga_name", "meter_id"], "left_anti").count() == 0


def test_clusters_are_a_kmeans_fixed_point(spark):
    from wattmap.operators.profiles import daily_profiles

    t, w = Tables(spark, SF), Window.of()
    prof = {r[0]: np.array(r[1]) for r in daily_profiles(
        solar.eligible_time_of_day_export(t.interval_readings, t.meter_status, w)).collect()}
    labels = {r[0]: r[1] for r in analytics.export_profile_clusters(spark, SF).collect()}
    assert set(labels) == set(prof)
    k = min(8, len(prof))
    assert set(labels.values()) == set(range(k))
    centres = {j: np.mean([prof[m] for m in prof if labels[m] == j], axis=0) for j in range(k)}
    for m, p in prof.items():
        d = {j: float(np.sum((p - c) ** 2)) for j, c in centres.items()}
        assert d[labels[m]] <= min(d.values()) + 1e-9


def test_classifier_auc_on_held_out_meters(spark):
    t, w = Tables(spark, SF), Window.of()
    scores = analytics.solar_presence_classifier(spark, SF)
    eligible = solar.solar_eligible(t.meter_status, w).select("meter_id").distinct().withColumn("y", F.lit(1))
    labels = t.meter_status.select("meter_id").distinct().join(eligible, "meter_id", "left").fillna(0, ["y"])
    held = scores.join(labels, "meter_id").filter(F.substring("meter_id", -1, 1).isin("0", "1")).collect()
    pos = [r["probability"] for r in held if r["y"] == 1]
    neg = [r["probability"] for r in held if r["y"] == 0]
    assert all(0.0 <= r["probability"] <= 1.0 for r in scores.collect())
    auc = np.mean([(a > b) + 0.5 * (a == b) for a in pos for b in neg])
    assert auc >= 0.85

"""Hand-computed cases for the rules that change report numbers."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import D, T, lga, line, location, poa, reading, square, status, tables
from wattmap.operators import billing, solar
from wattmap.periods import Window
from wattmap.plans import jobs, reports
from wattmap.plans.layers import LGA, POSTCODE

W = Window.of(D(2022, 7, 1), D(2023, 6, 30))
CLASSES = [("T1", "Residential"), ("T4", "Commercial")]
AREA = [lga(1, "Alpha", [square(144.0, -38.0, 1.0)])]
HERE = (-37.5, 144.5)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window_must_be_ordered():
    with pytest.raises(ValueError):
        Window.of(D(2022, 7, 1), D(2022, 7, 1))
    with pytest.raises(ValueError):
        Window.of(D(2023, 1, 1), D(2022, 7, 1))


def test_report_run_refuses_bad_window_before_reading(spark):
    from wattmap.plans.runs import lga_report_run

    with pytest.raises(ValueError):
        lga_report_run(spark, "/nonexistent/folder", D(2022, 7, 1), D(2022, 7, 1))


def test_mid_month_to_keeps_whole_last_month(spark):
    t = tables(spark, billing=[line("M1", D(2022, 7, 20), 5), line("M1", D(2022, 8, 25), 7)])
    w = Window.of(D(2022, 7, 1), D(2022, 8, 10))
    got = rows(billing.meter_month_kwh(t.billing_lines, w), "the_month", "kwh")
    assert got == [(D(2022, 7, 1), Decimal("5.000")), (D(2022, 8, 1), Decimal("7.000"))]


def test_latest_tariff_applies_to_every_month(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 15), 10, tariff="T1_A"), line("M1", D(2022, 8, 15), 20, tariff="T4_A")],
        locations=[location("M1", *HERE)], tariffs=CLASSES, lgas=AREA,
    )
    rep = jobs.consumption_report(t, W, LGA)
    assert rows(rep, "the_month", "customer_class") == [
        (D(2022, 7, 1), "Commercial"), (D(2022, 8, 1), "Commercial")
    ]


def test_latest_tariff_ties_and_no_code(spark):
    t = tables(spark, billing=[
        line("M1", D(2022, 9, 1), 1, tariff="T1_A"), line("M1", D(2022, 9, 1), 1, tariff="T4_A"),
        line("M1", D(2022, 9, 1), 1, tariff=None),
        line("M2", D(2022, 8, 1), 1, tariff="T1_A"), line("M2", D(2022, 9, 1), 1, tariff="_X"),
        line("M3 ", D(2022, 9, 1), 1, tariff=" R12_PK"),
    ])
    got = dict(rows(billing.latest_tariff(t.billing_lines, W), "meter_id", "tariff"))
    assert got == {"M1": "T4", "M2": None, "M3 ": None}


def test_feed_in_line_decides_class_but_not_kwh(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 10), 50, tariff="T1_A"),
                 line("M1", D(2022, 7, 20), 99, block="PFI", tariff="T4_A")],
        locations=[location("M1", *HERE)], tariffs=CLASSES, lgas=AREA,
    )
    rep = jobs.consumption_report(t, W, LGA)
    assert rows(rep, "customer_class", "kwh", "nmi_count") == [("Commercial", Decimal("50.000"), 1)]


def test_negative_volumes_net_and_null_block_excluded(spark):
    t = tables(spark, billing=[
        line("M1", D(2022, 7, 10), 100), line("M1", D(2022, 7, 20), -30),
        line("M1", D(2022, 7, 21), 500, block=None),
        line("M1", D(2022, 7, 22), 800, reversal=99), line("M1", D(2022, 7, 23), 900, units="kWh"),
    ])
    got = rows(billing.meter_month_kwh(t.billing_lines, W), "meter_id", "kwh")
    assert got == [("M1", Decimal("70.000"))]


def test_solar_eligibility_is_per_month(spark):
    t = tables(
        spark,
        statuses=[status("M1", D(2022, 7, 31), D(2022, 7, 31)),
                  status("M2", D(2022, 1, 1), D(2023, 1, 1)), status("M2", D(2022, 6, 1), D(2022, 12, 1)),
                  status("M3", D(2022, 1, 1), None),
                  status("M4", D(2022, 1, 1), D(2030, 1, 1), solar="YES")],
        readings=[reading(m, T(2022, 7, 1, 12), 1000) for m in ("M1", "M2", "M3", "M4")]
        + [reading(m, T(2022, 8, 1, 12), 1000) for m in ("M1", "M2", "M3", "M4")],
    )
    got = rows(solar.meter_month_export(t.interval_readings, t.meter_status, W), "meter_id", "the_month")
    assert got == [("M1", D(2022, 7, 1)), ("M2", D(2022, 7, 1)), ("M2", D(2022, 8, 1))]


def test_export_drops_non_positive_and_keeps_last_minute(spark):
    t = tables(
        spark,
        statuses=[status("M1", D(2020, 1, 1), D(9999, 12, 31))],
        readings=[reading("M1", T(2022, 7, 5, 12), 1500), reading("M1", T(2022, 7, 5, 13), 0),
                  reading("M1", T(2022, 7, 5, 14), -200), reading("M1", T(2022, 7, 31, 23, 59, 30), 7),
                  reading("M1", T(2022, 8, 1, 0, 0), 11)],
    )
    got = rows(solar.meter_month_export(t.interval_readings, t.meter_status, W), "the_month", "solar_kwh_export")
    assert got == [(D(2022, 7, 1), Decimal("1.507")), (D(2022, 8, 1), Decimal("0.011"))]


def test_two_current_points_count_twice(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 10), 10)],
        locations=[location("M1", -37.5, 144.5), location("M1", -37.4, 144.6), location("M1", -37.3, 144.3, current=False)],
        tariffs=CLASSES, lgas=AREA,
    )
    rep = jobs.consumption_report(t, W, LGA)
    assert rows(rep, "kwh", "nmi_count") == [(Decimal("20.000"), 2)]


def test_repeated_tariff_code_duplicates_meter(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 10), 10)],
        locations=[location("M1", *HERE)], tariffs=CLASSES + [("T1", "Industrial"), ("T1", "Residential")],
        lgas=AREA,
    )
    rep = jobs.consumption_report(t, W, LGA)
    assert rows(rep, "customer_class", "nmi_count") == [("Industrial", 1), ("Residential", 2)]


def test_null_tariff_matches_null_lookup_code(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 10), 10, tariff="_X")],
        locations=[location("M1", *HERE)], tariffs=CLASSES + [(None, "Unmetered")], lgas=AREA,
    )
    classes = billing.meter_class(billing.latest_tariff(t.billing_lines, W), t.tariff_classes)
    assert rows(classes, "meter_id", "customer_class") == [("M1", "Unmetered")]


def test_unmapped_solar_meter_in_solar_not_consumption_and_unbilled_in_neither(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 10), 10, tariff="T9_A")],
        locations=[location("M1", *HERE), location("M2", *HERE)],
        statuses=[status("M1", D(2020, 1, 1), D(9999, 12, 31)), status("M2", D(2020, 1, 1), D(9999, 12, 31))],
        readings=[reading("M1", T(2022, 7, 2, 12), 2000), reading("M2", T(2022, 7, 2, 12), 3000)],
        tariffs=CLASSES, lgas=AREA,
    )
    assert jobs.consumption_report(t, W, LGA).count() == 0
    sol = jobs.solar_report(t, W, LGA)
    assert rows(sol, "lga_name", "solar_kwh_export", "nmi_count") == [("Alpha", Decimal("2.000"), 1)]


def test_all_null_volume_is_zero_and_names_group_by_text(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 10), None), line("M2", D(2022, 7, 10), 4)],
        locations=[location("M1", -37.5, 144.5), location("M2", -35.5, 146.5)],
        tariffs=CLASSES,
        lgas=[lga(1, "Alpha", [square(144.0, -38.0, 1.0)]), lga(2, "Alpha", [square(146.0, -36.0, 1.0)])],
    )
    rep = jobs.consumption_report(t, W, LGA)
    assert rows(rep, "lga_name", "kwh", "nmi_count") == [("Alpha", Decimal("4.000"), 2)]
    m1 = rows(billing.meter_month_kwh(t.billing_lines, W).filter("meter_id = 'M1'"), "kwh")
    assert m1 == [(None,)]


def test_pooling_small_cells(spark):
    rep = spark.createDataFrame(
        [(D(2022, 7, 1), a, "R", Decimal(n), n) for a, n in [("A", 4), ("B", 5), ("C", 9), ("D", 10)]]
        + [(D(2022, 8, 1), "A", "R", Decimal(3), 3)],
        "the_month date, lga_name string, customer_class string, kwh decimal(38,3), nmi_count bigint",
    )
    got = rows(reports.pool_small_cells(rep, "lga_name", "kwh", ["customer_class"]),
               "the_month", "lga_name", "nmi_count", "small")
    assert got == [(D(2022, 7, 1), "D", 10, False), (D(2022, 7, 1), "Other", 18, False),
                   (D(2022, 8, 1), "Other", 3, True)]


def test_large_kwh_written_without_exponent(spark, scratch):
    from wattmap.sinks.csv_report import write_named_csv

    rep = spark.createDataFrame(
        [(D(2022, 7, 1), "0800", Decimal("10285146.900"), 3)],
        "the_month date, poa_code string, solar_kwh_export decimal(38,3), nmi_count bigint",
    )
    path = write_named_csv(rep, scratch, "postcode_solar_kwh_20220701_20230630.csv", ["the_month"])
    text = open(path.replace("file:", "")).read().splitlines()
    assert text == ["the_month,poa_code,solar_kwh_export,nmi_count", "2022-07-01,0800,10285146.900,3"]


def test_postcode_keeps_leading_zero(spark):
    t = tables(
        spark,
        billing=[line("M1", D(2022, 7, 10), 10)], locations=[location("M1", -37.75, 144.5)], tariffs=CLASSES,
        poas=[poa(1, "0800", [[{"x": 144.0, "y": -38.0}, {"x": 145.0, "y": -38.0}, {"x": 145.0, "y": -37.0},
                               {"x": 144.0, "y": -38.0}]])],
    )
    rep = jobs.consumption_report(t, W, POSTCODE)
    assert rows(rep, "poa_code") == [("0800",)]

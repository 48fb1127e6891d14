"""Small hand-built input tables for edge-case tests.

Meter ids, tariffs and coordinates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from wattmap import schemas

D = dt.date
T = dt.datetime


def line(meter, end, volume, block="PEAK", tariff="T1_A", line_id=None, category="100", units="KWH",
         reversal=None, start=None, created=None):
    return {
        "line_id": line_id, "invoice_id": 1, "meter_id": meter, "start_date": start, "end_date": end,
        "volume": None if volume is None else Decimal(str(volume)), "units": units, "category_id": category,
        "time_block": block, "tariff_block": tariff, "reversal_id": reversal,
        "created_at": created or T(2023, 8, 1),
    }


def reading(meter, at, export, element="1", imp=0, quality="A", loaded=None):
    return {"meter_id": meter, "element": element, "read_at": at, "export_wh": export, "import_wh": imp,
            "quality": quality, "loaded_at": loaded or T(2023, 8, 1)}


def status(meter, start, end, connected="TRUE", solar="Yes"):
    return {"meter_id": meter, "supply_connected": connected, "solar_installed": solar,
            "valid_from": start, "valid_to": end}


def location(meter, lat, lon, current=True, substation="S1"):
    return {"meter_id": meter, "substation_id": substation, "lat": lat, "lon": lon,
            "effective_from": D(2020, 1, 1), "expires_on": D(9999, 12, 31) if current else D(2021, 1, 1),
            "current_flag": "Y" if current else "N"}


def square(x0, y0, size):
    return [{"x": x0, "y": y0}, {"x": x0 + size, "y": y0}, {"x": x0 + size, "y": y0 + size},
            {"x": x0, "y": y0 + size}, {"x": x0, "y": y0}]


def lga(fid, name, rings, area=100.0):
    return {"feature_id": fid, "lga_code": str(fid), "lga_name": name, "state_code": "2",
            "state_name": "S", "area_sqkm": area, "rings": rings}


def poa(fid, code, rings):
    return {"feature_id": fid, "poa_code": code, "poa_name": code, "area_sqkm": 1.0, "rings": rings}


def _ordered(rows, schema):
    names = schema.fieldNames()
    for i, r in enumerate(rows):
        if "line_id" in names and r.get("line_id") is None:
            r = {**r, "line_id": i + 1}
        yield tuple(r.get(n) for n in names)


def tables(spark, billing=(), readings=(), statuses=(), locations=(), tariffs=(), lgas=(), poas=()):
    def df(rows, schema):
        return spark.createDataFrame(list(_ordered(list(rows), schema)), schema)

    return SimpleNamespace(
        billing_lines=df(billing, schemas.BILLING_LINES),
        interval_readings=df(readings, schemas.INTERVAL_READINGS),
        meter_status=df(statuses, schemas.METER_STATUS),
        meter_locations=df(locations, schemas.METER_LOCATIONS),
        tariff_classes=spark.createDataFrame(list(tariffs), schemas.TARIFF_CLASSES),
        lga_boundaries=df(lgas, schemas.LGA_BOUNDARIES),
        postcode_boundaries=df(poas, schemas.POSTCODE_BOUNDARIES),
    )

"""Decode ESRI shapefile layers (.shp geometry with .dbf attributes) on executors.

Follows the public ESRI Shapefile Technical Description. Files are read with
Spark's ``binaryFile`` source; each layer (one .shp/.dbf pair) is decoded in
one Python task by ``mapInPandas`` and yields one row per record:
``layer``, ``feature_id`` (the 1-based record number), ``attributes`` (text
values by field name) and ``rings`` (``array<array<struct<x,y>>>``, null for a
null shape). Deleted attribute records are skipped together with their shape.
Layers are fixed-size reference data, so decode once and store as Parquet.
"""

from __future__ import annotations

import struct
import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shape types holding polygon rings: Polygon, PolygonZ, PolygonM.
POLYGON_TYPES = (5, 15, 25)
NULL_SHAPE = 0

DECODED_SCHEMA = (
    "layer string, feature_id bigint, attributes map<string,string>, "
    "rings array<array<struct<x:double,y:double>>>"
)


def parse_shp(data: bytes) -> list:
    """Rings of every record in order; None for a null shape."""
    (code,) = struct.unpack(">i", data[0:4])
    if code != 9994:
        raise ValueError("not a shapefile: bad file code")
    (words,) = struct.unpack(">i", data[24:28])
    end = min(len(data), words * 2)
    pos, out = 100, []
    while pos + 8 <= end:
        _, length = struct.unpack(">ii", data[pos : pos + 8])
        body = data[pos + 8 : pos + 8 + length * 2]
        pos += 8 + length * 2
        (shape_type,) = struct.unpack("<i", body[0:4])
        if shape_type == NULL_SHAPE:
            out.append(None)
            continue
        if shape_type not in POLYGON_TYPES:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", body[44 : 44 + 4 * n_parts]))
        base = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", body[base : base + 16 * n_points])
        bounds = parts + [n_points]
        rings = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            rings.append([{"x": coords[2 * i], "y": coords[2 * i + 1]} for i in range(a, b)])
        out.append(rings)
    return out


def parse_dbf(data: bytes, encoding: str = "utf-8") -> list:
    """Attribute dicts per record; None for a deleted record."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields, pos = [], 32
    while data[pos] != 0x0D:
        name = data[pos : pos + 11].split(b"\x00", 1)[0].decode("ascii")
        length = data[pos + 16]
        fields.append((name, length))
        pos += 32
    out = []
    for r in range(n_records):
        rec = data[header_len + r * record_len : header_len + (r + 1) * record_len]
        if rec[:1] == b"*":
            out.append(None)
            continue
        vals, off = {}, 1
        for name, length in fields:
            raw = rec[off : off + length].decode(encoding).strip()
            vals[name] = raw if raw != "" else None
            off += length
        out.append(vals)
    return out


def _decode(batches):
    for pdf in batches:
        rows = []
        for layer, shp, dbf, prj, cpg in zip(pdf["layer"], pdf["shp"], pdf["dbf"], pdf["prj"], pdf["cpg"]):
            if shp is None or dbf is None:
                raise ValueError(f"layer {layer}: both .shp and .dbf are required")
            if prj is not None and bytes(prj).lstrip().upper().startswith(b"PROJCS"):
                raise ValueError(f"layer {layer}: projected coordinates are not supported")
            enc = bytes(cpg).decode("ascii").strip() if cpg is not None else "utf-8"
            shapes, attrs = parse_shp(bytes(shp)), parse_dbf(bytes(dbf), enc or "utf-8")
            if len(shapes) != len(attrs):
                raise ValueError(f"layer {layer}: {len(shapes)} shapes but {len(attrs)} records")
            for i, (rings, a) in enumerate(zip(shapes, attrs), start=1):
                if a is not None:
                    rows.append({"layer": layer, "feature_id": i, "attributes": a, "rings": rings})
        yield pd.DataFrame(rows, columns=["layer", "feature_id", "attributes", "rings"])


def decode_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every shapefile layer in ``folder`` (extensions matched in any case)."""
    # Ship this module's code with the task, so executors need no installed copy.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    name = F.regexp_extract("path", r"([^/]+)\.([A-Za-z]+)$", 1)
    ext = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    parts = files.select(name.alias("layer"), ext.alias("ext"), "content").filter(
        F.col("ext").isin("shp", "dbf", "prj", "cpg")
    )
    pairs = parts.groupBy("layer").agg(
        *[F.max(F.when(F.col("ext") == e, F.col("content"))).alias(e) for e in ("shp", "dbf", "prj", "cpg")]
    )
    return pairs.mapInPandas(_decode, DECODED_SCHEMA)

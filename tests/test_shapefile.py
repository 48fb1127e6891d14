"""Shapefile decoding against records built byte by byte in the test."""

from __future__ import annotations

import struct

from wattmap.sources.shapefile import decode_layers, parse_dbf, parse_shp


def _shp(records):
    body = b""
    for i, rings in enumerate(records, start=1):
        if rings is None:
            content = struct.pack("<i", 0)
        else:
            pts = [p for r in rings for p in r]
            parts, n = [], 0
            for r in rings:
                parts.append(n)
                n += len(r)
            content = struct.pack("<i4d2i", 5, 0, 0, 1, 1, len(rings), len(pts))
            content += struct.pack(f"<{len(parts)}i", *parts)
            content += b"".join(struct.pack("<2d", x, y) for x, y in pts)
        body += struct.pack(">2i", i, len(content) // 2) + content
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(body)) // 2)
    header += struct.pack("<2i", 1000, 5) + struct.pack("<8d", *([0.0] * 8))
    return header + body


def _dbf(rows, deleted=()):
    names = list(rows[0])
    widths = [max(len(str(r[n]).encode()) for r in rows) for n in names]
    out = struct.pack("<B3BIHH20x", 3, 124, 1, 1, len(rows), 32 + 32 * len(names) + 1, 1 + sum(widths))
    for n, w in zip(names, widths):
        out += struct.pack("<11sc4xBB14x", n.encode(), b"C", w, 0)
    out += b"\r"
    for i, r in enumerate(rows):
        out += (b"*" if i in deleted else b" ") + b"".join(
            str(r[n]).encode().ljust(w) for n, w in zip(names, widths))
    return out + b"\x1a"


SQUARE = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
HOLE = [(0.25, 0.25), (0.75, 0.25), (0.75, 0.75), (0.25, 0.75), (0.25, 0.25)]


def test_parse_polygons_holes_and_null_shapes():
    shapes = parse_shp(_shp([[SQUARE, HOLE], None]))
    assert shapes[1] is None
    assert [[(v["x"], v["y"]) for v in r] for r in shapes[0]] == [SQUARE, HOLE]


def test_parse_attributes_keep_text_and_skip_deleted():
    rows = [{"POA_CODE21": "0800", "NAME": "Wärrinjup"}, {"POA_CODE21": "0810", "NAME": "B"}]
    attrs = parse_dbf(_dbf(rows, deleted={1}))
    assert attrs == [{"POA_CODE21": "0800", "NAME": "Wärrinjup"}, None]


def test_decode_layer_folder_with_mixed_case_extensions(spark, scratch):
    rows = [{"POA_CODE21": "0800"}, {"POA_CODE21": "0810"}, {"POA_CODE21": "0820"}]
    with open(f"{scratch}/POA.SHP", "wb") as f:
        f.write(_shp([[SQUARE], None, [SQUARE, HOLE]]))
    with open(f"{scratch}/POA.dbf", "wb") as f:
        f.write(_dbf(rows, deleted={2}))
    with open(f"{scratch}/POA.cpg", "wb") as f:
        f.write(b"UTF-8")
    got = sorted(
        (r["feature_id"], r["attributes"]["POA_CODE21"], None if r["rings"] is None else len(r["rings"]))
        for r in decode_layers(spark, scratch).collect()
    )
    assert got == [(1, "0800", 1), (2, "0810", None)]

"""Secret scans: known formats against plain patterns; random strings against words and numbers.

All keys and passwords here are made up for the tests.
"""

import hashlib
import math
import random
import re
import string
import time

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS, PROSE
from wattmap.llm import credentials, queries

FORMATS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def plain(text):
    return sorted(
        (m.start(), k, kind, m.end()) for k, (kind, (pattern, group, shortest)) in enumerate(FORMATS.items())
        for m in re.finditer(pattern, text or "") if len(m[group]) >= shortest
    )


def written(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def test_known_formats_equal_plain_patterns(spark):
    sf = data_dir("sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.document_secrets(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(written(spans).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in FORMATS] == [sum(s[2] == kind for s in spans) for kind in FORMATS]
        assert {*written(spans).split(",")} - {""} <= {*r["spans"].split(",")}


def found_in(docs):
    found = docs.select("doc_id", "text", credentials.findings(F.col("text")).alias("spans"))
    limit = credentials.rejection_limit(found)
    return {
        r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["spans"]]
        for r in found.select("doc_id", "text", credentials.accepted(F.col("spans"), limit).alias("spans")).collect()
        if r["text"] is not None
    }


def test_random_strings_are_told_from_names(documents):
    draw = random.Random(4)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) + "7a" for _ in range(40)]
    names = [f"customerAccountSettings{i}ViewControllerFactory" for i in range(300)]
    found = found_in(documents([f"\U0001f600 {PROSE} {x} {PROSE}" for x in keys + names]))
    caught = sum(found[i] == [("random", k)] for i, k in enumerate(keys))
    false = sum(bool(found[i]) for i in range(len(keys), len(found)))
    assert caught >= 36 and false <= 8


def test_long_random_strings_are_not_lost(documents):
    draw = random.Random(6)
    letters = string.ascii_letters + string.digits + "+/"
    keys = ["".join(draw.choices(letters, k=n)) for n in (400, 800, 1600, 3200) for _ in range(15)]
    names = [f"customerAccountSettings{i}ViewControllerFactory" for i in range(1000)]
    found = found_in(documents([f"{PROSE} {x} {PROSE}" for x in keys + names]))
    for a in range(0, len(keys), 15):
        assert sum(("random", k) in found[i] for i, k in enumerate(keys[a : a + 15], a)) >= 13


def test_url_safe_keys_are_found_whole(documents):
    draw = random.Random(7)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits + "-_", k=n)) + "7a" for n in (33, 62) for _ in range(20)]
    names = [f"customer-account-settings-{i}-view_controller_factory" for i in range(300)]
    found = found_in(documents([f"{PROSE} {x} {PROSE}" for x in keys + names]))
    caught = sum(found[i] == [("random", k)] for i, k in enumerate(keys))
    false = sum(bool(found[i]) for i in range(len(keys), len(found)))
    assert caught >= 36 and false <= 8


def test_odd_texts(odd_documents):
    found = found_in(odd_documents.where("doc_id is not null"))
    assert {i: [s for s in spans if s[0] != "random"] for i, spans in found.items()} == {
        i: [] for i, t in enumerate(ODD_TEXTS) if t is not None
    }


def test_redaction_keeps_everything_else(documents):
    key = "0123456789abcdef0123"
    docs = documents([f"\U0001f600 token = {key}; then {key}.", PROSE, None, f"password:{key}"], clashing=True)
    rows = credentials.redact(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == ["\U0001f600 [secret]; then [secret].", PROSE, None, "[secret]"]
    assert credentials.redact(docs).columns == docs.columns
    assert credentials.redact(documents([])).count() == 0


def plain_surprise(text):
    """The three randomness tests of one string, computed by definition."""
    letters = next(a for a, _ in credentials.ENCODINGS if set(text) <= set(a))
    codes, size, n = [letters.index(c) for c in text], len(letters), len(text)
    tail = lambda z: math.erfc(abs(z) / math.sqrt(2))
    chi = sum((codes.count(c) - n / size) ** 2 / (n / size) for c in range(size))
    spread = 2 / (9 * (size - 1))
    uniform = ((chi / (size - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)
    high = [2 * c >= size for c in codes]
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * sum(high) * (n - sum(high)) / n
    runs = (runs - mean) / math.sqrt((mean - 1) * (mean - 2) / (n - 1))
    middle = (size - 1) / 2
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:])) / ((size**2 - 1) / 12) / math.sqrt(n - 1)
    return -math.log10(3 * max(min(tail(max(uniform, 0)), tail(runs), tail(serial)), 1e-300))


def test_randomness_tests_equal_their_definition(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(a, k=n)) + "a7" for a in (string.ascii_letters + string.digits, "0123456789abcdef", "ab12") for n in (30, 200, 3000)]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", credentials.surprise(F.col("t")).alias("s")).collect()
    for row in found:
        assert abs(row["s"] - min(plain_surprise(row["t"]), 30)) < 0.01 * max(1, row["s"])


def test_a_million_characters_are_tested_quickly(documents):
    key = "".join(random.Random(6).choices(string.ascii_letters + string.digits, k=1_000_000))
    begun = time.monotonic()
    spans = documents([f"data {key} end"]).select(credentials.findings(F.col("text")).alias("s")).first()["s"]
    assert [(s["start"], s["end"]) for s in spans] == [(5, 1_000_005)] and time.monotonic() - begun < 60

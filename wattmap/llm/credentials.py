"""Secrets in texts: known formats, and strings that pass for random data.

A string in a known encoding is tested for randomness: chi-squared for a
uniform alphabet, the number of runs, and serial correlation. Words, numbers
and names fail at least one test. Failures are declared with a false-discovery
bound that also bounds how often a random string of any length is lost; what is
left cannot be told from random data and is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmap.llm.expressions import let

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 12
#: Kinds with a fixed format, in the order in which they are listed at one position.
FORMATS = (
    ("assign", ASSIGNMENT),
    ("access", r"AKIA[A-Z0-9]{14,}"),
    ("hex", r"[0-9a-f]{16,}"),
)
RANDOM = "random"
#: Encodings from the smallest alphabet to the largest: characters in their order, and the shortest string tested.
ENCODINGS = (
    ("0123456789abcdef", 24),
    ("0123456789ABCDEF", 24),
    ("234567ABCDEFGHIJKLMNOPQRSTUVWXYZ", 24),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 24),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 20),
    ("+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 20),
    ("-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", 20),
)
#: Strings to test: in plain base64 or a part of it, and in the URL-safe form with its own two characters.
_CANDIDATES = (
    r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9]*[_-])[A-Za-z0-9_-]{20,}",
)
_BINS = 20
_SPAN = "array<struct<start: long, end: long, rank: int, kind: string, surprise: double>>"


def _places(text: Column, pattern: str, group: int, name: str, rank: int) -> Column:
    """Every match as a span, with the length of one of its groups and the matched string."""
    span = lambda start, whole, part: F.struct(
        start.alias("start"), (start + F.length(whole)).alias("end"), F.lit(rank).alias("rank"),
        F.lit(name).alias("kind"), F.length(part).alias("part"), whole.alias("whole"),
    )
    kind = "array<struct<start: long, end: long, rank: int, kind: string, part: int, whole: string>>"
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    found = F.aggregate(
        F.filter(matches, lambda m: m["whole"].isNotNull()),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["before"]) + F.length(m["whole"])).alias("at"),
            F.concat(
                done["spans"], F.array(span(done["at"] + F.length(m["before"]), m["whole"], m["part"])).cast(kind)
            ).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.array().cast(kind))


def _tail(z: Column) -> Column:
    """Two-sided normal tail probability, within 1e-7 for small z and never 0."""
    x = F.least(F.abs(z), F.lit(30.0)) / math.sqrt(2)
    t = 1 / (1 + 0.3275911 * x)
    series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return series * F.exp(-x * x)


def surprise(string: Column) -> Column:
    """How unlikely random data in the string's encoding is to look like it: ``-log10`` of the battery's p-value.

    Null for strings that are short for their encoding or lack a letter or a
    digit. The smallest of the three p-values counts, times three.
    """
    alphabet = F.lit(None).cast("string")
    for letters, shortest in reversed(ENCODINGS):
        inside = F.translate(string, letters, "") == ""
        alphabet = F.when(inside, F.when(F.length(string) >= shortest, F.lit(letters))).otherwise(alphabet)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def battery(s: Column) -> Column:
        codes, size, n = s["codes"], s["size"], F.size(s["codes"]).cast("double")
        counts = F.transform(F.array_distinct(codes), lambda c: F.size(F.filter(codes, lambda x: x == c)).cast("double"))
        chi, free = size / n * total(F.transform(counts, lambda c: c * c)) - n, size - 1
        uniform = (F.cbrt(chi / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        high = lambda c: 2 * c >= size
        ones = total(F.transform(codes, lambda c: high(c).cast("double")))
        runs = 1 + total(F.transform(codes, lambda c, i: F.when((i > 0) & (high(F.get(codes, i - 1)) != high(c)), 1.0).otherwise(0.0)))
        mean = 1 + 2 * ones * (n - ones) / n
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
        middle, variance = (size - 1) / 2, (size * size - 1) / 12
        lagged = total(F.transform(codes, lambda c, i: F.when(i > 0, (c - middle) * (F.get(codes, i - 1) - middle)).otherwise(0.0)))
        serial = lagged / variance / F.sqrt(n - 1)
        return F.least(
            F.lit(30.0), -F.log10(3 * F.least(_tail(F.greatest(uniform, F.lit(0.0))), _tail((runs - mean) / spread), _tail(serial)))
        )

    def coded(letters: Column) -> Column:
        codes = F.transform(F.split(string, ""), lambda c: (F.position(c, letters) - 1).cast("double"))
        return let(F.struct(codes.alias("codes"), F.length(letters).cast("double").alias("size")), battery)

    mixed = F.rlike(string, F.lit("[0-9]")) & F.rlike(string, F.lit("[A-Za-z]"))
    return F.when(mixed, let(alphabet, lambda a: F.when(a.isNotNull(), coded(a))))


def findings(text: Column) -> Column:
    """Spans of the known formats, and untested random-looking strings with their surprise, by position.

    Positions count code points; ends are exclusive. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    known = []
    for rank, (name, pattern) in enumerate(FORMATS):
        spans = _places(text, pattern, 2 if name == "assign" else 0, name, rank)
        known.append(F.filter(spans, lambda x: x["part"] >= ASSIGNED_LENGTH) if name == "assign" else spans)

    def with_random(base: Column) -> Column:
        others = F.filter(
            F.concat(*(_places(text, pattern, 0, RANDOM, len(FORMATS)) for pattern in _CANDIDATES)),
            lambda x: ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])),
        )
        scored = F.transform(others, lambda x: F.struct(
            x["start"], x["end"], x["rank"], x["kind"], surprise(x["whole"]).alias("surprise")
        ))
        plain = F.transform(base, lambda x: F.struct(
            x["start"], x["end"], x["rank"], x["kind"], F.lit(None).cast("double").alias("surprise")
        ))
        return F.array_sort(F.concat(plain.cast(_SPAN), F.filter(scored.cast(_SPAN), lambda x: x["surprise"].isNotNull())))

    return let(F.concat(*known), with_random)


def rejection_limit(found: DataFrame, false_discoveries: float = 0.05) -> float:
    """Strings whose surprise reaches this limit are not random.

    ``found(spans)`` holds :func:`findings` of all texts. Benjamini-Hochberg
    over all tested strings, on a histogram of a few hundred bins. All lengths
    have one limit, so a random string is lost with a probability of at most
    ``false_discoveries``, however long it is. With nothing to test, or nothing
    rejected, the limit is infinite.
    """
    tested = found.select(F.explode("spans").alias("s")).where("s.surprise is not null")
    bins = tested.groupBy(F.floor(F.col("s.surprise") * _BINS).alias("bin")).count().collect()
    total, above, limit = sum(r["count"] for r in bins), 0, math.inf
    for row in sorted(bins, reverse=True):
        above += row["count"]
        if 10 ** (-row["bin"] / _BINS) <= false_discoveries * above / total:
            limit = row["bin"] / _BINS
    return limit


def accepted(spans: Column, limit: float) -> Column:
    """The spans to report: known formats, and strings that were not rejected as random data and are no part of another."""
    kept = F.filter(
        spans, lambda s: s["surprise"].isNull() | (F.floor(s["surprise"] * _BINS) < F.lit(limit * _BINS))
    )
    inside = lambda s, o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (s["end"] - s["start"] < o["end"] - o["start"])
    return let(kept, lambda k: F.filter(
        k, lambda s: s["surprise"].isNull() | ~F.exists(k, lambda o: o["surprise"].isNotNull() & inside(s, o))
    ))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay.

    Overlapping spans get one mask; null texts stay null. The texts are
    scanned twice: for the rejection limit, then to replace.
    """
    spans = findings(F.col(text_column))
    limit = rejection_limit(docs.select(spans.alias("spans")))

    def masked(found: Column) -> Column:
        text = F.col(text_column)
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
        piece = lambda a, b: F.substr(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
        return F.when(F.size(found) == 0, text).otherwise(F.aggregate(
            found, start,
            lambda done, s: F.struct(
                F.greatest(done["at"], s["end"]).alias("at"),
                F.when((s["start"] < done["at"]), done["out"])
                .otherwise(F.concat(done["out"], piece(done["at"], s["start"]), F.lit(mask))).alias("out"),
            ),
            lambda done: F.concat(done["out"], piece(done["at"], F.length(text).cast("long"))),
        ))

    return docs.withColumn(text_column, let(accepted(spans, limit), masked))

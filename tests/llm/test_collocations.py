"""Phrase mining against a plain count of every phrase."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from wattmap.llm import collocations


def plain_counts(rows, longest=5):
    """Counts by (lang, words); the key without words counts all words."""
    counts = Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = tuple(re.findall("[^ \t]+", piece))
            counts[lang or "und", ()] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(counts, least, top, percent=100):
    known = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    inside = set()
    for (lang, words), n in known.items():
        for size in range(2, len(words)):
            inside |= {(lang, words[i : i + size]) for i in range(len(words) - size + 1) if 100 * n >= percent * known[lang, words[i : i + size]]}
    found = {}
    for (lang, words), a in known.items():
        if (lang, words) not in inside:
            total = counts[lang, ()]
            sides = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * total // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, total))
    return {
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, rows in found.items() for rank, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:top], 1)
    }


def corpus(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet")
    return docs, [(r["lang"], r["text"]) for r in docs.collect()]


@pytest.mark.parametrize(("least", "top", "percent"), [(100, 2000, 100), (20, 50, 80)])
def test_equals_plain_count(spark, least, top, percent):
    docs, rows = corpus(spark, "sf0.001")
    found = {tuple(r) for r in collocations.collocations(docs, least=least, top=top, absorbed_percent=percent).collect()}
    assert found == plain_collocations(plain_counts(rows), least, top, percent) and found


@pytest.mark.parametrize("share", [0.0, 0.05, 1.0])
def test_sample_does_not_change_the_counts(spark, share):
    docs, rows = corpus(spark, "sf0.001")
    wanted = {(lang, " ".join(words), len(words), n) for (lang, words), n in plain_counts(rows).items() if n >= 30 or not words}
    found = collocations.frequent_phrases(docs, least=30, sample_share=share).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_phrases_end_at_marks_and_lines(documents):
    docs = documents([(1, "One two, one two\tONE\x0btwo. one  two", "en", None, None), (2, "one two", None, None, None)])
    found = {(r["lang"], r["phrase"], r["n"]) for r in collocations.frequent_phrases(docs, least=2).collect() if r["n_words"] == 2}
    assert found == {("en", "one two", 3)}


def test_long_texts_are_counted_whole(documents, monkeypatch):
    monkeypatch.setattr(collocations, "_CHUNK", 100)
    text = "left right. " * 500 + "left right left"
    docs = documents([text, text[:50]])
    found = {r["phrase"]: r["n"] for r in collocations.frequent_phrases(docs, least=3).collect()}
    assert found == {p: n for (_, words), n in plain_counts([("en", text), ("en", text[:50])]).items() if n >= 3 for p in [" ".join(words)]}


def test_odd_rows_and_empty_table(odd_documents, documents):
    rows = [(r["lang"], r["text"]) for r in odd_documents.collect()]
    found = {tuple(r) for r in collocations.collocations(odd_documents, least=3, top=5).collect()}
    assert found == plain_collocations(plain_counts(rows), 3, 5)
    assert collocations.collocations(documents([])).collect() == []


def test_counts_of_many_codes_travel_in_few_rows():
    codes = np.random.default_rng(1).integers(-(2**63), 2**63, 100_000)
    counts = lambda n: pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["code", "n"])
    rows = [b for n in (np.arange(100_000), np.ones(100_000, np.int64)) for b in collocations._packed(iter([counts(n)]))]
    assert sum(map(len, rows)) <= 2 * 4096
    in_order = pa.Table.from_batches(rows).sort_by("range").to_batches(max_chunksize=7)
    found = pa.Table.from_batches(collocations._unpacked(iter(in_order), 100))["code"].to_numpy()
    assert set(found >> 16) == set(codes[99:] >> 16)

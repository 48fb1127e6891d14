"""Language-model scoring: word counts against a plain count, and probabilities that add up to one."""

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.conftest import PROSE
from wattmap.llm import lm, queries


def plain_tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def plain(texts, training):
    counts = Counter(t for text in training for t in plain_tokens(text))
    total = sum(counts.values())
    below = math.log10(total + 0.1 * (len(counts) + 1))
    for text in texts:
        found = plain_tokens(text)
        score = sum(math.log10(counts[t] + 0.1) - below for t in found)
        yield len(found), sum(counts[t] > 0 for t in found), total, score


def test_counts_equal_plain_counts_and_the_model_has_learned(spark):
    sf = data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    wanted = dict(zip(texts, plain(texts.values(), [t for i, t in texts.items() if not held[i]])))
    rows = queries.document_scores(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["held_out"] == held[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == wanted[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(wanted[r["doc_id"]][3], rel=1e-9)
        assert r["score"] <= 0
    n_bytes = sum(len((texts[i] or "").encode()) for i in texts if held[i])
    assert -sum(r["score"] for r in rows if r["held_out"]) / math.log10(2) < 3 * n_bytes


def test_next_byte_probabilities_add_up_to_one():
    model, rng = lm.Mixer(), np.random.default_rng(1)
    model.refined[:] = rng.normal(size=model.refined.shape)
    before = int.from_bytes(b"\0abcd", "big") << 8
    seen, n = before + rng.integers(0, 256, 90), rng.integers(1, 9, 90)
    grams = before + np.arange(256)
    counts = lm.bit_counts(grams, [lm.context_table(seen, n, order) for order in range(lm.ORDERS)])
    assert (2 ** -model.bits(grams, counts)).sum() == pytest.approx(1)


def test_contexts_do_not_share_counts(documents):
    """Random letters, made up for the test: they have millions of contexts, each with counts of its own."""
    draw = random.Random(5)
    noise = documents(["".join(draw.choices(string.ascii_lowercase, k=100_000)) for _ in range(4)])
    grams = lm.corpus_counts(noise).where("of = 'gram'").select("key", "n").checkpoint()
    keys, n = (grams.toArrow()[c].to_numpy() for c in ("key", "n"))
    tables = [lm.context_table(keys, n, order) for order in range(lm.ORDERS)]
    some = keys[:: len(keys) // 12]
    counts = lm.bit_counts(some, tables)
    for i, gram in enumerate(some):
        for order in range(lm.ORDERS):
            same = keys >> 8 & (1 << 8 * order) - 1 == gram >> 8 & (1 << 8 * order) - 1
            for bit in range(8):
                ones = same & (keys >> 7 - bit & 1 == 1)
                assert counts[bit, :, order, i].tolist() == [n[same].sum() - n[ones].sum(), n[ones].sum()]
                same &= keys >> 7 - bit & 1 == gram >> 7 - bit & 1
    model = lm.Mixer()
    wanted = dict(zip(keys.tolist(), model.bits(keys, lm.bit_counts(keys, tables))))
    short = noise.sparkSession.sparkContext.broadcast(lm._short_contexts(grams))
    found = lm._costs(grams.selectExpr("*", "true AS wanted"), short, model).toArrow()
    assert len(found) == len(wanted)
    assert found["cost"].to_numpy() == pytest.approx([wanted[k] for k in found["key"].to_pylist()])


def test_rare_grams_cost_the_same_as_frequent_ones(documents, monkeypatch):
    docs = documents([PROSE, f"{PROSE} again", "other words", None])
    scores = lambda: [r["score"] for r in lm.score(docs, docs.where("doc_id < 2")).orderBy("doc_id").collect()]
    wanted = scores()
    monkeypatch.setattr(lm, "_is_frequent", lambda grams: F.col("n") > 3)
    assert scores() == pytest.approx(wanted)


def test_odd_texts_and_nothing_learned(odd_documents, documents):
    found = lm.score(odd_documents, odd_documents.where("text is not null"))
    assert found.count() == odd_documents.count() and found.where("row = 'own'").count() == found.count()
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == 1
    assert rows[5]["score"] == rows[6]["score"] == rows[7]["score"]
    alone = lm.score(documents([PROSE, None]), documents([])).orderBy("doc_id").collect()
    assert [tuple(r)[-5:-1] for r in alone] == [pytest.approx(x) for x in plain([PROSE, None], [])]
    assert lm.score(documents([]), odd_documents).count() == 0

"""Source mixing: repetition against the Poisson distribution, and what stays of the rows."""

import math
from collections import Counter

import numpy as np

from wattmap.llm import mixing


def rows(sizes):
    return [(1000 * k + i, "t", "en", s, 1) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]


def test_repetition_follows_the_targets(documents):
    docs = documents(rows({"large": 900, "small": 100, None: 400}))
    mixed = mixing.mix(docs, weights={"large": 1, "small": 1, None: 2}, total=4000).collect()
    assert mixed == mixing.mix(docs.repartition(5), weights={"large": 1, "small": 1, None: 2}, total=4000).collect() or Counter(mixed) == Counter(
        mixing.mix(docs.repartition(5), weights={"large": 1, "small": 1, None: 2}, total=4000).collect()
    )
    for source, target in {"large": 1000, "small": 1000, None: 2000}.items():
        assert abs(sum(r["source"] == source for r in mixed) - target) < 5 * math.sqrt(target)


def test_counts_are_poisson(documents):
    docs = documents(rows({"a": 900}) + rows({"b": 0}))
    copies = Counter(r["doc_id"] for r in mixing.mix(docs, total=1350).collect())
    share = Counter(copies.values())
    for k in range(4):
        p = math.exp(-1.5) * 1.5**k / math.factorial(k)
        seen = 900 - len(copies) if k == 0 else share[k]
        assert abs(seen - 900 * p) < 5 * math.sqrt(900 * p)


def test_large_rates(documents):
    docs = documents(rows({"a": 20, "b": 20}))
    copies = Counter(r["doc_id"] for r in mixing.mix(docs, total=40_000).collect())
    counts = np.array(list(copies.values()))
    assert len(counts) == 40 and abs(counts.mean() - 1000) < 30 and 10 < counts.std() < 60


def test_order_is_mixed_and_columns_stay(odd_documents, documents):
    mixed = mixing.mix(odd_documents, total=200)
    assert mixed.columns == odd_documents.columns and mixed.where("copy <> 'own'").count() == 0
    order = [r["doc_id"] for r in mixing.mix(documents(rows({"a": 300}))).collect()]
    assert order != sorted(order)
    assert mixing.mix(documents([])).count() == 0
    assert mixing.mix(odd_documents, weights={"unknown": 1}).count() == 0

"""Near-duplicate vectors against every pair compared in double precision."""

from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from wattmap.llm import embeddings, queries


def plain(rows, limit=0.98):
    """(id, links, smallest id reachable, kept) of each ``(id, vector, label)``."""
    usable = [
        (i, np.array(v, float) / np.linalg.norm(np.array(v, float)), part) for i, v, part in rows
        if i is not None and part is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    links = {i: [] for i, _, _ in usable}
    for i, v, part in usable:
        for j, w, other in usable:
            if i != j and part == other and len(v) == len(w) and v @ w >= limit:
                links[i].append(j)
    lowest = {i: i for i in links}
    while True:
        new = {i: min([lowest[i], *(lowest[j] for j in links[i])]) for i in links}
        if new == lowest:
            break
        lowest = new
    return Counter((i, len(links.get(i, ())), lowest.get(i, i), lowest.get(i, i) == i) for i, _, _ in rows)


def test_equals_every_pair_compared(spark):
    sf = data_dir("sf0.001")
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()]
    wanted = plain(rows)
    assert Counter(map(tuple, queries.embedding_near_duplicates(spark, sf).collect())) == wanted


@pytest.mark.parametrize("pivots, large", [(1024, 10**6), (3, 40), (1, 30)])
def test_many_cells_and_blocks_lose_no_link(spark, monkeypatch, pivots, large):
    monkeypatch.setattr(embeddings, "ROWS_PER_PIVOT", 20)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embeddings, "MAX_PIVOTS", pivots)
    monkeypatch.setattr(embeddings, "LARGE_CELL_ROWS", large)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) * 0.12
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert Counter(map(tuple, found.collect())) == plain(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None),
        (6, None, 1), (7, [], 1), (8, [0.0, 0.0], 1), (9, [nan, 1.0], 1), (10, [inf, 1.0], 1), (11, [None, 1.0], 1),
        (12, [1.0, 0.0, 0.0], 1), (13, [1e300, 1e-300], 1), (14, [-1.0, 0.0], 1),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_vectors(vectors.selectExpr("*", "'own' AS node")).collect()}
    assert found == {i: (3, 1) if i in (1, 2, 3, 13) else (0, i) for i, _, _ in rows}
    assert embeddings.near_vectors(vectors.limit(0)).count() == 0

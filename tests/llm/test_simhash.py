"""SimHash near-duplicates against a plain computation of every pair."""

import re
from itertools import combinations

import pytest
import xxhash

from tests.conftest import data_dir
from wattmap.llm import queries, simhash
from tests.llm.conftest import ODD_TEXTS, PROSE


def plain_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=2):
    """Smallest id reachable, by id."""
    lowest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= distance and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def test_equals_every_pair_compared(spark):
    sf = data_dir("sf0.001")
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    lowest = plain_components(prints)
    assert len(set(lowest.values())) < len(lowest)
    found = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in queries.document_near_duplicates(spark, sf).collect()}
    assert found == {(i, f"{prints[i]:016x}", lowest[i]) for i in prints}


@pytest.mark.parametrize("rings", [1, 2, 3])
def test_links_at_two_bits_and_not_at_three(spark, rings):
    base = 0x0123456789ABCDEF
    near = [base ^ (1 << a) ^ (1 << b) for a, b in ((0, 63), (12, 13), (25, 26), (38, 51), (5, 40))]
    far = [base ^ 0b111 << 60, base ^ (1 << 1 | 1 << 30 | 1 << 59)]
    values = sorted(x - (1 << 64) if x >> 63 else x for x in [base, *near, *far])
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2, rings).distinct().collect()
    wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_every_difference_within_the_distance_has_a_chain():
    for distance, rings in ((0, 1), (1, 2), (2, 1), (2, 2)):
        chains = simhash._chains(range(64), distance, rings)
        for places in combinations(range(64), distance):
            differ = sum(1 << p for p in places)
            assert any(not differ & key and all((differ & b).bit_count() <= n for b, n in steps) for key, steps in chains)


def test_candidates_by_chance_stay_few_as_tables_grow():
    for n in (10**5, 10**7, 10**9, 10**11):
        chains = simhash._chains(range(64), 2, simhash.rings_for(n))
        assert sum(n / 2 ** key.bit_count() for key, _ in chains) < 4


def test_odd_texts(odd_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    for row in found:
        if row["doc_id"] is not None:
            assert int(row["fingerprint"], 16) == plain_fingerprint(ODD_TEXTS[row["doc_id"]])
    assert {r["component_id"] for r in found if r["doc_id"] in (0, 1, 2)} == {0}


def test_one_of_each_group_stays(odd_documents, scratch, spark):
    odd_documents.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) == len({plain_fingerprint(t) for t in ODD_TEXTS})
    assert kept.where(f"lower(text) = '{PROSE}'").count() == 1


def test_the_same_rows_stay_however_the_table_is_split(documents, scratch, spark):
    texts = [f"{PROSE} {i} {PROSE[i:]} {i * i}" for i in range(12)]
    documents([*texts, *texts]).repartition(12).write.parquet(f"{scratch}/docs")
    kept = simhash.keep_one_of_each(spark.read.parquet(f"{scratch}/docs"), max_distance=0)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
        assert sorted(r["doc_id"] for r in kept.collect()) == [*range(12)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0

"""Filter interactions against filters that are run one after the other."""

from itertools import permutations

from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS
from wattmap.llm import interactions, queries


def plain_audit(docs, filters, lost):
    """``docs``: (part, set of failed filters, set of groups). Runs every order on its own."""
    rows, removals = {}, {}
    for part in {d[0] for d in docs}:
        here = [d for d in docs if d[0] == part]
        for order in map("".join, permutations(filters)):
            left = here
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = [d for d in here if name in d[1]]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                rows[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {name} for d in failing),
                    *(sum(g in d[2] for d in gone) for g in lost),
                )
    return {(*k, *v, removals[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_equals_running_every_order(spark):
    docs = [(f"p{i % 3}", {f for b, f in enumerate("WXYZ") if (i * 7919 % 101) >> b & 1}, {g for g in "gt" if (i + ord(g)) % 5 == 0}) for i in range(300)]
    rows = [(None if p == "p0" else p, *(f in fails for f in "WXYZ"), *(g in groups for g in "gt")) for p, fails, groups in docs]
    checked = spark.createDataFrame(rows, "part string, W boolean, X boolean, Y boolean, Z boolean, g boolean, t boolean")
    found = {tuple(r) for r in interactions.audit(checked, "WXYZ", ["g", "t"]).collect()}
    assert found == plain_audit([("" if p == "p0" else p, f, g) for p, f, g in docs], "WXYZ", "gt")


def test_large_counts_stay_in_their_fields():
    total = 3 * (1 << 60) * interactions.packed_removals(0b11, 5) + 5 * interactions.packed_removals(0b10, 5)
    removed = interactions.unpacked(total, 5)
    assert set(removed.sum(axis=1).tolist()) == {3 * (1 << 60) + 5}
    assert set(removed.ravel().tolist()) == {0, 3 * (1 << 60), 3 * (1 << 60) + 5, 5}


def plain_checks(text, repeated):
    text = text or ""
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    fails = {"A"} if len(words) < 50 else set()
    fails |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
    fails |= {"D"} if set(text) & set("#$%&*|") else set()
    return fails | ({"E"} if repeated else set())


def test_text_filters_of_given_tables(spark):
    sf = data_dir("sf0.001")
    docs = sorted((r["doc_id"], r["source"], r["text"]) for r in spark.read.parquet(f"{sf}/documents.parquet").collect())
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{sf}/labels.parquet").collect()}
    seen, rows = set(), []
    for doc_id, source, text in docs:
        label = labels.get(doc_id)
        groups = {"good"} if label and label["quality"] == 1 else set()
        groups |= {"toxic"} if label and label["toxic"] == 1 else set()
        rows.append((source or "", plain_checks(text, text in seen), groups))
        seen.add(text)
    assert any("E" in r[1] for r in rows)
    assert {tuple(r) for r in queries.filter_interactions(spark, sf).collect()} == plain_audit(rows, "ABCDE", ["good", "toxic"])


def test_odd_rows(odd_documents, documents, spark, scratch):
    labels = spark.createDataFrame([(0, 1, 0), (0, None, 1), (None, 1, 1)], "doc_id long, quality long, toxic long")
    odd_documents.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in queries.filter_interactions(spark, scratch).collect()}
    assert {p for p, *_ in found} == {"", "s1"}
    fails = lambda letter: sum(found[p, letter + "".join(x for x in "ABCDE" if x != letter), 1]["removed"] for p in ("", "s1"))
    # Empty (0, 1), prose (5, twice; 6; once without an id), and a null text without an id.
    assert fails("E") == 4
    assert fails("D") == sum("D" in plain_checks(t, False) for t in ODD_TEXTS)


def test_empty_table(documents, spark):
    checked = documents([]).selectExpr("source part", "true A")
    assert interactions.audit(checked, "A").collect() == []

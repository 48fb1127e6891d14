"""Packing: an exact round trip to the tokenizer's ids, and cuts against all choices tried."""

import itertools
import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS, PROSE
from wattmap.llm import packing

DIR = os.environ["TOKENIZER_DIR"]


def checked(pieces, length=2048):
    """Ids by document, after checking that sequences have no gap and no overflow; and the share of padding."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        assert len(r["ids"]) == 4 * r["length"] > 0
        docs[r["doc_id"]].append((r["start"], r["doc_tokens"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    full = 0
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= length
        full += end if end & (end - 1) == 0 else length
    used = sum(n for parts in sequences.values() for _, n in parts)
    whole = {}
    for i, parts in docs.items():
        parts.sort()
        whole[i] = np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist()
        assert [p[0] for p in parts] == [0, *itertools.accumulate(len(p[2]) // 4 for p in parts)][:-1]
        assert {p[1] for p in parts} == {len(whole[i])}
    return whole, 1 - used / max(full, 1)


def tokenized(texts, special_tokens=True):
    t = Tokenizer.from_file(os.path.join(DIR, "byte_bpe_50k.json"))
    t.encode_special_tokens = not special_tokens
    return [[*x.ids, 1] for x in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_round_trip_with_little_padding(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    whole, padding = checked(packing.pack(docs, DIR))
    assert whole == dict(zip([r[0] for r in rows], tokenized([r[1] for r in rows])))
    assert padding < 0.01


def test_odd_texts(documents):
    texts = [*ODD_TEXTS, "a  b \r\n\n c\x85d", "  lead", "trail  ", "it's\tI'LL we're", "́a‍b"]
    texts += ["a <|endoftext|> b", "<|endoftext|><|endoftext|>  ", "x\n<|endoftext|"]
    for special in (True, False):
        pieces = packing.pack(documents(texts, clashing=True).coalesce(1), DIR, length=64, special_tokens=special)
        assert checked(pieces, 64)[0] == dict(enumerate(tokenized(texts, special)))
    assert 50256 in tokenized(texts)[-3] and 50256 not in tokenized(texts, False)[-3]


def test_documents_begin_at_zero_after_every_cut(documents):
    words, rng = PROSE.split(), np.random.default_rng(2)
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 40, 3000)]
    whole, _ = checked(packing.pack(documents(texts).coalesce(1), DIR, length=16), 16)
    assert whole == dict(enumerate(tokenized(texts)))


def test_repeated_rows_and_no_rows(documents):
    pieces = packing.pack(documents([(7, "one two", "en", "s", 7)] * 3).coalesce(1), DIR).collect()
    assert sum(r["length"] for r in pieces) == 3 * pieces[0]["doc_tokens"]
    assert packing.pack(documents([]), DIR).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(3)
    for _ in range(50):
        length = 12
        at = np.r_[0, np.cumsum(rng.integers(1, 7, 9))]
        penalty = np.r_[0, rng.integers(0, 9, 9)]
        costs = []
        for inner in itertools.chain.from_iterable(itertools.combinations(range(1, 9), n) for n in range(9)):
            cuts = [0, *inner, 9]
            sizes = np.diff(at[cuts])
            if sizes.max() <= length:
                costs.append(sum(length - sizes) + penalty[cuts[1:]].sum())
        assert packing.choose_cuts(at, penalty, length)[0][-1] == min(costs)

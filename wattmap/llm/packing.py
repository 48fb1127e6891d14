"""Pack tokenised documents into sequences of bounded length, in order.

Cuts are chosen by dynamic programming over the ends of documents,
sentences and clauses: the cost of a cut is the padding of the sequence it closes plus a
penalty for splitting a document. The cheapest start of a sequence is the
minimum over a sliding window, kept in a monotone queue, so the work per
candidate is constant.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 4
CLAUSE_PENALTY = 8
SPLIT_PENALTY = 64
RANKS = "byte_bpe_50k.tiktoken"
#: The vocabulary's one special token; its id follows the ranks.
SPECIAL = "<|endoftext|>"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SENTENCE_ENDS, _CLAUSE_ENDS = (b".", b"!", b"?", b"\n"), (b",", b";", b":", b"|", b")")
_BUFFER_SEQUENCES = 64


class Encoder(dict):
    """Token ids, as little-endian 32-bit numbers, of white space and the word after it.

    The vocabulary never joins a word with the white space behind it, so a
    text's ids are those of its words in a row. Words are remembered up to a limit.
    """

    _words = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
    _limit = 400_000

    def __init__(self, path: str, special_tokens: bool = True):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._special = np.array([max(ranks.values()) + 1], "<u4").tobytes() if special_tokens else None
        self.penalties = np.full(max(ranks.values()) + 2, -1)
        for ends, penalty in ((_CLAUSE_ENDS, CLAUSE_PENALTY), (_SENTENCE_ENDS, SENTENCE_PENALTY)):
            self.penalties[[i for token, i in ranks.items() if token.endswith(ends)]] = penalty

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        self[word] = ids = np.array(self._encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def _ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._words.findall(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text and the end-of-document id."""
        if self._special is None:
            ids = self._ids(text or "")
        else:
            ids = self._special.join(map(self._ids, (text or "").split(SPECIAL)))
        return np.append(np.frombuffer(ids, "<u4"), np.uint32(END_OF_DOCUMENT))


@lru_cache(maxsize=2)
def encoder(path: str, special_tokens: bool = True) -> Encoder:
    return Encoder(path, special_tokens)


def _candidates(ids: np.ndarray, ends: np.ndarray, by_token: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending cut positions and their penalties; stretches without any end may be cut at even distances."""
    penalty = np.full(len(ids) + 1, -1)
    penalty[1:] = by_token[ids]
    penalty[ends] = 0
    penalty[0] = 0
    at = np.flatnonzero(penalty >= 0)
    for a, b in zip(at[:-1][np.diff(at) > length // 4], at[1:][np.diff(at) > length // 4]):
        penalty[a + length // 8 : b : length // 8] = SPLIT_PENALTY
    at = np.flatnonzero(penalty >= 0)
    return at, penalty[at]


def choose_cuts(at: np.ndarray, penalties: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Least cost of a cut at each candidate, and the candidate where the sequence it closes begins.

    ``at`` starts with 0 and has no gap above ``length``. A sequence of ``n``
    tokens costs ``length - n`` for padding plus its end's penalty.
    """
    cost = [0] * len(at)
    start = [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    first = 0
    places = at.tolist()
    for i, (place, penalty) in enumerate(zip(places[1:], penalties[1:].tolist()), 1):
        while places[queue[0][1]] < place - length:
            queue.popleft()
        value, first = queue[0]
        cost[i] = value + length - place + penalty
        start[i] = first
        value = cost[i] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, i))
    return np.array(cost), np.array(start)


def _close(ids: np.ndarray, ends: np.ndarray, by_token: np.ndarray, length: int, last: bool) -> np.ndarray:
    """Cuts of the buffered ids, from 0. At the end of the input the rest is cut into powers of two, which need no padding."""
    at, penalties = _candidates(ids, ends, by_token, length)
    cost, start = choose_cuts(at, penalties, length)
    near = np.flatnonzero(at > len(ids) - length) if len(ids) >= length else np.arange(len(at))
    rest = len(ids) - at[near]
    if last:
        closing = SPLIT_PENALTY * np.bitwise_count(rest)
        i = near[np.argmin(cost[near] + closing)]
    else:
        i = near[np.argmin(cost[near])]
    cuts = [int(at[i])]
    while i:
        i = start[i]
        cuts.append(int(at[i]))
    cuts.reverse()
    rest = len(ids) - cuts[-1]
    for power in reversed(range(rest.bit_length() if last else 0)):
        if rest >> power & 1:
            cuts.append(cuts[-1] + (1 << power))
    return np.array(cuts)


def pack(
    docs: DataFrame, tokenizer_dir: str, length: int = 2048, id_column: str = "doc_id", text_column: str = "text",
    special_tokens: bool = True,
) -> DataFrame:
    """Pieces of documents, by sequence: every id of every document is in exactly one piece.

    Columns: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``
    (all its ids), ``sequence_id`` and ``offset`` in the sequence. Null texts
    are empty and have the end-of-document id alone; repeated rows are packed
    as often as they occur. Each task packs its own rows in their order and
    holds some tens of sequences and one document at a time.

    As the tokenizer does by default, ``SPECIAL`` in a text becomes the special
    token; without ``special_tokens`` it is read as ordinary text.
    """
    path = os.path.join(tokenizer_dir, RANKS)

    def tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path, special_tokens)
        sequence = TaskContext.get().partitionId() << 36
        names, held, sizes, done = [], [], [], 0

        def flush(last: bool) -> pd.DataFrame:
            nonlocal sequence, names, held, sizes, done
            ids = np.concatenate(held)
            ends = np.cumsum([len(h) for h in held])
            cuts = _close(ids, ends, encode.penalties, length, last)
            begins = np.union1d(cuts, ends[ends < cuts[-1]])
            begin, end = begins[:-1], begins[1:]
            doc = np.searchsorted(ends, begin, side="right")
            window = np.searchsorted(cuts, begin, side="right") - 1
            before = np.concatenate([[0], ends[:-1]])
            before[0] = -done
            found = pd.DataFrame({
                "id": [names[i] for i in doc], "start": begin - before[doc], "length": end - begin,
                "ids": [ids[a:b].tobytes() for a, b in zip(begin, end)], "doc_tokens": [sizes[i] for i in doc],
                "sequence_id": sequence + window, "offset": begin - cuts[window],
            })
            sequence += len(cuts) - 1
            left = int(np.searchsorted(ends, cuts[-1], side="right"))
            if left < len(held):
                taken = int(cuts[-1] - (ends[left - 1] if left else 0))
                done = taken + (0 if left else done)
                held[left] = held[left][taken:]
            else:
                done = 0
            names, held, sizes = names[left:], held[left:], sizes[left:]
            return found

        waiting = 0
        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                held.append(encode.encode(text))
                names.append(None if pd.isna(name) else name)
                sizes.append(len(held[-1]))
                waiting += sizes[-1]
                if waiting >= _BUFFER_SEQUENCES * length:
                    yield flush(False)
                    waiting = sum(map(len, held))
        if held:
            yield flush(True)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(
        tasks, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_column)

"""Score texts with a byte-level language model by logistic context mixing.

A text is coded bit by bit. For every bit, predictors that know the last 0 to
5 bytes look up how often the bit was 0 and 1 in their context. Their
log-odds are added up with weights chosen by a gate, and a last table refines
the sum by how such predictions turned out. The bits of a text add up to its
probability.

Counts come from all training texts and are exact. Those of contexts of up to
two bytes fit in memory, whatever the corpus; those of longer ones stay in a
table that grows with it, dealt out by the last three bytes of context. The weights are learned online, one step
per small batch of contexts, with the coded occurrence taken out of its own
counts, so that a context seen once does not vouch for itself. Scoring does
not change the model: a text's score does not depend on where or when it is scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ORDERS = 6
#: Contexts of fewer bytes are counted in one small table.
_DEALT_BYTES = 3
_LEVELS = 8
SMOOTHING = 0.1
FREQUENT_WORDS = 1 << 19
FREQUENT_GRAMS = 1 << 20
_BUCKETS = 24
_END = b"\n"
_LOWER = b"\1" + bytes(range(1, 65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_CHUNK = 1 << 21
_SCORED = 1 << 19
_PART = 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only) split at ASCII white space, then the end of the text."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(), _END]


def _word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the five before it, and where each text begins; bytes before a text are 0."""
    pad = bytes(ORDERS - 1)
    coded = [pad + b" ".join(t) for t in texts]
    at = np.cumsum([0, *map(len, coded)])[:-1]
    data = np.frombuffer(pad + b"".join(coded), np.uint8).astype(np.int64)
    grams = data[ORDERS - 1 :].copy()
    for i in range(1, ORDERS):
        grams |= data[ORDERS - 1 - i : len(data) - i] << (8 * i)
    return grams, at


def _in_chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    chunk, held = [], 0
    for text in texts:
        chunk.append(tokens(text))
        held += len(text or "")
        if held >= _CHUNK:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``(of, key, n)``: how often each word (``word``) and each six bytes (``gram``) occur in ``texts(text)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"of": "word", "key": [_word_key(w) for w in words], "n": list(words.values())})

        for batch in batches:
            for chunk in _in_chunks(batch["text"]):
                for text in chunk:
                    words.update(text)
                grams = np.sort(_grams(chunk)[0])
                first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
                found = pd.DataFrame({"of": "gram", "key": grams[first], "n": np.diff(np.r_[first, len(grams)])})
                yield found[found["key"] & 0xFF != 0]
                if len(words) > FREQUENT_WORDS:
                    yield rows()
                    words.clear()
        yield rows()

    return texts.mapInPandas(count, "of string, key long, n long").groupBy("of", "key").agg(F.sum("n").alias("n"))


Table = tuple[np.ndarray, np.ndarray]


def _last_bytes(grams: np.ndarray, order: int) -> np.ndarray:
    """The last byte of each gram and the ``order`` bytes before it."""
    return grams & ((1 << 8 * (order + 1)) - 1)


def context_table(grams: np.ndarray, n: np.ndarray, order: int) -> Table:
    """Ascending last bytes of grams that occur ``n`` times, and how many occurrences lie before each."""
    keys = _last_bytes(grams, order)
    at = np.argsort(keys, kind="stable")
    return keys[at], np.r_[0, np.cumsum(n[at])]


def bit_counts(grams: np.ndarray, tables: list[Table]) -> np.ndarray:
    """``[bit, value, order]``: how often a bit of the last byte had the value after the same context and bits so far."""
    counts = np.empty((8, 2, len(tables), len(grams)))
    for order, (keys, sums) in enumerate(tables):
        wanted = _last_bytes(grams, order)
        node = wanted & ~0xFF
        before = lambda key: sums[np.searchsorted(keys, key)]
        low, high = before(node), before(node + 256)
        for bit in range(8):
            half = 128 >> bit
            middle = before(node + half)
            counts[bit, 0, order], counts[bit, 1, order] = middle - low, high - middle
            one = wanted & half != 0
            low, high = np.where(one, middle, low), np.where(one, high, middle)
            node = node + half * one
    return counts


@dataclass
class Mixer:
    """Gated weights of the predictors and the refining table."""

    weights: np.ndarray = field(default_factory=lambda: np.full((8, 2 * _LEVELS, ORDERS), 0.3))
    refined: np.ndarray = field(default_factory=lambda: np.zeros((256, _BUCKETS)))

    @staticmethod
    def inputs(counts: np.ndarray, left_out: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The predictors' log-odds, and the gate: how often the longest context, or else the next, was seen."""
        zeros, ones = counts
        if left_out is not None:
            zeros, ones = zeros - (left_out == 0), ones - (left_out == 1)
        odds, gate = np.log((ones + 0.05) / (zeros + 0.05)), np.zeros(counts.shape[-1], np.int64)
        for order in range(ORDERS - 2, ORDERS):
            level = np.log2(zeros[order] + ones[order] + 1).astype(np.int64).clip(0, _LEVELS - 1)
            gate = np.where(level > 0, level + _LEVELS * (order < ORDERS - 1), gate)
        return odds.clip(-12, 12), gate

    def mixed(self, bit: int, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return (self.weights[bit][gate].T * odds).sum(axis=0).clip(-12, 12)

    @staticmethod
    def bucket(mixed: np.ndarray) -> np.ndarray:
        return ((mixed + 12) * (_BUCKETS / 24.001)).astype(np.int64)

    def bits(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each gram takes after the bytes before it, given its :func:`bit_counts`."""
        total = np.zeros(len(grams))
        node = np.ones(len(grams), np.int64)
        for bit in range(8):
            coded = (grams >> (7 - bit)) & 1
            mixed = self.mixed(bit, *self.inputs(counts[bit]))
            refined = self.refined[node, self.bucket(mixed)]
            p = (1 / (1 + np.exp(-mixed)) + 1 / (1 + np.exp(-mixed - refined))) / 2
            total -= np.log2(np.where(coded == 1, p, 1 - p))
            node = node * 2 + coded
        return total

    def learn(
        self, grams: np.ndarray, n: np.ndarray, inputs: list[tuple[np.ndarray, np.ndarray]], rounds: int = 6, batch: int = 1024
    ) -> None:
        """Online steps over grams that occur ``n`` times, with a step size that shrinks by use."""
        used = np.full(self.weights.shape, 1e-3)
        for _ in range(rounds):
            for a in range(0, len(grams), batch):
                part, share = grams[a : a + batch], n[a : a + batch] / n[a : a + batch].sum()
                for bit, (odds, gate) in enumerate(inputs):
                    odds, gate = odds[:, a : a + batch], gate[a : a + batch]
                    coded = (part >> (7 - bit)) & 1
                    error = (coded - 1 / (1 + np.exp(-self.mixed(bit, odds, gate)))) * share
                    step = np.stack([np.bincount(gate, error * o, 2 * _LEVELS) for o in odds], axis=1)
                    used[bit] += step**2
                    self.weights[bit] += 0.05 * step / np.sqrt(used[bit])


def _by_context(grams: DataFrame) -> DataFrame:
    """``grams`` with those that share their last bytes of context in one partition, side by side."""
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * _DEALT_BYTES) - 1))
    return grams.withColumn("context", F.xxhash64(context)).repartition("context").sortWithinPartitions("context")


def _parts(batches: Iterator[pd.DataFrame], short: list[Table]) -> Iterator[tuple[pd.DataFrame, list[Table]]]:
    """Rows of :func:`_by_context` in parts that split no context, with the tables of all orders for them."""

    def whole() -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            size += len(batch)
            if size >= _PART and batch["context"].iloc[0] != batch["context"].iloc[-1]:
                rows = pd.concat(held)
                last = rows["context"] == rows["context"].iloc[-1]
                yield rows[~last]
                held, size = [rows[last]], int(last.sum())
        if held:
            yield pd.concat(held)

    for rows in whole():
        known = rows[rows["n"] > 0]
        keys, n = known["key"].to_numpy(), known["n"].to_numpy()
        yield rows, [*short, *(context_table(keys, n, order) for order in range(_DEALT_BYTES, ORDERS))]


def _short_contexts(grams: DataFrame) -> list[Table]:
    """Tables of the short contexts: one row for every three bytes that occur in a row, so their number is bounded."""
    last = F.col("key").bitwiseAND(F.lit((1 << 8 * _DEALT_BYTES) - 1))
    found = grams.groupBy(last.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    keys, n = found["key"].to_numpy(), found["n"].to_numpy()
    return [context_table(keys, n, order) for order in range(_DEALT_BYTES)]


def _fit(grams: DataFrame, short: Broadcast) -> Mixer:
    """Weights learned online in every part of the grams and averaged, and the outcomes of their predictions."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, tables in _parts(batches, short.value):
            all_keys, all_n = rows["key"].to_numpy(), rows["n"].to_numpy(float)
            order = np.argsort(all_keys * np.int64(0x5851F42D4C957F2D), kind="stable")
            for at in np.array_split(order, 1 + len(order) // (2 * _PART)):
                keys, n, local = all_keys[at], all_n[at], Mixer()
                coded = [(keys >> (7 - bit)) & 1 for bit in range(8)]
                inputs = [local.inputs(c, x) for c, x in zip(bit_counts(keys, tables), coded)]
                local.learn(keys, n, inputs)
                seen = np.zeros((3, 256, _BUCKETS))
                node = np.ones(len(keys), np.int64)
                for bit in range(8):
                    mixed = local.mixed(bit, *inputs[bit])
                    where = (node, Mixer.bucket(mixed))
                    np.add.at(seen[0], where, n)
                    np.add.at(seen[1], where, n * coded[bit])
                    np.add.at(seen[2], where, n / (1 + np.exp(-mixed)))
                    node = node * 2 + coded[bit]
                weights = local.weights.ravel() * n.sum()
                yield pd.DataFrame({
                    "at": np.arange(len(weights) + seen.size + 1), "value": np.r_[n.sum(), weights, seen.ravel()]
                })

    found = _by_context(grams).mapInPandas(learn, "at int, value double")
    sums = found.groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    model = Mixer()
    if len(sums):
        value = sums.sort_values("at")["value"].to_numpy()
        size = model.weights.size
        model.weights = (value[1 : size + 1] / value[0]).reshape(model.weights.shape)
        seen, ones, expected = value[size + 1 :].reshape(3, 256, _BUCKETS)
        odds = lambda x: np.log((x + 1) / (seen - x + 1))
        model.refined = np.where(seen > 0, odds(ones) - odds(expected), 0).clip(-4, 4)
    return model


def _costs(grams: DataFrame, short: Broadcast, model: Mixer) -> DataFrame:
    """``(key, cost)``: bits of the ``wanted`` rows of ``grams(key, n, wanted)``, under the counts of all of them."""

    def costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, tables in _parts(batches, short.value):
            wanted = rows["key"].to_numpy()[rows["wanted"].to_numpy(bool)]
            for keys in np.array_split(wanted, 1 + len(wanted) // (2 * _PART)):
                yield pd.DataFrame({"key": keys, "cost": model.bits(keys, bit_counts(keys, tables))})

    return _by_context(grams).mapInPandas(costs, "key long, cost double")


def _is_frequent(grams: DataFrame) -> Column:
    """Whether a gram is among the most frequent ones, of which there are at most ``FREQUENT_GRAMS``."""
    level = F.floor(8 * F.log2("n"))
    total, least = 0, None
    for row in sorted(grams.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT_GRAMS:
            break
        least = row["level"]
    return F.lit(False) if least is None else level >= least


class _Costs:
    """Costs of frequent grams, NaN for others; most are found by a direct look-up."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray):
        at = np.argsort(keys)
        self.keys, self.costs = np.r_[-1, keys[at]], np.r_[np.nan, costs[at]]
        self.places = np.zeros(2 * FREQUENT_GRAMS, np.int32)
        self.places[self._slots(self.keys)] = np.arange(len(self.keys))

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return ((grams.astype(np.uint64) * _MIX) >> np.uint64(65 - len(self.places).bit_length())).astype(np.int64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        at = self.places[self._slots(grams)]
        other = np.flatnonzero(self.keys[at] != grams)
        at[other] = np.searchsorted(self.keys, grams[other]).clip(max=len(self.keys) - 1)
        costs = self.costs[at]
        costs[other[self.keys[at[other]] != grams[other]]] = np.nan
        costs[grams & 0xFF == 0] = 0
        return costs


@dataclass
class _Learned:
    """What scoring needs. A worker process keeps it from task to task."""

    grams: np.ndarray
    costs: np.ndarray
    keys: np.ndarray
    n: np.ndarray

    @cached_property
    def bits(self) -> _Costs:
        return _Costs(self.grams, self.costs)

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.argsort(self.keys)
        return np.r_[self.keys[at], np.iinfo(np.int64).max], np.r_[np.log10(self.n[at] + SMOOTHING), np.nan]

    def logs(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the smoothed count of frequent words, NaN for others."""
        known, logs = self._words
        at = np.searchsorted(known[:-1], keys)
        return np.where(known[at] == keys, logs[at], np.nan)


def _small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some hundred kilobytes of text, or one text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size + 1) // _SCORED
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _lists(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Values as one list per row, given the ascending row of each."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)), pa.array(values))


def _measured(batch: pa.RecordBatch, learned: _Learned) -> list[pa.Array]:
    """Tokens, those that are frequent, their logs, bits, other words and other grams of each ``text``."""
    texts = [tokens(t) for t in batch["text"].to_pylist()]
    sizes = np.array([len(t) for t in texts])
    row = np.repeat(np.arange(len(texts)), sizes)
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    keys = np.array([_word_key(w) for w in words.dictionary.to_pylist()], np.int64)
    which = words.indices.to_numpy()
    logs = learned.logs(keys)[which]
    rare = np.isnan(logs)
    coded, at = _grams(texts)
    costs = learned.bits(coded)
    others = np.flatnonzero(np.isnan(costs))
    costs[others] = 0
    return [
        pa.array(sizes), pa.array(sizes - np.bincount(row[rare], minlength=len(texts))),
        pa.array(np.bincount(row[~rare], logs[~rare], minlength=len(texts)).astype(float)), pa.array(np.add.reduceat(costs, at)),
        _lists(keys[which[rare]], row[rare], len(texts)),
        _lists(coded[others], np.searchsorted(at, others, side="right") - 1, len(texts)),
    ]


def score(docs: DataFrame, training: DataFrame, text_column: str = "text") -> DataFrame:
    """The other columns of ``docs`` with scores of every whole text, under counts and a model of ``training``.

    Adds n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability under smoothed word counts) and score (log10 probability
    under the mixed model, 0 at most); these replace columns of the same names.
    A null text is empty: just its end. Without training texts every word is
    unknown and every bit costs one bit. Words are counted by a 64-bit hash.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    counts = corpus_counts(training.select(F.col(text_column).alias("text"))).checkpoint()
    words, grams = (counts.where(F.col("of") == of).select("key", "n") for of in ("word", "gram"))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most FREQUENT_WORDS words can be this frequent, so their table is bounded.
    frequent = words.where(F.col("n") > total // FREQUENT_WORDS)
    frequent = frequent.toArrow()
    context = docs.sparkSession.sparkContext
    short = context.broadcast(_short_contexts(grams))
    model = _fit(grams, short)
    costs = _costs(grams.withColumn("wanted", _is_frequent(grams)), short, model).toArrow()
    shared = context.broadcast(_Learned(*(x.to_numpy() for x in (costs["key"], costs["cost"], frequent["key"], frequent["n"]))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small_parts(batches):
            yield pa.RecordBatch.from_arrays([part["doc"], part["row"], *_measured(part, shared.value)], names=names)

    rows = docs.select(
        F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in new and c != text_column)).alias("doc"),
        F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"),
    )
    measures = "n_tokens long, n_found long, logs double, bits double, rare array<long>, rare_grams array<long>"
    names = ["doc", "row", *StructType.fromDDL(measures).names]
    schema = StructType([rows.schema["doc"], rows.schema["row"], *StructType.fromDDL(measures)])
    found = rows.mapInArrow(measure, schema).select("doc", "row", F.struct(*names[2:]).alias("m")).checkpoint()
    rest = (
        found.select("row", F.explode("m.rare").alias("key")).join(words, "key").groupBy("row")
        .agg(F.count("*").alias("n_rest"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("logs_rest"))
        .checkpoint()
    )
    others = found.select("row", F.explode("m.rare_grams").alias("key"))
    wanted = others.select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted")).distinct()
    other_bits = (
        others.join(_costs(wanted.unionByName(grams.withColumn("wanted", F.lit(False))), short, model), "key")
        .groupBy("row").agg(F.sum("cost").alias("bits_rest")).checkpoint()
    )
    bits = F.col("m.bits") + F.coalesce("bits_rest", F.lit(0.0))
    n_rest, unseen = F.coalesce("n_rest", F.lit(0)), F.log10(F.lit(SMOOTHING))
    n_tokens = F.col("m.n_tokens")
    logs = F.col("m.logs") + F.coalesce("logs_rest", F.lit(0.0)) + unseen * (n_tokens - F.col("m.n_found") - n_rest)
    return found.join(rest, "row", "left").join(other_bits, "row", "left").select(
        "doc.*", n_tokens.alias("n_tokens"), (F.col("m.n_found") + n_rest).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - n_tokens * F.log10(F.lit(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
    ).drop("_")

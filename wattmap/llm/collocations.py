"""Frequent phrases and how strongly their words attract each other, exact over a whole corpus.

Toivonen's method: phrases that are frequent in a sample are proposed. A pass
over all texts then counts every phrase whose two parts, without its last and
without its first word, are proposed. Those are the proposals and their negative
border: the phrases just outside. A frequent phrase that was not counted has a
part on the border that is frequent, too. So if any of the border is, an
expansion counts all phrases around it, and nothing frequent is left out.

Both passes test phrases in bitmaps of fixed size, by a code of 64 bits. Where
two phrases share a code or a bit, some more phrases are counted, never fewer.
The final counts are of the phrases as written, so they are exact while the
memory of a task does not grow with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmap.session import broadcast_if_small

SAMPLE_SHARE = 0.1
NO_LANGUAGE = "und"
_BORDER = b"\xff"  # never part of UTF-8 text
_CODED = bytes(range(256)).translate(bytes.maketrans(
    bytes(range(65, 91)) + b".,;:!?\n\v\f\r\t", bytes(range(97, 123)) + _BORDER * 10 + b" "
))
_CHUNK = 1 << 21
_HELD_ROWS = 1 << 19
_BITS = 27
_RANGE_BITS, _CODE_BYTES = 12, 6
_MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Proposals:
    """A set of phrase codes as a bitmap of ``2 ** _BITS`` bits; it may hold others, but misses none.

    Only its parts with bits travel to the tasks.
    """

    def __init__(self, phrases: DataFrame | None = None):
        self.at, self.bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if phrases is not None:
            place = F.shiftrightunsigned("code", 64 - _BITS)
            bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(code, {64 - _BITS}) & 63 as int))")
            found = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
            self.at, self.bits = found["at"].to_numpy(), found["bits"].to_numpy().view(np.uint64)

    @cached_property
    def _map(self) -> np.ndarray:
        whole = np.zeros(1 << (_BITS - 6), np.uint64)
        whole[self.at] = self.bits
        return whole

    def holds(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - _BITS)
        return (self._map[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _chunks(texts: Iterator[tuple[str, str | None]]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts by language, coded, some megabytes at a time; a long text is cut where a phrase can't go on."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for lang, text in texts:
        data = (text or "").encode().translate(_CODED)
        begin = 0
        while begin < len(data):
            end = data.find(_BORDER, begin + _CHUNK)
            end = len(data) if end < 0 else end
            held[lang].append(data[begin:end])
            size += end - begin
            begin = end
            if size >= _CHUNK:
                yield from held.items()
                held.clear()
                size = 0
    yield from held.items()


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, pa.StringArray]:
    """The number of every word in order, with a 0 between pieces, and the words by number; word 0 is empty."""
    data = np.frombuffer(_BORDER.join(texts), np.uint8)
    apart = (data == ord(" ")) | (data == ord(_BORDER))
    edges = np.flatnonzero(apart)
    sizes = np.diff(np.r_[-1, edges, len(data)]) - 1
    piece = np.r_[0, np.cumsum(data[edges] == ord(_BORDER))][sizes > 0]
    ends = np.cumsum(np.r_[0, sizes[sizes > 0]]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(piece), pa.py_buffer(ends), pa.py_buffer(data[~apart])).dictionary_encode()
    place = np.arange(len(piece)) + np.cumsum(np.diff(piece, prepend=0) > 0)
    numbers = np.zeros(place[-1] + 1 if len(place) else 0, np.int64)
    numbers[place] = words.indices.to_numpy() + 1
    return numbers, pa.concat_arrays([pa.array([""]), words.dictionary])


def _mixed(codes: np.ndarray) -> np.ndarray:
    return (codes ^ (codes >> np.uint64(29))) * _MIX


def _word_codes(lang: str, words: pa.StringArray) -> np.ndarray:
    """A code for each word of a language, the same in every task."""
    found = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    return _mixed(found ^ np.uint64(xxhash.xxh64_intdigest(lang)))


@dataclass
class _Phrases:
    """The counted phrases of one length in a chunk. Number 0 stands for none."""

    n_words: int
    at: np.ndarray  # the phrase that begins at each place
    codes: np.ndarray
    n: np.ndarray
    names: Callable[[np.ndarray], pa.StringArray]  # how phrases are written


def _counted(lang: str, words: np.ndarray, vocabulary: pa.StringArray, longest: int, proposed: Proposals) -> Iterator[_Phrases]:
    """All words, then the longer phrases whose parts are ``proposed``."""
    word_codes = _word_codes(lang, vocabulary)
    found = _Phrases(1, words, word_codes, np.bincount(words, minlength=len(vocabulary)), lambda some: vocabulary.take(pa.array(some)))
    while True:
        found.n[0] = 0
        yield found
        held = proposed.holds(found.codes)
        held[0] = False
        sides = held[found.at]
        begin = np.flatnonzero(sides[:-1] & sides[1:])
        if found.n_words == longest:
            return
        last = words[begin + found.n_words]
        _, first, number, n = np.unique(
            found.at[begin] * len(vocabulary) + last, return_index=True, return_inverse=True, return_counts=True
        )
        head, last = np.r_[0, found.at[begin[first]]], np.r_[0, last[first]]
        at = np.zeros(max(len(found.at) - 1, 0), np.int64)
        at[begin] = number + 1

        def names(some: np.ndarray, shorter: _Phrases = found, head: np.ndarray = head, last: np.ndarray = last) -> pa.StringArray:
            return pc.binary_join_element_wise(shorter.names(head[some]), vocabulary.take(pa.array(last[some])), " ")

        found = _Phrases(found.n_words + 1, at, _mixed(found.codes[head] * _STEP + word_codes[last]), np.r_[0, n], names)


def _merged(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts in fewer rows: those of many chunks, added up while they are few enough to hold."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in counts:
        held.append(batch)
        size += len(batch)
        if size >= _HELD_ROWS:
            whole = _sums(held)
            size = len(whole)
            if size > _HELD_ROWS // 2:
                yield from whole.to_batches()
                held, size = [], 0
            else:
                held = whole.to_batches()
    if held:
        yield from _sums(held).to_batches()


def _sums(counts: list[pa.RecordBatch]) -> pa.Table:
    keys = [name for name in counts[0].schema.names if name != "n"]
    return pa.Table.from_batches(counts).group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).combine_chunks()


def _packed(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of codes with one row for each range of codes, so that Spark need not hold a row per phrase.

    Only the first ``_CODE_BYTES`` bytes of a code are kept.
    """
    for batch in counts:
        codes, n = batch.column("code").to_numpy().view(np.uint64), batch.column("n").to_numpy()
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
        ranges = (codes >> np.uint64(64 - _RANGE_BITS)).astype(np.int32)
        begin = np.flatnonzero(np.diff(ranges, prepend=-1))
        edges = np.r_[begin, len(codes)].astype(np.int32)
        cut = codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, -_CODE_BYTES:]
        joined = lambda data, size: pa.Array.from_buffers(
            pa.binary(), len(begin), [None, pa.py_buffer(edges * np.int32(size)), pa.py_buffer(data.tobytes())]
        )
        yield pa.RecordBatch.from_arrays([pa.array(ranges[begin]), joined(cut, _CODE_BYTES), joined(n, 8)], names=["range", "codes", "n"])


def _unpacked(counts: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Codes that occur ``least`` times, from packed counts that are sorted by range."""
    rows = (row for batch in counts for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, same_range in groupby(rows, itemgetter(0)):
        _, cut, n = (b"".join(parts) if isinstance(parts[0], bytes) else parts for parts in zip(*same_range))
        codes = np.zeros((len(cut) // _CODE_BYTES, 8), np.uint8)
        codes[:, -_CODE_BYTES:] = np.frombuffer(cut, np.uint8).reshape(-1, _CODE_BYTES)
        found, place = np.unique(codes.view("<i8").ravel(), return_inverse=True)
        found = found[np.bincount(place, np.frombuffer(n, np.int64)) >= least]
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(found)], names=["code"])


def _over_chunks(
    texts: DataFrame, schema: str, rows_of: Callable[..., Iterator[pa.RecordBatch]], written: Callable[..., Iterator[pa.RecordBatch]] = iter
) -> DataFrame:
    """Summed counts ``rows_of(lang, words, vocabulary)`` of all chunks of ``texts(lang, text)``, as ``written``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, 256) for batch in batches for at in range(0, len(batch), 256))
        rows = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        for lang, chunk in _chunks(rows):
            words, vocabulary = _numbered(chunk)
            if len(words):
                yield from rows_of(lang, words, vocabulary)

    return texts.mapInArrow(lambda batches: written(_merged(counts(batches))), schema)


def _frequent_codes(texts: DataFrame, least: int, shortest: int, longest: int, proposed: Proposals) -> DataFrame:
    """Codes of the phrases that are counted with ``proposed`` and occur ``least`` times."""
    sets = texts.sparkSession.sparkContext.broadcast(proposed)

    def codes(lang: str, words: np.ndarray, vocabulary: pa.StringArray) -> Iterator[pa.RecordBatch]:
        for found in _counted(lang, words, vocabulary, longest, sets.value):
            if found.n_words >= shortest:
                some = np.flatnonzero(found.n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.codes[some].view(np.int64)), pa.array(found.n[some].astype(np.int64))], names=["code", "n"]
                )

    counts = _over_chunks(texts, "range int, codes binary, n binary", codes, _packed)
    in_order = counts.repartition("range").sortWithinPartitions("range")
    return in_order.mapInArrow(lambda batches: _unpacked(batches, least), "code long").checkpoint()


def _written_counts(texts: DataFrame, longest: int, proposed: Proposals, wanted: Proposals, missed: Proposals) -> DataFrame:
    """Counts of the ``wanted`` phrases, and of uncounted ones of wanted words around a ``missed`` phrase."""
    sets = texts.sparkSession.sparkContext.broadcast((proposed, wanted, missed))

    def counts(lang: str, words: np.ndarray, vocabulary: pa.StringArray) -> Iterator[pa.RecordBatch]:
        proposed, wanted, missed = sets.value

        def rows(names: pa.StringArray, n_words: int, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(n)), names, pa.repeat(pa.scalar(n_words, pa.int32()), len(n)), pa.array(n.astype(np.int64))
            ], names=["lang", "phrase", "n_words", "n"])

        yield rows(pa.array([""]), 0, np.array([np.count_nonzero(words)]))
        around = possible = None
        for found in _counted(lang, words, vocabulary, longest, proposed):
            is_wanted = wanted.holds(found.codes) & (found.n > 0)
            some = np.flatnonzero(is_wanted)
            yield rows(found.names(some), found.n_words, found.n[some])
            here = (missed.holds(found.codes) & is_wanted)[found.at]
            if around is None:
                around, possible = here, is_wanted[words]
                frequent = possible
                continue
            around = here | around[:-1] | around[1:]
            possible = possible[:-1] & frequent[found.n_words - 1 :]
            begin = np.flatnonzero(around & possible & (found.at == 0))
            if len(begin):
                new, n = np.unique(words[begin[:, None] + np.arange(found.n_words)], axis=0, return_counts=True)
                yield rows(pc.binary_join_element_wise(*(vocabulary.take(pa.array(w)) for w in new.T), " "), found.n_words, n)

    found = _over_chunks(texts, "lang string, phrase string, n_words int, n long", counts)
    return found.groupBy("lang", "phrase").agg(F.max("n_words").alias("n_words"), F.sum("n").alias("n"))


def frequent_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, lang_column: str = "lang", text_column: str = "text",
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """``(lang, phrase, n_words, n)`` of every phrase of up to ``longest`` words that occurs ``least`` times in a language.

    Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line ends, then at
    spaces and tabs; a phrase lies within one piece and is written with single
    spaces. The row with ``n_words`` 0 counts all words of the language. A null
    language is ``und``, a null text is empty. Repeated rows count as often as
    they occur. The sample decides how many phrases are counted, not the result.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    sample = texts.sample(sample_share, seed=1).checkpoint()
    # Half the share, so that few phrases are missed by chance. In the sample, each pass adds one word.
    in_sample = _frequent_codes(sample, max(2, int(least * sample_share / 2)), 1, 1, Proposals())
    for n_words in range(2, longest + 1):
        longer = _frequent_codes(sample, max(2, int(least * sample_share / 2)), n_words, n_words, Proposals(in_sample))
        in_sample = in_sample.union(longer)
    proposed = Proposals(in_sample)
    frequent = _frequent_codes(texts, least, 1, longest, proposed)
    missed = Proposals(frequent.join(in_sample, "code", "left_anti"))
    counts = _written_counts(texts, longest, proposed, Proposals(frequent), missed)
    return counts.where((F.col("n") >= least) | (F.col("n_words") == 0))


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, absorbed_percent: int = 100, **columns: str
) -> DataFrame:
    """The strongest phrases of two or more words of each language.

    Columns: lang, rank (from 1), phrase, ``a`` (its occurrences), ``l`` and ``r``
    (those of its two sides at the weakest cut), ``n`` (words of the language) and
    ``score``, ``floor(1000 * a * n / (l * r))`` at that cut. Phrases inside a
    longer one that occurs ``absorbed_percent`` as often are left out. Ties go to
    the more frequent phrase, then to the first by its bytes. Languages without
    frequent phrases have no rows. For other parameters see :func:`frequent_phrases`.
    """
    found = frequent_phrases(docs, least, longest, **columns).checkpoint()
    counts = found.where("n_words > 0").select("lang", "phrase", "n")
    totals = found.where("n_words = 0").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    several = found.where("n_words > 1").withColumn("words", words)

    # Counts only fall as phrases grow, so a longer phrase that absorbs this one implies one with one word more.
    part = lambda start: F.array_join(F.slice("words", F.lit(start), F.col("n_words") - 1), " ")
    longer = (
        several.select("lang", F.explode(F.array(part(1), part(2))).alias("phrase"), "n")
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    kept = several.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("n"))
    )

    side = lambda start, size, name: F.array_join(F.slice("words", start, size), " ").alias(name)
    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", side(F.lit(1), F.col("k"), "left"), side(F.col("k") + 1, F.size("words") - F.col("k"), "right")
    )
    of_side = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(17,0)")
    scored_by = F.call_function("div", exact("a") * exact("total") * 1000, exact("l") * exact("r"))
    scored = (
        cuts.join(of_side("left", "l"), ["lang", "left"]).join(of_side("right", "r"), ["lang", "right"])
        .join(broadcast_if_small(totals), "lang")
        .groupBy("lang", "phrase").agg(F.min(F.struct(scored_by.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
        .select("lang", "phrase", "cut.*")
    )
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    dealt = F.pmod(F.xxhash64("phrase"), F.lit(16))
    first = scored.withColumn("at", F.row_number().over(Window.partitionBy("lang", dealt).orderBy(*best))).where(F.col("at") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return first.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

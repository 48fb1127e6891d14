"""Near-duplicate documents by SimHash, with candidates pruned by pigeonring chains.

A fingerprint's 64 bits are cut into ``2 * max_distance + 1`` segments laid on
a ring. If two fingerprints differ in at most ``max_distance`` bits, some
segment starts a chain in which the first ``l`` segments together differ in at
most ``l * max_distance / segments`` bits, for every ``l``. The budgets of the
first steps round down to zero, so those segments are equal: they are the join
key. The later steps are checked before the full distance.

A key of one ring has about 26 bits. In a large table many fingerprints share
those by chance, so the bits outside the key form a ring of their own, whose
equal segments make the key longer.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmap.llm.graph import connected_components

BITS = 64
SPARE_BITS = 3  # of a key, beyond those that number the fingerprints
MAX_RINGS = 3
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a whole text; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, and every
    shingle of consecutive words counts as often as it occurs. A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    n = len(words) - k + 1
    shingles = zip(*(words[i:] for i in range(k)))
    hashed = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashed, 1 + n // 65_280):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, BITS)
        bits = np.pad(bits, ((0, -len(bits) % 255), (0, 0)))
        ones += bits.reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """Fingerprint of each text as a (signed) long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words, seed) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return of(text)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def _bits(positions: Sequence[int]) -> int:
    return sum(1 << p for p in positions)


def _chains(positions: Sequence[int], max_distance: int, rings: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Every place where a chain can start, as the bits that must be equal and the later steps ``(bits, budget)``.

    Fingerprints within ``max_distance`` at these positions meet all the conditions of at least one.
    """
    m = 2 * max_distance + 1
    segments = [positions[len(positions) * i // m : len(positions) * (i + 1) // m] for i in range(m)]
    found = []
    for i in range(m):
        turned = segments[i:] + segments[:i]
        steps = [(_bits(sum(map(list, turned[:n]), [])), n * max_distance // m) for n in range(1, m + 1)]
        key = [bits for bits, budget in steps if budget == 0][-1]
        later = [step for step in steps if step[1]]
        rest = [p for p in positions if not key >> p & 1]
        inner = _chains(rest, max_distance, rings - 1) if rings > 1 else [(0, [])]
        found += [(key | more, later + checks) for more, checks in inner]
    return found


def rings_for(n_fingerprints: int, max_distance: int = 2) -> int:
    """How many rings make keys so long that few of the fingerprints share one by chance."""
    rings = 1
    while rings < MAX_RINGS and min(key.bit_count() for key, _ in _chains(range(BITS), max_distance, rings)) < (
        SPARE_BITS + n_fingerprints.bit_length()
    ):
        rings += 1
    return rings


def linked_fingerprints(distinct: DataFrame, max_distance: int = 2, rings: int = 1) -> DataFrame:
    """Pairs ``(src, dst)`` of the distinct fingerprints ``(fp)`` that differ in at most ``max_distance`` bits.

    ``rings`` changes how many candidates are compared, not the pairs; some return more than once.
    """
    chains = _chains(range(BITS), max_distance, rings)
    starts = F.explode(F.sequence(F.lit(0), F.lit(len(chains) - 1)))

    def of_start(i: Column, values: Sequence[int]) -> Column:
        return F.get(F.array(*(F.lit(_signed(v)) for v in values)), i)

    keyed = distinct.select("fp", starts.alias("i")).select(
        "fp", "i", F.col("fp").bitwiseAND(of_start(F.col("i"), [key for key, _ in chains])).alias("key")
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    near = F.col("a.fp") < F.col("b.fp")
    for steps in zip(*(checks for _, checks in chains)):
        near &= F.bit_count(differ.bitwiseAND(of_start(F.col("a.i"), [bits for bits, _ in steps]))) <= steps[0][1]
    same = (F.col("a.i") == F.col("b.i")) & (F.col("a.key") == F.col("b.key"))
    return a.join(b, same & near).select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))


def fingerprint_groups(found: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(fp, component)`` for every distinct fingerprint of ``found``.

    Copies share a fingerprint, so they cost one row here however many they are.
    """
    distinct = found.select("fp").distinct().checkpoint()
    rings = rings_for(distinct.count(), max_distance)
    grouped = connected_components(linked_fingerprints(distinct, max_distance, rings))
    return distinct.join(grouped, distinct.fp == grouped.node, "left").select(
        "fp", F.coalesce("component", "fp").alias("component")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 3, max_distance: int = 2,
) -> DataFrame:
    """``(<id>, fingerprint, component_id)`` per row; component_id is the group's smallest id.

    Null and empty texts have fingerprint 0 and link like any other. A group
    whose ids are all null has a null component_id. Repeated rows each return.
    """
    found = docs.select(
        F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("fp")
    ).checkpoint()
    first = found.groupBy("fp").agg(F.min("id").alias("id")).checkpoint()
    groups = fingerprint_groups(first, max_distance).join(first, "fp").checkpoint()
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(lowest, "component").select("fp", "component_id").checkpoint()
    return found.join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle_words: int = 3, max_distance: int = 2,
) -> DataFrame:
    """The rows of ``docs`` with one row left of each near-duplicate group: that of the smallest id.

    All columns stay as they are. Rows are stored once with a number of their
    own, which tells them apart however ``docs`` is split when it is read, so
    repeated rows and ids leave one row too.
    """
    row = "_row_of_table"
    placed = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    found = placed.select(
        row, F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle_words).alias("fp")
    ).checkpoint()
    first = found.groupBy("fp").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", row)).alias("first")
    ).checkpoint()
    kept = (
        fingerprint_groups(first, max_distance).join(first, "fp")
        .groupBy("component").agg(F.min("first").alias("first")).select(f"first.{row}")
    )
    return placed.join(kept.checkpoint(), row, "left_semi").drop(row)

"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is bound
by multiplying its letters' vectors, each rotated by its place; a text is the
bundle (sum) of its trigrams; a language's prototype is the bundle of all its
training texts. A text gets the language whose prototype has the greatest
cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNDETERMINED = "und"
_ORDER = 3
_PIECE = 1 << 20
_GRAMS = 8192
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([code, DIMENSIONS]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _bind(grams: np.ndarray) -> np.ndarray:
    """Vectors of trigrams whose code points are packed in 21 bits each."""
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(_ORDER):
        codes, at = np.unique((grams >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        bound *= np.roll(np.stack([_letter_vector(int(c)) for c in codes]), place, axis=1)[at]
    return bound


def _codes(text: str) -> np.ndarray:
    """Code points of the lower-cased letters, with one space around and between the words."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, _SPACE).astype(np.int64)
    return codes[np.r_[True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]]


def _trigrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Trigrams of whole texts and the texts' positions, a bounded number at a time."""
    grams, owners, held = [], [], 0
    for i, text in enumerate(texts):
        codes = _codes(text or "")
        for a in range(0, max(len(codes) - _ORDER + 1, 0), _PIECE):
            piece = codes[a : a + _PIECE + _ORDER - 1]
            grams.append(piece[:-2] | piece[1:-1] << 21 | piece[2:] << 42)
            owners.append(np.full(len(grams[-1]), i))
            held += len(grams[-1])
            if held >= _PIECE:
                yield np.concatenate(grams), np.concatenate(owners)
                grams, owners, held = [], [], 0
    if held:
        yield np.concatenate(grams), np.concatenate(owners)


def bundle(texts: list[str | None], owners: np.ndarray | None = None, size: int | None = None) -> np.ndarray:
    """Sum of the trigram vectors of each text, or of all texts with one owner (below ``size``)."""
    size = len(texts) if size is None else size
    out = np.zeros((size, DIMENSIONS))
    for grams, at in _trigrams(texts):
        at = at if owners is None else owners[at]
        gram, distinct = pd.factorize(grams)
        rows = np.flatnonzero(np.bincount(at, minlength=size))
        row = np.searchsorted(rows, np.arange(size))[at]
        for a in range(0, len(distinct), _GRAMS):
            width = min(_GRAMS, len(distinct) - a)
            here = slice(None) if width == len(distinct) else (gram >= a) & (gram < a + width)
            counts = np.bincount(row[here] * width + gram[here] - a, minlength=len(rows) * width)
            vectors = _bind(distinct[a : a + width]).astype(np.float32)
            out[rows] += counts.reshape(len(rows), width).astype(np.float32) @ vectors
    return out


def prototypes(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language of all ``labelled`` rows with a text and a language.

    Each task sums its own rows first, so only languages times dimensions
    numbers per task are shuffled and reach the driver, whatever the rows.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, owner = np.unique(batch["lang"].to_numpy(str), return_inverse=True)
            found = bundle(list(batch["text"]), owner, len(langs))
            for lang, vector in zip(langs, found):
                total[lang] = total.get(lang, 0) + vector
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS), "n": vector.astype(np.int64)})

    rows = (
        labelled.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
        .dropna()
        .mapInPandas(sums, "lang string, at int, n long")
        .groupBy("lang", "at").agg(F.sum("n").alias("n"))
        .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "n"))), lambda x: x["n"]).alias("n"))
        .collect()
    )
    vectors = {r["lang"]: np.array(r["n"], float) for r in rows}
    return {k: v / np.linalg.norm(v) for k, v in sorted(vectors.items()) if v.any()}


def classify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct ``(lang_pred, score)`` of each text: the nearest language and its cosine, 0 at least.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned. Of equally near languages the first by name wins.
    """
    names = np.array([*profiles, UNDETERMINED], object)
    matrix = np.stack([*profiles.values(), np.zeros(DIMENSIONS)]).T

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = np.empty(len(texts), int)
        score = np.zeros(len(texts))
        for a in range(0, len(texts), 256):
            vectors = bundle(list(texts[a : a + 256]))
            norm = np.linalg.norm(vectors, axis=1)
            cosine = vectors @ matrix / np.where(norm, norm, 1)[:, None]
            cosine[:, -1] = np.where(norm, -2, 2)
            found[a : a + 256] = cosine.argmax(axis=1)
            score[a : a + 256] = np.where(norm, cosine.max(axis=1), 0)
        return pd.DataFrame({"lang_pred": names[found], "score": score.clip(0, 1)})

    return nearest.asNondeterministic()(text)  # so that a filter on the result does not compute it again


def chance_scores(profiles: dict[str, np.ndarray], lengths: tuple[int, ...] = (64, 256, 1024, 4096, 16384), draws: int = 64) -> dict[int, float]:
    """The highest scores that texts of random letters reach, by their length in characters.

    Random letters share common trigrams with every language, and the shorter a
    text is, the more its score varies.
    """
    random = np.random.default_rng(DIMENSIONS)
    letters = np.array([*"abcdefghijklmnopqrstuvwxyz"])
    found = {}
    for length in lengths:
        texts = ["".join(np.where(random.random(length) < 1 / 6, " ", random.choice(letters, length))) for _ in range(draws)]
        vectors = bundle(texts)
        norm = np.linalg.norm(vectors, axis=1, keepdims=True)
        found[length] = float(max((((vectors / norm) @ v).max() for v in profiles.values()), default=0.0))
    return found


def rejected(found: Column, text: Column, chance: dict[int, float]) -> Column:
    """Whether a text has no letters, or is no nearer to any language than random letters can be.

    ``found`` is the result of :func:`classify`, ``chance`` that of
    :func:`chance_scores`. Texts shorter than its shortest length stay if they
    have a letter: so few trigrams don't tell a word from random letters.
    """
    limit = F.lit(0.0)
    for length, score in sorted(chance.items()):
        limit = F.when(F.length(text) >= length, F.lit(score)).otherwise(limit)
    return (found["lang_pred"] == UNDETERMINED) | (found["score"] < limit)

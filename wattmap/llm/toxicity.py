"""Toxicity of documents by a chain of linear classifiers.

The categories are predicted one after the other: each model sees which telling
words and beginnings of words a document has (insults are inflected and
compounded) and the probabilities of the categories before it. For
training, those probabilities come from models that did not see the document
(out of fold), so a later model learns how far to trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 12_000
WORDS_PER_CATEGORY = 256
MIN_DOCUMENTS = 3
FOLDS = 5
BEGINNING = 5
_WORD = re.compile(r"[^\W\d_]+")


def marks(text: str | None) -> set[str]:
    """Distinct lower-cased words of a whole text, and their beginnings.

    A beginning is marked ``abcde-1``, and also ``-2`` and ``-4`` if so many different words share it.
    """
    words = set(_WORD.findall((text or "").lower()))
    shared = Counter(w[:BEGINNING] for w in words if len(w) >= BEGINNING)
    return words.union(*({f"{b}-{k}" for b, n in shared.items() if n >= k} for k in (1, 2, 4)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the intercept last, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -8, 8)


@dataclass
class Chain:
    """One weight vector per category: words, earlier categories' log-odds, intercept."""

    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]

    def features(self, found: Iterable[Iterable[str]]) -> np.ndarray:
        """Which of the chain's words are among the :func:`marks` of each document."""
        rows = [[self.words[w] for w in self.words.keys() & words] for words in found]
        x = np.zeros((len(rows), len(self.words)))
        for i, row in enumerate(rows):
            x[i, row] = 1
        return x

    def fit(self, found: Iterable[Iterable[str]], labels: pd.DataFrame, fold: np.ndarray) -> Chain:
        x = self.features(found)
        for category in self.categories:
            y = labels[category].to_numpy(float)
            self.weights.append(_logistic(x, y))
            held_out = np.zeros(len(x))
            for k in range(FOLDS):
                held_out[fold == k] = _log_odds(x[fold == k], _logistic(x[fold != k], y[fold != k]))
            x = np.hstack([x, held_out[:, None]])
        return self

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        x, found = self.features(map(marks, texts)), {}
        for category, w in zip(self.categories, self.weights):
            odds = _log_odds(x, w)
            found[category] = 1 / (1 + np.exp(-odds))
            x = np.hstack([x, odds[:, None]])
        return pd.DataFrame(found)


def train(
    docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id", text_column: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Chain:
    """A chain over 0/1 ``categories`` of ``labels``, in their order.

    Learns from the labelled documents, at most ``max_rows`` of them, picked by
    a hash of the id; rows with a null label are left out. Without any labelled
    document every probability is near 0.
    """
    picked = (
        labels.select(F.col(id_column).alias("id"), *categories).dropna().groupBy("id")
        .agg(*(F.max(F.col(c).cast("int")).alias(c) for c in categories))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    words = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(marks(t))), "array<string>")
    # The picked rows are few by the bound above, so the documents need not be shuffled.
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(picked), "id")
    rows = rows.select("id", words("text").alias("words"), *categories).checkpoint()
    n, *positive = rows.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in categories)).first()
    seen = (
        rows.select(F.explode("words").alias("word"), *categories).groupBy("word")
        .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where(F.col("n") >= MIN_DOCUMENTS)
    )
    telling: set[str] = set()
    for category, ones in zip(categories, positive):
        apart = F.pow(F.col(category) - F.col("n") * ones / max(n, 1), 2) / (F.col("n") * (n - F.col("n") + 1.0))
        telling |= {r["word"] for r in seen.orderBy(apart.desc(), "word").limit(WORDS_PER_CATEGORY).collect()}
    chain = Chain(categories, {w: i for i, w in enumerate(sorted(telling))}, [])
    # The driver learns which telling words a document has, not its text.
    known = F.array_intersect("words", F.array(*map(F.lit, sorted(telling))).cast("array<string>"))
    sample = rows.select(known.alias("words"), *categories, F.pmod(F.xxhash64("id", F.lit(1)), FOLDS).alias("fold")).toArrow().to_pandas()
    if not len(sample):
        chain.weights = [np.r_[np.zeros(len(chain.words) + i), -8.0] for i in range(len(categories))]
        return chain
    return chain.fit(sample["words"], sample, sample["fold"].to_numpy())


def probabilities(text: Column, chain: Chain) -> Column:
    """Struct with the probability of each category for every whole text; null texts have no words."""
    return F.pandas_udf(chain.predict, ", ".join(f"`{c}` double" for c in chain.categories))(text)

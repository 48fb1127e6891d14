"""How text filters interact: what each one removes in every order in which they could run.

A document's failed filters form a mask. For each mask, one wide integer has a
64-bit field for every step of every order, which is 1 where that step removes
the document. The integers of a part, times the number of documents with the
mask, add up to all removal counts at once; a field can't overflow, because it
counts documents. The other figures follow from the removals: a filter's
failures are its removals where it runs first, and what only it fails is what it
still removes where it runs last.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIELD = 64


@cache
def _steps(n_filters: int) -> np.ndarray:
    """Which filter runs at each step, for every order."""
    return np.array([*permutations(range(n_filters))])


@cache
def packed_removals(mask: int, n_filters: int) -> int:
    """A field for every step of every order, 1 where the step removes a document that fails the filters of ``mask``."""
    fails = (mask >> _steps(n_filters)) & 1
    removes = (fails == 1) & (fails.cumsum(axis=1) == 1)
    return sum(1 << _FIELD * int(at) for at in np.flatnonzero(removes))


def unpacked(total: int, n_filters: int) -> np.ndarray:
    """``[order, step]`` removals from a sum of packed ones."""
    steps = _steps(n_filters)
    return np.frombuffer(total.to_bytes(steps.size * _FIELD // 8, "little"), "<i8").reshape(steps.shape)


def audit(checked: DataFrame, filters: Sequence[str], lost: Sequence[str] = (), part: str = "part") -> DataFrame:
    """Counts per part, order of the filters and step.

    ``checked`` has one row per document, a boolean column for each filter
    (true: it fails; null counts as false) named by one letter, and boolean
    columns ``lost`` for groups whose loss is of interest. Columns: ``part``,
    ``filter_order`` (letters in running order), ``step`` (from 1), ``kept``
    (after the step), ``removed`` (by it), ``redundant`` (failing its filter, but
    removed earlier), ``unique_fails`` (failing its filter only),
    ``<name>_lost`` (removed documents of each group), and ``shapley`` (removals
    of its filter summed over all orders). A null part is the empty string.
    Every part has all orders and steps; an empty table has no part.

    Spark counts documents by part and mask first, so the wide integers are
    added up over at most ``2 ** len(filters)`` rows a part.
    """
    mask = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = checked.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col(name)).alias(f"{name}_lost") for name in lost)
    )
    size, steps = len(filters), _steps(len(filters))
    orders = ["".join(filters[i] for i in order) for order in steps]

    def figures(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = [packed_removals(m, size) for m in rows["mask"].tolist()]
        removals = lambda column: unpacked(sum(n * p for n, p in zip(rows[column].tolist(), packed)), size)
        removed = removals("n")
        of_filter = lambda step: np.array([removed[steps[:, step] == i, step][0] for i in range(size)])[steps]
        found = {
            "kept": rows["n"].sum() - removed.cumsum(axis=1),
            "removed": removed,
            "redundant": of_filter(0) - removed,
            "unique_fails": of_filter(size - 1),
            **{f"{name}_lost": removals(f"{name}_lost") for name in lost},
            "shapley": np.array([removed[steps == i].sum() for i in range(size)])[steps],
        }
        return pd.DataFrame({
            "part": key[0], "filter_order": np.repeat(orders, size), "step": np.tile(np.arange(1, size + 1), len(orders)),
            **{name: values.ravel() for name, values in found.items()},
        })

    columns = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in lost), "shapley"]
    schema = ", ".join(["part string, filter_order string, step int", *(f"{c} long" for c in columns)])
    return counts.groupBy("part").applyInPandas(figures, schema)


def mark_repeats(rows: DataFrame, key: str, id_column: str, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: another row with the same ``key`` has a smaller id.

    Rows that share key and id are alike. A null id comes after all others.
    ``rows`` is read twice, so pass a stored table. The smallest id is found by an
    aggregate and joined back by key and id, so a key that many rows share is
    never brought together in one task.
    """
    order = F.coalesce(F.col(id_column), F.lit((1 << 63) - 1))
    least = rows.groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("_least"))
    joined = rows.join(least, (F.col(key) == F.col("_key")) & (order == F.col("_least")), "left")
    return joined.withColumn(name, F.col("_key").isNull()).drop("_key", "_least")

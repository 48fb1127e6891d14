"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors with a cosine of ``c`` lie ``sqrt(2 - 2c)`` apart. Pivots taken
from the data split the space into cells of nearest pivots. By the triangle
inequality a vector can only have a partner across a cell's border if it lies
within that distance of the border, so it is copied to just those cells, and
every cell is joined on its own. Large cells are cut again by pivots of their
own. What no pivots can part is joined in blocks, so no task holds more than
two blocks. Vectors that point everywhere lie near many borders: their copies
grow with the number of cells, more slowly than the comparisons fall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmap.llm.graph import connected_components

BLOCK_ROWS = 2048
ROWS_PER_PIVOT = 4096
MAX_PIVOTS = 1024
PIVOTS_APART = 3  # times the distance of linked vectors
PLACED_ROWS = 1024  # compared with all pivots at once
# Cells with more rows of their own are cut again, as comparing blocks then costs more than copying rows to
# new cells; this happens a few times at most, so a group too dense to be cut is joined in blocks.
LARGE_CELL_ROWS = 64 * BLOCK_ROWS
MAX_CUTS = 2
_CELL_NUMBERS = 1 << 20
_PLACED = "node long, part string, vector array<double>, n long, cell long, own boolean, guest int"


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(units: np.ndarray, radius: float) -> np.ndarray:
    """The vectors without those close to an earlier one: borders within a dense group would copy most of its rows."""
    kept = units[:1]
    for unit in units[1:]:
        if np.linalg.norm(kept - unit, axis=1).min() > PIVOTS_APART * radius:
            kept = np.vstack([kept, unit])
    return kept


def _pivots(classes: DataFrame, radius: float) -> dict[int, np.ndarray]:
    """At most MAX_PIVOTS unit vectors of the data, by their length."""
    k = min(MAX_PIVOTS, 1 + classes.count() // ROWS_PER_PIVOT)
    picked = classes.select("vector").orderBy(F.xxhash64("node")).limit(k).toArrow().to_pandas()
    return {n: _spread(_units(same), radius) for n, same in picked["vector"].groupby(picked["vector"].map(len))}


def _placed(rows: pd.DataFrame, pivots: np.ndarray, radius: float) -> Iterator[pd.DataFrame]:
    """The rows with each ``cell`` they take part in: that of the nearest pivot, and later ones with a border in reach."""
    between = np.stack([np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots])
    cells = np.arange(len(pivots))
    for at in range(0, len(rows), PLACED_ROWS):
        some = rows.iloc[at : at + PLACED_ROWS]
        near = _units(some["vector"]) @ pivots.T
        home = near.argmax(axis=1)
        apart = between[home]
        to_border = (near.max(axis=1, keepdims=True) - near) / np.where(apart, apart, 1)
        row, cell = np.nonzero((cells == home[:, None]) | ((cells > home[:, None]) & (to_border <= radius + 1e-9)))
        yield some.iloc[row].assign(cell=cell, own=cell == home[row])


def _cells(classes: DataFrame, radius: float) -> DataFrame:
    """A row per class and cell it takes part in; ``own`` marks its nearest pivot's cell.

    ``guest`` has a bit for each larger cell, cut up since, that the row only visited.
    """
    pivots = _pivots(classes, radius)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["vector"].map(len)):
                for placed in _placed(rows, pivots.get(length, np.zeros((1, length))), radius):
                    yield placed.assign(guest=0)

    placed = classes.mapInPandas(place, _PLACED).checkpoint()
    for _ in range(MAX_CUTS):
        large = (
            placed.groupBy("part", "cell")
            .agg(F.sum(F.col("own").cast("int")).alias("homes"), F.count("*").alias("rows"))
            .where(F.col("homes") > LARGE_CELL_ROWS).checkpoint()
        )
        if large.isEmpty():
            break
        cut = _cut(placed.join(large, ["part", "cell"]), radius)
        placed = placed.join(large, ["part", "cell"], "left_anti").unionByName(cut).checkpoint()
    return placed


def _cut(placed: DataFrame, radius: float) -> DataFrame:
    """Large cells, each cut into smaller ones by pivots from its own ``rows``; the rows are dealt out to many tasks."""
    deals = F.ceil(F.col("rows") / LARGE_CELL_ROWS).cast("int")
    drawn = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("rows"))
    wanted = F.least(F.lit(MAX_PIVOTS), F.ceil(F.col("homes") / ROWS_PER_PIVOT))
    pivots = placed.where(drawn < wanted).select(
        "part", "cell", "node", "vector", F.explode(F.sequence(F.lit(0), deals - 1)).alias("deal")
    ).toDF("part", "cell", "node", "vector", "deal")
    dealt = placed.withColumn("deal", F.pmod(F.xxhash64("node"), deals).cast("int")).drop("homes", "rows")

    def place(rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows.drop(columns="deal")
        cell, guest = rows["cell"].iat[0], rows["guest"] * 2 + ~rows["own"]
        if pivots.empty:  # drawn by chance, so none may be
            return rows.assign(guest=guest, own=True, cell=(cell + 1) * _CELL_NUMBERS).drop(columns="deal")
        units = _spread(_units(pivots.sort_values("node")["vector"]), radius)
        found = pd.concat(_placed(rows.assign(guest=guest).drop(columns="deal"), units, radius))
        return found.assign(cell=(cell + 1) * _CELL_NUMBERS + found["cell"])

    by = ["part", "cell", "deal"]
    return dealt.groupBy(*by).cogroup(pivots.groupBy(*by)).applyInPandas(place, _PLACED)


def _blocks(placed: DataFrame) -> DataFrame:
    """Copies of the rows for every pair of blocks (home rows against all rows) of their cell."""
    sizes = (
        placed.groupBy("part", "cell")
        .agg(F.sum(F.col("own").cast("int")).alias("homes"), F.count("*").alias("rows"))
        .select(
            "part", "cell",
            F.ceil(F.col("homes") / BLOCK_ROWS).cast("int").alias("home_blocks"),
            F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("all_blocks"),
        )
        .where("home_blocks > 0")
        .checkpoint()
    )
    h, a = (F.pmod(F.xxhash64("node"), F.col(c)).cast("int") for c in ("home_blocks", "all_blocks"))
    as_home = F.transform(
        F.sequence(F.lit(0), F.col("all_blocks") - 1),
        lambda x: F.struct(F.lit(True).alias("home"), h.alias("h"), x.alias("a")),
    )
    as_any = F.transform(
        F.sequence(F.lit(0), F.col("home_blocks") - 1),
        lambda x: F.struct(F.lit(False).alias("home"), x.alias("h"), a.alias("a")),
    )
    copies = F.when(F.col("own"), F.concat(as_home, as_any)).otherwise(as_any)
    return placed.join(sizes, ["part", "cell"]).select(
        "part", "cell", "node", "vector", "n", "own", "guest", F.explode(copies).alias("at")
    ).select("part", "cell", "node", "vector", "n", "own", "guest", "at.*")


def _matches(min_cosine: float):
    """Within two blocks: the links of each node and the smallest node it reaches here."""

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        home, other = rows[rows["home"]], rows[~rows["home"]]
        found = [np.zeros(0, np.int64)] * 3
        if len(home) and len(other):
            u, v = np.nonzero(_units(home["vector"]) @ _units(other["vector"]).T >= min_cosine)
            a, b = home["node"].to_numpy()[u], other["node"].to_numpy()[v]
            # Two guests of one larger cell meet in another.
            counted = (a != b) & (home["guest"].to_numpy()[u] & other["guest"].to_numpy()[v] == 0)
            u, v, a, b = (x[counted] for x in (u, v, a, b))
            visits = ~other["own"].to_numpy()[v]
            nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
            i, j = at[: len(a)], at[len(a) :]
            links = np.bincount(i, other["n"].to_numpy()[v], len(nodes))
            links += np.bincount(j[visits], home["n"].to_numpy()[u[visits]], len(nodes))
            root = np.arange(len(nodes))
            while True:
                lower = root.copy()
                np.minimum.at(lower, i, root[j])
                np.minimum.at(lower, j, root[i])
                lower = lower[lower]
                if (lower == root).all():
                    break
                root = lower
            found = [nodes, links.astype(np.int64), nodes[root]]
        return pd.DataFrame(dict(zip(("node", "links", "root"), found)))

    return match


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    part_column: str = "label", min_cosine: float = 0.98,
) -> DataFrame:
    """``(<id>, n_links, component_id, kept)`` for every row.

    Two rows are linked if their part is equal and not null and their cosine,
    in double precision, is at least ``min_cosine``. A row without id, and a
    vector that is null, empty, zero or has null or non-finite numbers, links
    with nothing, as do vectors of different lengths. Equal vectors are joined
    once as a class and counted as often as they occur. component_id is the
    smallest id that can be reached; ``kept`` marks the row that has it.
    """
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.concat(F.size(vector_column), F.lit(" "), F.col(part_column).cast("string")).alias("part"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    usable = F.col("id").isNotNull() & F.col("part").isNotNull() & _usable(F.col("vector"))
    classes = (
        rows.where(usable).groupBy("part", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    radius = (2 - 2 * min_cosine) ** 0.5
    pairs = _blocks(_cells(classes.select("node", "part", "vector", "n"), radius))
    found = pairs.groupBy("part", "cell", "h", "a").applyInPandas(
        _matches(min_cosine), "node long, links long, root long"
    ).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    named = (
        classes.join(links, "node", "left").join(groups, "node", "left")
        .select(
            "part", "vector", "id", F.coalesce("component", "node").alias("component"),
            (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .checkpoint()
    )
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(lowest, "component").select("part", "vector", "n_links", "component_id").checkpoint()
    linked = rows.where(usable).join(named, ["part", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )

"""Mix sources to target weights by Poisson replication.

Each document is repeated a random number of times, drawn from a Poisson
distribution whose mean is its source's target repetition rate. The draw
inverts the distribution at a hash of the document's id, so it needs no
coordination and comes out the same on every run. The copies are then put in
one random order over all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmap.session import broadcast_if_small

# A larger mean is drawn as a sum of equal parts, which keeps the tables of probabilities short.
_PART_MEAN = 16.0
_TERMS = 120


def _uniform(*of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of 0, of at most 1, and so on."""
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums")),
        lambda a, k: F.struct(
            (a["p"] * mean / k).alias("p"),
            F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + a["p"] * mean / k)).alias("sums"),
        ),
    )
    return terms["sums"]


def repetition_rates(
    docs: DataFrame, weights: dict[str | None, float] | None = None, source_column: str = "source",
    temperature: float = 0.5, total: int | None = None,
) -> DataFrame:
    """``(source, n, rate)``: how often each source's documents should appear on average.

    ``weights`` are the sources' shares of the mix, in any unit; sources that
    are not listed get none. Without it a source's share is its number of
    documents to the power ``temperature``, which evens out large and small
    sources. ``total`` is the expected size of the mix, by default that of the
    input. Null is a source like any other.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "given string, weight double")
        sizes = sizes.join(given, F.col("source").cast("string").eqNullSafe(F.col("given")), "left").select(
            "source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    sums = sizes.agg(F.sum("n").alias("all"), F.sum("weight").alias("weights"))
    scale = F.col("all") if total is None else F.lit(total)
    share = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights")).otherwise(0.0)
    return sizes.join(F.broadcast(sums)).select("source", "n", (share * scale / F.col("n")).alias("rate"))


def mix(
    docs: DataFrame, weights: dict[str | None, float] | None = None, id_column: str = "doc_id",
    source_column: str = "source", temperature: float = 0.5, total: int | None = None, seed: int = 17,
    copy_column: str | None = None,
) -> DataFrame:
    """``docs`` repeated to the sources' target weights, in random order; all columns stay.

    Repeated ids share their draw. ``copy_column`` adds the number of the copy,
    from 0. For ``weights``, ``temperature`` and ``total`` see :func:`repetition_rates`.
    """
    rates = repetition_rates(docs, weights, source_column, temperature, total).where("rate > 0")
    parts = F.greatest(F.ceil(F.col("rate") / _PART_MEAN), F.lit(1)).cast("int")
    table = broadcast_if_small(
        rates.select("source", parts.alias("parts"), _cumulative(F.col("rate") / parts).alias("sums")), 10_000
    )
    row = docs.select(F.struct("*").alias("doc"), F.col(source_column).alias("from"), F.col(id_column).alias("id"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("sums", lambda p: p <= _uniform(F.lit(seed), F.col("id"), part))),
    )
    copies = row.join(table, F.col("from").eqNullSafe(F.col("source"))).select("doc", "id", drawn.alias("n")).where("n > 0")
    place = F.xxhash64(F.lit(seed + 1), "id", "copy")
    shuffled = (
        copies.select("doc", "id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
        .select("doc", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place")
    )
    if copy_column is None:
        return shuffled.select("doc.*")
    return shuffled.select("doc.*", "copy").withColumnRenamed("copy", copy_column)

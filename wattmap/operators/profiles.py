"""Daily export profiles and their clustering.

A profile is a meter's exported energy per half-hour of the day as a share of
its total. Clusters come from k-means: Lloyd steps run as DataFrame jobs from
k picked profiles until the assignment is a fixed point
(each centre is the mean of its members and each meter sits with its nearest
centre). Each step is one distributed pass over the profiles; only the k x 48
centre values travel to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 48  # half-hours per day
# Squared distance below which two profiles are equal but for rounding.
_SAME = 1e-20


def daily_profiles(time_of_day_export: DataFrame) -> DataFrame:
    """(meter_id, profile array<double>[48]) for meters with positive export.

    Input: exported Wh per meter and time of day (``slot`` as 'HH:mm', any
    further keys such as the month are summed over). Times are floored to
    the half-hour.
    """
    hh = F.substring("slot", 1, 2).cast("int")
    mm = F.substring("slot", 4, 2).cast("int")
    half_hour = hh * 2 + (mm >= 30).cast("int")
    per_slot = time_of_day_export.groupBy("meter_id", half_hour.alias("slot")).agg(
        F.sum("export_wh").alias("wh")
    )
    per_meter = per_slot.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "wh"))).alias("_m"),
        F.sum("wh").alias("_total"),
    )
    profile = F.expr(
        f"transform(sequence(0, {SLOTS - 1}), i -> CAST(coalesce(_m[i], 0) AS DOUBLE) / _total)"
    )
    return per_meter.filter(F.col("_total") > 0).select("meter_id", profile.alias("profile"))


def _sq_dist(centre: list[float]) -> F.Column:
    arr = ", ".join(repr(float(v)) for v in centre)
    return F.expr(
        f"aggregate(zip_with(profile, array({arr}), (a, b) -> (a - b) * (a - b)), 0D, (s, x) -> s + x)"
    )


def assign(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre per profile (ties to the lowest index), with its squared distance."""
    options = F.array(*[F.struct(_sq_dist(c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)])
    best = F.array_min(options)
    return profiles.withColumn("_best", best).select(
        "meter_id", "profile", F.col("_best.j").alias("cluster"), F.col("_best.d").alias("dist")
    )


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    rows = (
        assigned.select("cluster", F.posexplode("profile").alias("i", "v"))
        .groupBy("cluster", "i")
        .agg(F.avg("v").alias("v"))
        .collect()
    )
    out: dict[int, list[float]] = {}
    for r in rows:
        out.setdefault(r["cluster"], [0.0] * SLOTS)[r["i"]] = r["v"]
    return out


def kmeans_fixed_point(
    profiles: DataFrame, k: int, seed: int = 7, max_steps: int = 1000, tol: float = 1e-12
) -> DataFrame:
    """(meter_id, cluster) at a k-means fixed point with k non-empty clusters.

    Starts from ``k`` meters picked by a seeded hash; ``k`` is at most the
    number of meters. An empty cluster restarts at the profile farthest from
    its centre. Raises if there is no fixed point after ``max_steps``.
    """
    picks = profiles.orderBy(F.xxhash64(F.lit(seed), "meter_id"), "meter_id").limit(k).collect()
    centres = [list(map(float, r["profile"])) for r in picks]
    for _ in range(max_steps):
        assigned = assign(profiles, centres)
        means = _means(assigned)
        empty = [j for j in range(k) if j not in means]
        far = []
        if empty:
            apart = assigned.filter(F.col("dist") > _SAME).orderBy(F.desc("dist"), "meter_id")
            far = apart.limit(len(empty)).collect()
            means |= {j: list(map(float, r["profile"])) for j, r in zip(empty, far)}
        new = [means.get(j, centres[j]) for j in range(k)]
        shift = max((abs(a - b) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1)), default=0)
        centres = new
        if shift <= tol and not far:
            return _fill(assigned, empty).select("meter_id", F.col("cluster").cast("int"))
    raise RuntimeError(f"no fixed point after {max_steps} steps")


def _fill(assigned: DataFrame, empty: list[int]) -> DataFrame:
    """Give each empty cluster one member of another.

    Clusters stay empty only when every profile equals its centre, so a
    moved member is as near to its new centre as to the old one.
    """
    if not empty:
        return assigned
    stay = F.broadcast(assigned.groupBy("cluster").agg(F.min("meter_id").alias("meter_id")).select("meter_id"))  # k rows
    movers = assigned.join(stay, "meter_id", "left_anti").orderBy("meter_id").limit(len(empty)).collect()
    cluster = F.col("cluster")
    for j, r in zip(empty, movers):
        cluster = F.when(F.col("meter_id") == r["meter_id"], j).otherwise(cluster)
    return assigned.withColumn("cluster", cluster)

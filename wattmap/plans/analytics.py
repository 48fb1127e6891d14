"""Approximate summaries, audit sampling and models over readings.

* approximate distinct exporting meters and export quantiles per LGA-month
  use Spark's HyperLogLog++ and quantile-summary aggregates, which merge
  partial states from every task instead of shipping the values;
* the audit sample ranks each area's meters by a seeded hash and keeps the
  first ``size``, so membership is random yet repeatable;
* export profiles are clustered by k-means; solar presence is scored by a
  logistic regression trained on meters with a known status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wattmap.operators import profiles, solar
from wattmap.periods import Window
from wattmap.plans import reports
from wattmap.plans.jobs import meter_areas
from wattmap.plans.layers import LGA
from wattmap.sources.tables import Tables


def _lga_export_pairs(spark, data_dir, from_date, to_date) -> DataFrame:
    t, w = Tables(spark, data_dir), Window.of(from_date, to_date)
    mme = solar.meter_month_export(t.interval_readings, t.meter_status, w)
    areas = reports.distinct_meter_areas(meter_areas(t, w, LGA), LGA.label)
    return mme.join(areas, "meter_id")


def approx_exporting_meters_by_lga(spark, data_dir, from_date=None, to_date=None, rsd=0.01):
    """Approximate distinct exporting meters per LGA and month (HyperLogLog++)."""
    return (
        _lga_export_pairs(spark, data_dir, from_date, to_date)
        .groupBy("the_month", LGA.label)
        .agg(F.approx_count_distinct("meter_id", rsd).cast("double").alias("meters_estimate"))
    )


def approx_export_quantiles_by_lga(spark, data_dir, from_date=None, to_date=None, accuracy=10_000):
    """Approximate median and 90th percentile of meter-month export per LGA and month."""
    q = F.percentile_approx(
        F.col("solar_kwh_export").cast("double"), [0.5, 0.9], accuracy
    )
    return (
        _lga_export_pairs(spark, data_dir, from_date, to_date)
        .groupBy("the_month", LGA.label)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("the_month", LGA.label, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def stratified_meter_sample(spark, data_dir, from_date=None, to_date=None, size=50, seed=2024):
    """Up to ``size`` billed meters per LGA, drawn uniformly without replacement.

    Each (area, meter) pair gets the rank of a seeded 64-bit hash of its
    meter id within its area; keeping ranks 1..size is a per-area top-k that
    Spark limits within each task before the shuffle.
    """
    t, w = Tables(spark, data_dir), Window.of(from_date, to_date)
    pairs = reports.distinct_meter_areas(meter_areas(t, w, LGA), LGA.label)
    key = F.xxhash64(F.lit(seed), F.col("meter_id"))
    rank = F.row_number().over(W.partitionBy(LGA.label).orderBy(key, "meter_id"))
    return pairs.withColumn("_r", rank).filter(F.col("_r") <= size).select(LGA.label, "meter_id")


def export_profile_clusters(spark, data_dir, from_date=None, to_date=None, k=8, seed=7):
    """Cluster solar meters by the half-hourly shape of their eligible export."""
    t, w = Tables(spark, data_dir), Window.of(from_date, to_date)
    prof = profiles.daily_profiles(
        solar.eligible_time_of_day_export(t.interval_readings, t.meter_status, w)
    ).cache()
    n = prof.count()
    if n == 0:
        return spark.createDataFrame([], "meter_id string, cluster int")
    return profiles.kmeans_fixed_point(prof, min(k, n), seed)


def reading_features(readings: DataFrame) -> DataFrame:
    """Per-meter features of solar presence drawn from readings alone."""
    hour = F.hour("read_at")
    midday = (hour >= 10) & (hour < 15)
    exp = F.when(F.col("export_wh") > 0, F.col("export_wh")).otherwise(F.lit(0))
    imp = F.when(F.col("import_wh") > 0, F.col("import_wh")).otherwise(F.lit(0))
    g = readings.groupBy("meter_id").agg(
        F.avg((F.col("export_wh") > 0).cast("double")).alias("f_export_share"),
        F.sum(exp).alias("_exp"),
        F.sum(imp).alias("_imp"),
        F.sum(F.when(midday, exp).otherwise(F.lit(0))).alias("_mid_exp"),
        F.avg(F.when(midday, (F.col("export_wh") > 0).cast("double"))).alias("f_midday_export_share"),
    )
    return g.select(
        "meter_id",
        F.coalesce("f_export_share", F.lit(0.0)).alias("f_export_share"),
        F.log1p(F.col("_exp").cast("double")).alias("f_log_export"),
        F.log1p(F.col("_imp").cast("double")).alias("f_log_import"),
        F.when(F.col("_exp") > 0, F.col("_mid_exp") / F.col("_exp")).otherwise(F.lit(0.0)).alias("f_midday_of_export"),
        F.coalesce("f_midday_export_share", F.lit(0.0)).alias("f_midday_export_share"),
    )


FEATURES = ["f_export_share", "f_log_export", "f_log_import", "f_midday_of_export", "f_midday_export_share"]


def solar_presence_classifier(spark, data_dir, from_date=None, to_date=None):
    """Probability that each metered meter has solar, from its readings in the window.

    Labels come from the status history: 1 when the meter is solar-eligible in
    some month of the window, 0 when it has status rows but never is. Meters
    whose id ends in 0 or 1 are held out of training.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    t, w = Tables(spark, data_dir), Window.of(from_date, to_date)
    feats = reading_features(solar.in_reading_months(t.interval_readings, w)).cache()
    eligible = solar.solar_eligible(t.meter_status, w).select("meter_id").distinct()
    known = t.meter_status.select("meter_id").distinct()
    labels = known.join(eligible.withColumn("label", F.lit(1.0)), "meter_id", "left").fillna(0.0, ["label"])
    held_out = F.substring("meter_id", -1, 1).isin("0", "1")
    train = feats.join(labels, "meter_id").filter(~held_out)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(feats)
    return scored.select("meter_id", vector_to_array("probability")[1].alias("probability"))

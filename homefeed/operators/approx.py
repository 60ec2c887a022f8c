"""Approximate aggregates with bounded error, all computed as mergeable partial aggregates.

Each one builds a small summary per task (a HyperLogLog sketch, a quantile summary, a partial
count) and merges summaries after the shuffle, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog relative standard deviation: a 5 % error is five standard deviations away.
DISTINCT_RSD = 0.01
# Days whose sketch estimate is under this are recounted exactly, so small days are exact.
EXACT_BELOW = 1000
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Brokers at or above this share are reported (the band between 1 % and 3 % is free).
TOP_BROKER_SHARE = 0.02


def approx_distinct_properties(staged: DataFrame) -> DataFrame:
    """Estimated distinct property ids per run date; exact for small days."""
    est = staged.groupBy("run_date").agg(
        F.approx_count_distinct("property_id", DISTINCT_RSD).alias("_hll")
    )
    small_days = est.where(F.col("_hll") < EXACT_BELOW).select(F.col("run_date").alias("_day"))
    exact = (
        staged.join(small_days, F.col("run_date").eqNullSafe(F.col("_day")), "left_semi")
        .where(F.col("property_id").isNotNull())
        .select("run_date", "property_id").distinct()
        .groupBy(F.col("run_date").alias("_day")).agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, F.col("run_date").eqNullSafe(F.col("_day")), "left").select(
        "run_date",
        F.when(F.col("_hll") < EXACT_BELOW, F.coalesce(F.col("_exact"), F.lit(0)))
        .otherwise(F.col("_hll")).cast("double").alias("estimate"),
    )


def approx_price_quantiles(staged: DataFrame) -> DataFrame:
    """Median and 90th percentile sale list price per city, with a bounded rank error."""
    sale = staged.where((F.col("status") == "for_sale") & F.col("list_price").isNotNull())
    q = F.percentile_approx("list_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return sale.groupBy("city").agg(F.count(F.lit(1)).alias("listings"), q.alias("_q")).select(
        "city", "listings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_brokers(staged: DataFrame) -> DataFrame:
    """Brokers holding the largest shares of landed listings."""
    named = staged.where(F.col("broker").isNotNull())
    total = named.count()
    if total == 0:
        return named.select("broker", F.lit(0.0).alias("est_share")).limit(0)
    counts = named.groupBy("broker").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("broker", (F.col("_n") / F.lit(total)).alias("est_share")).where(
        F.col("est_share") >= TOP_BROKER_SHARE
    )

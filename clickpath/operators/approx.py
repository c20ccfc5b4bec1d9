"""Approximate summaries for cheap dashboards, each with a stated error bound.

Distinct visitors use HyperLogLog++ (`approx_count_distinct`) and quantiles
use Greenwald-Khanna summaries (`percentile_approx`); both are partial
aggregates merged across tasks, so no group is ever sorted or collected whole.
Frequent pairs are found by support pruning: an item below the support
threshold cannot be part of a frequent pair, so pairs are only generated
among frequent items and counted exactly (zero error, well inside the bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import micros, whole_minutes
from clickpath.operators.baskets import _pairs, basket_lines, item_counts, total_transactions

# Relative standard deviation of the distinct-count sketch; 0.01 keeps
# practically every estimate well within 5%.
VISITOR_RSD = 0.01
# Quantile summary accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
TIME_QUANTILES = [0.25, 0.5, 0.75, 0.9]
QUINTILE_BOUNDS = [0.2, 0.4, 0.6, 0.8]
RFM_METRICS = ["recency_days", "lifetime_purchases", "lifetime_revenue"]


def approx_daily_visitors(raw: DataFrame, rsd: float = VISITOR_RSD) -> DataFrame:
    """Estimated distinct devices per UTC day of the hit timestamp (0 for days with no device id)."""
    day = F.to_date(F.timestamp_micros("event_timestamp"))
    return raw.groupBy(day.alias("visit_date")).agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("visitors"))


def approx_time_to_convert_quantiles(depth: DataFrame, quantiles=TIME_QUANTILES,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of whole minutes from first page view to purchase per tracker session."""
    minutes = whole_minutes(micros("first_page_view_time"), micros("purchase_time"))
    values = depth.where(F.col("first_page_view_time").isNotNull() & F.col("purchase_time").isNotNull()) \
        .select(minutes.alias("m"))
    summary = values.agg(F.percentile_approx("m", list(quantiles), accuracy).alias("v"))
    return summary.select(F.posexplode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("i", "quantile"), "v") \
        .select("quantile", F.col("v")[F.col("i")].cast("long").alias("minutes"))


def approx_rfm_quintile_bounds(health: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 20/40/60/80% boundaries of recency, purchases and revenue (NULLs excluded)."""
    summary = health.agg(*[F.percentile_approx(F.col(m).cast("double"), QUINTILE_BOUNDS, accuracy).alias(m)
                           for m in RFM_METRICS])
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(k + 1).alias("boundary"),
                 F.col(m)[k].cast("double").alias("value"))
        for m in RFM_METRICS for k in range(len(QUINTILE_BOUNDS))]))
    return summary.select(rows.alias("r")).select(
        "r.metric", F.col("r.boundary").cast("int").alias("boundary"), "r.value")


def approx_frequent_pairs(items: DataFrame, phi: float = 0.001, epsilon: float = 0.0002) -> DataFrame:
    """Pairs bought together in at least phi*N transactions, with their count.

    Every returned count is exact, so it lies in [ab - epsilon*N, ab] and the
    output holds exactly the pairs with ab >= phi*N.
    """
    if not 0 <= epsilon <= phi:
        raise ValueError("need 0 <= epsilon <= phi")
    threshold = total_transactions(items).select((F.col("total_txn") * F.lit(phi)).alias("t")).scalar()
    frequent = item_counts(items).where(F.col("item_name").isNotNull() & (F.col("item_txn_count") >= threshold))
    lines = basket_lines(items).join(frequent.select("item_name"), on="item_name", how="left_semi")
    counts = _pairs(lines).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.where(F.col("estimated_count") >= threshold)

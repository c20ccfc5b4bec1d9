"""Customer health: lifetime metrics, RFM quintile scores, segments and churn risk per device.

Metrics come from the session table: the last session start, the number of
sessions, purchases and revenue, recency against an explicit `as_of` instant,
and the mean and sample deviation of whole days between consecutive
purchasing sessions. RFM scores are exact quintiles (5 best) computed without
a single-partition sort. A device is a churn risk when its current absence
exceeds its mean purchase gap by more than two deviations.

`compat=True` reproduces the figures of reports that join a device's
sessions to its purchasing sessions on the device alone, for reconciliation:
purchases and revenue come out multiplied by the number P of purchasing
sessions and the deviation is taken over S copies of each gap. The closed form
below gives the same numbers without materialising the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import MONEY_TYPE, micros, whole_days
from clickpath.functions.ranking import exact_ntiles
from clickpath.functions.sequence import with_neighbor
from clickpath.session import materialize

METRIC_COLUMNS = ["anonymous_id", "last_seen", "total_sessions", "lifetime_purchases", "lifetime_revenue",
                  "recency_days", "avg_days_between_purchases", "stddev_days_between_purchases"]
SCORE_COLUMNS = ["r_score", "f_score", "m_score", "rfm_concat_score"]
HEALTH_COLUMNS = [*METRIC_COLUMNS, *SCORE_COLUMNS, "rfm_segment", "is_high_churn_risk"]
AUDIENCE_COLUMNS = ["anonymous_id", "rfm_segment", "rfm_concat_score", "is_high_churn_risk", "lifetime_revenue",
                    "recency_days", "lifetime_purchases"]

# Segment labels, in rule order (first match wins; the last is the default).
SEGMENTS = ["Champions", "At Risk", "Recent Users", "Lost Customers", "Standard"]


def as_of_micros(as_of) -> Column:
    """An `as_of` instant (timestamp string in UTC, datetime, or Column) as epoch microseconds."""
    value = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.unix_micros(value.cast("timestamp"))


def purchase_intervals(sessions: DataFrame) -> DataFrame:
    """Whole days between the starts of a device's consecutive purchasing sessions (NULL for the first)."""
    buying = (sessions.where((F.col("total_purchases") > 0) & F.col("anonymous_id").isNotNull())
              .select("anonymous_id", "custom_session_id", "session_start_time", "session_revenue",
                      micros("session_start_time").alias("_start_us")))
    previous = with_neighbor(buying, ["anonymous_id"], "_start_us", "custom_session_id", ["_start_us"],
                             direction="previous", prefix="_prev")
    return previous.select("anonymous_id", "custom_session_id", "session_start_time", "session_revenue",
                           whole_days("_prev_start_us", "_start_us").alias("days_since_last_purchase"))


def customer_metrics(sessions: DataFrame, as_of, compat: bool = False) -> DataFrame:
    """One row per device of the session table (the NULL device is one row)."""
    base = sessions.groupBy("anonymous_id").agg(
        F.max("session_start_time").alias("last_seen"),
        F.count("custom_session_id").alias("total_sessions"),
        F.sum("total_purchases").alias("_purchases"),
        F.sum(F.col("session_revenue").cast(MONEY_TYPE)).alias("_revenue"),
        F.count(F.lit(1)).alias("_session_rows"),
    )
    gaps = purchase_intervals(sessions).groupBy("anonymous_id").agg(
        F.avg("days_since_last_purchase").alias("avg_days_between_purchases"),
        F.stddev_samp("days_since_last_purchase").alias("_sd"),
        F.var_pop("days_since_last_purchase").alias("_var_pop"),
        F.count("days_since_last_purchase").alias("_n"),
        F.count(F.lit(1)).alias("_p"),
    )
    joined = base.join(gaps, on="anonymous_id", how="left")
    if compat:
        multiplier = F.greatest(F.coalesce(F.col("_p"), F.lit(0)), F.lit(1))
        s, n = F.col("_session_rows"), F.col("_n")
        sum_sq = F.col("_var_pop") * n
        stddev = F.when(s * n >= 2, F.sqrt(s * sum_sq / (s * n - 1)))
        purchases = F.col("_purchases") * multiplier
        revenue = F.col("_revenue") * multiplier
    else:
        stddev, purchases, revenue = F.col("_sd"), F.col("_purchases"), F.col("_revenue")
    return joined.select(
        "anonymous_id", "last_seen", F.col("total_sessions").cast("long").alias("total_sessions"),
        purchases.cast("long").alias("lifetime_purchases"),
        revenue.cast("double").alias("lifetime_revenue"),
        whole_days(micros("last_seen"), as_of_micros(as_of)).alias("recency_days"),
        F.col("avg_days_between_purchases").cast("double").alias("avg_days_between_purchases"),
        stddev.cast("double").alias("stddev_days_between_purchases"),
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores of purchasing devices: recency descending, purchases and revenue ascending.

    Every order breaks ties by device id ascending, NULL first; NULL revenue
    sorts first. The input is materialized once because the quintiles read
    it for a count, a bounded sample of the sort keys and the ranking.
    """
    purchasers = materialize(metrics.where(F.col("lifetime_purchases") > 0))
    scored = exact_ntiles(purchasers, {
        "r_score": [("recency_days", False), ("anonymous_id", True)],
        "f_score": [("lifetime_purchases", True), ("anonymous_id", True)],
        "m_score": [("lifetime_revenue", True), ("anonymous_id", True)],
    })
    return scored.withColumn("rfm_concat_score", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    champions, at_risk, recent, lost, standard = SEGMENTS
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(champions))
            .when((r <= 2) & ((f >= 3) | (m >= 3)), F.lit(at_risk))
            .when((r >= 4) & (f <= 2), F.lit(recent))
            .when((r <= 2) & (f <= 2), F.lit(lost))
            .otherwise(F.lit(standard)))


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("rfm_segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def churn_flag(sigmas: float = 2.0) -> Column:
    avg, sd, recency = (F.col("avg_days_between_purchases"), F.col("stddev_days_between_purchases"),
                        F.col("recency_days"))
    risky = avg.isNotNull() & sd.isNotNull() & (sd > 0) & (recency > avg + F.lit(sigmas) * sd)
    return F.when(risky, F.lit(True)).otherwise(F.lit(False))


def purchasing_customers(metrics: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Metrics and churn flag of purchasing devices, for figures that need no quintiles."""
    return metrics.where(F.col("lifetime_purchases") > 0).withColumn("is_high_churn_risk", churn_flag(sigmas))


def churn_risk(metrics: DataFrame, sigmas: float = 2.0) -> DataFrame:
    return purchasing_customers(metrics, sigmas).select(
        "anonymous_id", "recency_days", "avg_days_between_purchases", "stddev_days_between_purchases",
        "is_high_churn_risk")


def customer_health(sessions: DataFrame, as_of, compat: bool = False, sigmas: float = 2.0) -> DataFrame:
    """The customer health mart: metrics, scores, segment and churn flag of every purchasing device."""
    scored = rfm_segments(rfm_scores(customer_metrics(sessions, as_of, compat)))
    return scored.withColumn("is_high_churn_risk", churn_flag(sigmas)).select(*HEALTH_COLUMNS)


def churn_flag_backtest(health: DataFrame, later_purchases: DataFrame) -> DataFrame:
    """How many customers of each segment and churn flag came back to buy, and for how much.

    `health` is the customer health mart as of an earlier time, `later_purchases` the purchase hits since.
    """
    came_back = (later_purchases.where(F.col("anonymous_id").isNotNull()).groupBy("anonymous_id")
                 .agg(F.lit(True).alias("returned"), F.sum(F.col("purchase_revenue").cast(MONEY_TYPE)).alias("revenue")))
    return (health.where(F.col("anonymous_id").isNotNull()).join(came_back, "anonymous_id", "left")
            .groupBy("rfm_segment", "is_high_churn_risk")
            .agg(F.count(F.lit(1)).alias("devices"), F.count("returned").alias("returned"),
                 (F.count("returned") / F.count(F.lit(1))).alias("return_rate"),
                 F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue_after")))

"""Audiences and executive figures drawn from the customer health mart.

Segment selections for campaign listings and exports, headline KPIs overall
and per segment, the acquisition-channel mix of each segment, and the what-if
revenue projection of segments under retention and order-value shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import MONEY_TYPE, exact_sum
from clickpath.operators.customers import AUDIENCE_COLUMNS

ALL_SEGMENTS = "All"

PROJECTION_COLUMNS = ["rfm_segment", "scenario_id", "month", "users", "retention", "retention_new", "ltv",
                      "ltv_new", "total_current", "total_new", "total_delta", "month_revenue_current",
                      "month_revenue_new", "retention_above_one"]


def segment_values(health: DataFrame) -> DataFrame:
    """The distinct segments present."""
    return health.select("rfm_segment").distinct()


def filter_audience(health: DataFrame, segment: str | None = None, churn_only: bool = False) -> DataFrame:
    """Rows of the given segment (all when None or 'All') and, with churn_only, churn risks only."""
    rows = health
    if segment is not None and segment != ALL_SEGMENTS:
        rows = rows.where(F.col("rfm_segment") == F.lit(segment))
    if churn_only:
        rows = rows.where(F.col("is_high_churn_risk"))
    return rows


def select_audience(health: DataFrame, segment: str | None = None, churn_only: bool = False) -> DataFrame:
    """The audience listing: seven columns of the selected customers."""
    return filter_audience(health, segment, churn_only).select(*AUDIENCE_COLUMNS)


def audience_summary(audience: DataFrame) -> DataFrame:
    """Users, mean lifetime revenue and mean recency of an audience (0 and NULLs when empty)."""
    return audience.agg(F.count(F.lit(1)).alias("users"),
                        F.avg("lifetime_revenue").alias("avg_lifetime_revenue"),
                        F.avg("recency_days").cast("double").alias("avg_recency_days"))


def _kpis():
    return [F.count(F.lit(1)).alias("customers"),
            exact_sum("lifetime_revenue").alias("revenue"),
            F.avg(F.col("lifetime_revenue").cast(MONEY_TYPE)).cast("double").alias("ltv"),
            F.avg(F.col("is_high_churn_risk").cast("double")).alias("churn_rate")]


def customer_kpis(health: DataFrame, by: tuple = ()) -> DataFrame:
    """Customers, revenue, lifetime value (mean revenue) and churn share, overall or per group."""
    if by:
        return health.groupBy(*by).agg(*_kpis())
    return health.agg(*_kpis())


def segment_acquisition_mix(health: DataFrame, raw: DataFrame) -> DataFrame:
    """Customers and revenue per segment and the traffic source that first acquired the device.

    The acquisition source is that of the device's earliest raw hit (by
    timestamp, then event id), taken with one partially aggregated `min_by`.
    """
    first_hit = (raw.where(F.col("user_pseudo_id").isNotNull())
                 .groupBy(F.col("user_pseudo_id").alias("anonymous_id"))
                 .agg(F.min_by(F.col("traffic_source.source"), F.struct("event_timestamp", "event_id"))
                      .alias("acquisition_source")))
    customers = health.where(F.col("anonymous_id").isNotNull())
    return (customers.join(first_hit, on="anonymous_id", how="left")
            .groupBy("rfm_segment", "acquisition_source")
            .agg(F.count(F.lit(1)).alias("customers"), exact_sum("lifetime_revenue").alias("revenue")))


def segment_revenue_projection(segment_kpis: DataFrame, scenarios: DataFrame, months: int = 12) -> DataFrame:
    """Per segment, scenario and month 1..months: current and shifted lifetime value and revenue.

    ret = 1 - churn share; ret' = ret(1+dr/100); ltv' = ltv(1+dr/100)(1+da/100);
    month m revenue = users * ret^m * ltv / 12, before and after. Retention is
    not capped; `retention_above_one` flags shifted retention above 1.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    dr = F.col("retention_shift_pct") / F.lit(100.0)
    da = F.col("aov_shift_pct") / F.lit(100.0)
    # One row per segment: at most the five segment labels, attached to every
    # scenario as a single scalar array.
    segments = segment_kpis.agg(F.collect_list(F.struct(
        "rfm_segment", F.col("customers").alias("users"), "ltv",
        (F.lit(1.0) - F.col("churn_rate")).alias("retention")))).scalar()
    base = scenarios.select("scenario_id", "retention_shift_pct", "aov_shift_pct",
                            F.explode(segments).alias("_seg")).select("_seg.*", "scenario_id", dr.alias("_dr"),
                                                                       da.alias("_da"))
    shifted = base.select("rfm_segment", "scenario_id", "users", "retention", "ltv",
                          (F.col("retention") * (F.lit(1.0) + F.col("_dr"))).alias("retention_new"),
                          (F.col("ltv") * (F.lit(1.0) + F.col("_dr")) * (F.lit(1.0) + F.col("_da"))).alias("ltv_new"))
    monthly = shifted.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(months))))
    m = F.col("month").cast("double")
    return monthly.select(
        "rfm_segment", "scenario_id", F.col("month").cast("int").alias("month"), "users", "retention",
        "retention_new", "ltv", "ltv_new",
        (F.col("users") * F.col("ltv")).alias("total_current"),
        (F.col("users") * F.col("ltv_new")).alias("total_new"),
        (F.col("users") * F.col("ltv_new") - F.col("users") * F.col("ltv")).alias("total_delta"),
        (F.col("users") * F.pow(F.col("retention"), m) * F.col("ltv") / F.lit(12.0)).alias("month_revenue_current"),
        (F.col("users") * F.pow(F.col("retention_new"), m) * F.col("ltv_new") / F.lit(12.0))
        .alias("month_revenue_new"),
        (F.col("retention_new") > F.lit(1.0)).alias("retention_above_one"),
    )

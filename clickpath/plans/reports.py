"""Reports on products, customers, channels and spend; each is a function (spark, data_dir, **parameters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS, exact_sum
from clickpath.operators import (anomalies, attribution, audiences, automated, baskets, change_points, cohorts, customers,
                                 drivers, lifetime, orders, page_paths, products, propensity, quality, seasonal, sessions,
                                 spend, staging)
from clickpath.operators import ordered_funnel as ordered
from clickpath.plans.jobs import Pipeline
from clickpath.session import materialize, output_root
from clickpath.sources import store
from clickpath.sources.events import read_checks, table_path


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_performance(Pipeline(spark, data_dir).raw)


def product_affinity_by_category(spark: SparkSession, data_dir: str, min_count: int = 5,
                                 min_lift: float = 1.0) -> DataFrame:
    return products.category_rules(Pipeline(spark, data_dir).raw, min_count, min_lift)


def cross_sell_offers(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return products.cross_sell_offers(p.raw, p.identities, p.rules, top_k)


def profit_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return products.profit_lifetime_value(p.raw, p.identities, spark.read.parquet(table_path(data_dir, "item_costs")))


def session_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_distribution(Pipeline(spark, data_dir).sessions)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return cohorts.repeat_purchase_rate(p.staged, p.sessions, p.identities)


def cohort_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return cohorts.cohort_retention_by_channel(p.sessions, p.identities)


def attribution_lookback_window(spark: SparkSession, data_dir: str, lookback_days: int = 30) -> DataFrame:
    p = Pipeline(spark, data_dir)
    by_model = lambda pairs: attribution.attribution_by_model(attribution.channel_attribution(
        attribution.attribution_credits(attribution.rank_touchpoints(pairs))))
    pairs = materialize(attribution.journey_pairs(p.staged, p.sessions))  # both columns come from these
    return attribution.lookback_comparison(by_model(attribution.within_lookback(pairs, lookback_days)), by_model(pairs))


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.data_driven_attribution(Pipeline(spark, data_dir).sessions)


def _score_micros(staged: DataFrame, horizon_days: int, score_time: str | None) -> int:
    if score_time is None:
        return (staged.agg(F.max("event_timestamp")).first()[0] or 0) - horizon_days * DAY_MICROS
    return staged.sparkSession.range(1).select(F.unix_micros(F.lit(score_time).cast("timestamp"))).first()[0]


def repurchase_propensity(spark: SparkSession, data_dir: str, horizon_days: int = 90,
                          score_time: str | None = None) -> DataFrame:
    """Purchase probability of every device at `score_time` (UTC), by default one horizon before the latest event."""
    staged = Pipeline(spark, data_dir).staged
    return propensity.repurchase_propensity(staged, _score_micros(staged, horizon_days, score_time), horizon_days)


def expected_lifetime_value(spark: SparkSession, data_dir: str, horizon_days: int = 90,
                            score_time: str | None = None) -> DataFrame:
    """Purchases and revenue to expect from `score_time` (UTC) on, by default one horizon before the latest event."""
    staged = Pipeline(spark, data_dir).staged
    return lifetime.expected_lifetime_value(staged, _score_micros(staged, horizon_days, score_time), horizon_days)


def page_path_patterns(spark: SparkSession, data_dir: str, min_count: int = 5, min_share: float = 0.001) -> DataFrame:
    journeys = materialize(page_paths.purchase_journeys(Pipeline(spark, data_dir).staged))
    return page_paths.page_path_patterns(journeys, min_count, min_share)


def revenue_change_points(spark: SparkSession, data_dir: str, min_days: int = 14) -> DataFrame:
    p = Pipeline(spark, data_dir)
    daily = materialize(anomalies.daily_channel_revenue(p.staged, p.sessions))
    return change_points.revenue_change_points(daily, min_days)


def churn_flag_backtest(spark: SparkSession, data_dir: str, horizon_days: int = 90, score_time: str | None = None) -> DataFrame:
    """Customer health as of `score_time` (UTC), set against purchases in the horizon after it, both ends included."""
    staged = Pipeline(spark, data_dir).staged
    score, ts = _score_micros(staged, horizon_days, score_time), F.col("event_timestamp")
    health = customers.customer_health(sessions.sessions_from_staged(staged.where(ts < score)), F.timestamp_micros(F.lit(score)))
    later = staging.purchase_events(staged).where((ts >= score) & (ts <= score + horizon_days * DAY_MICROS))
    return customers.churn_flag_backtest(health, later)


def basket_value_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order values with and without each product of the top rules."""
    p = Pipeline(spark, data_dir)
    purchases = p.raw.where((F.col("event_name") == staging.PURCHASE) & F.col("ecommerce.transaction_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("anonymous_id"), "ecommerce.transaction_id",
        F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue"), F.col("items.item_name").alias("item_names"))
    return baskets.basket_value_uplift(purchases, materialize(baskets.rule_items(baskets.top_rules(p.rules))))


def spend_budget_shift(spark: SparkSession, data_dir: str, shift_pct: float = 10) -> DataFrame:
    return spend.spend_budget_shift(materialize(channel_return_on_spend(spark, data_dir)), shift_pct)


def channel_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return spend.channel_return_on_spend(spark.read.parquet(table_path(data_dir, "ad_spend")), p.credits,
                                         spend.first_purchases(p.staged, p.sessions, p.identities))


def ordered_funnel(spark: SparkSession, data_dir: str, within_days: int = 7) -> DataFrame:
    return ordered.ordered_funnel(Pipeline(spark, data_dir).staged, within_days)


def seasonal_revenue_anomalies(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    return seasonal.seasonal_revenue_anomalies(Pipeline(spark, data_dir).daily, weeks)


def anomaly_drivers(spark: SparkSession, data_dir: str, min_share: float = 0.2) -> DataFrame:
    p = Pipeline(spark, data_dir)
    purchases = anomalies.purchases_with_channel(p.staged, p.sessions)
    return drivers.anomaly_drivers(purchases, anomalies.revenue_bands(p.daily), min_share)


def frequent_item_sets(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    return baskets.frequent_item_sets(Pipeline(spark, data_dir).items, min_count)


def purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return cohorts.purchase_survival(p.staged, p.sessions, p.identities)


def automated_traffic(spark: SparkSession, data_dir: str, min_gaps: int = 30) -> DataFrame:
    return automated.automated_traffic(Pipeline(spark, data_dir).staged, min_gaps)


def order_reconciliation(spark: SparkSession, data_dir: str, resend_seconds: int = 60) -> DataFrame:
    return orders.order_reconciliation(Pipeline(spark, data_dir).staged, resend_seconds)


def executive_overview(spark: SparkSession, data_dir: str, as_of: str | None = None, root: str | None = None) -> DataFrame:
    """Publish the marts, check them, and return one row of headline figures taken from the stored tables.

    Recency counts from `as_of`, by default the time of the latest event.
    """
    p = Pipeline(spark, data_dir, materialize_sessions=True)
    as_of = as_of or p.staged.agg(F.date_format(F.max("event_time"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    written = store.publish_tables(p.marts(as_of), root or output_root(spark, "marts"))
    stored = {name: spark.read.parquet(path) for name, path in written.items()}
    checks = quality.run_checks(spark, stored, read_checks(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if("passed").alias("checks_passed"))
    cost = spark.read.parquet(table_path(data_dir, "ad_spend")).agg(exact_sum("cost_usd").alias("cost"))
    # Three one-row tables side by side.
    return (audiences.customer_kpis(stored["customer_health"]).join(checks, F.lit(True)).join(cost, F.lit(True))
            .select("customers", "revenue", "ltv", F.try_divide("cost", "customers").alias("acquisition_cost"),
                    "churn_rate", "checks", "checks_passed",
                    F.try_divide("checks_passed", "checks").alias("pass_rate")))

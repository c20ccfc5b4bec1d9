"""Marketing spend set against the revenue and the new customers of each channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS, exact_sum, time_bucket, utc_month
from clickpath.operators.anomalies import in_sessions
from clickpath.operators.identity import resolve_identity
from clickpath.operators.staging import purchase_events


def _row(time: str, channel: str, **amounts: Column) -> list[Column]:
    """Month, channel and the three amounts of a row that counts towards one of them."""
    none = {"spend": F.lit(None).cast("double"), "attributed_revenue": F.lit(None).cast("double"),
            "new_customers": F.lit(0)}
    return [utc_month(time).alias("month"), F.lower(F.trim(channel)).alias("channel"),
            *[c.alias(name) for name, c in (none | amounts).items()]]


def first_purchases(staged: DataFrame, sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """(event_time, channel) of every customer's first purchase; the channel is the entry source of its session."""
    purchases = purchase_events(staged).where(F.col("anonymous_id").isNotNull()).select(
        "anonymous_id", "event_time", "event_id", F.col("event_timestamp").alias("_t"))
    first = (resolve_identity(purchases, identities).groupBy("global_user_id")
             .agg(F.min(F.struct("event_time", "event_id", "anonymous_id", "_t")).alias("first")).select("first.*"))
    return in_sessions(first.withColumn("_day", time_bucket("_t", DAY_MICROS)), sessions).select("event_time", "channel")


def channel_return_on_spend(spend: DataFrame, credits: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend, attributed revenue, new customers and their ratios per month and channel (names without case)."""
    rows = (spend.select(*_row("spend_date", "source", spend=F.col("cost_usd")))
            .union(credits.select(*_row("conversion_time", "channel", attributed_revenue=F.col("linear_revenue"))))
            .union(customers.select(*_row("event_time", "channel", new_customers=F.lit(1)))))
    return (rows.groupBy("month", "channel").agg(
        F.coalesce(exact_sum("spend"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum("attributed_revenue"), F.lit(0.0)).alias("attributed_revenue"),
        F.sum("new_customers").alias("new_customers"))
        .withColumns({"return_on_spend": F.try_divide("attributed_revenue", "spend"),
                      "acquisition_cost": F.try_divide("spend", "new_customers")}))


def spend_budget_shift(returns: DataFrame, shift_pct: float = 10) -> DataFrame:
    """What each channel's budget would earn with another: `shift_pct` percent of a month's spend moves at the return of either.

    One row per month and ordered pair of its channels with spend.
    """
    spending = returns.where((F.col("spend") > 0) & F.col("channel").isNotNull())
    giving = spending.select("month", F.col("channel").alias("from_channel"), F.col("return_on_spend").alias("lost"),
                             (F.col("spend") * shift_pct / 100).alias("shifted_spend"))
    taking = spending.select("month", F.col("channel").alias("to_channel"), F.col("return_on_spend").alias("gained"))
    return (giving.join(taking, "month").where(F.col("from_channel") != F.col("to_channel"))
            .select("month", "from_channel", "to_channel", "shifted_spend",
                    (F.col("shifted_spend") * F.col("lost")).alias("revenue_lost"),
                    (F.col("shifted_spend") * F.col("gained")).alias("revenue_gained"))
            .withColumn("revenue_change", F.col("revenue_gained") - F.col("revenue_lost")))

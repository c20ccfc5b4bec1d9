"""Cohorts: retention of signed-in users and lifetime value of purchasers, by starting month.

Retention follows stitched logins from the UTC month of their first session;
lifetime value follows global users (login, else device) from the month of
their first purchase. Both tables are sparse: a month without activity has no
row. Every step aggregates to user-month grain before any window, so windows
only ever see a few rows per user or per cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS, MONEY_TYPE, month_offset, utc_month, whole_days
from clickpath.operators.identity import resolve_identity
from clickpath.operators.staging import purchase_events


def first_purchase_cohorts(staged: DataFrame, identities: DataFrame) -> DataFrame:
    """First purchase time and its UTC month per global user (NULL ids form one row)."""
    purchases = resolve_identity(purchase_events(staged), identities)
    return (purchases.groupBy("global_user_id").agg(F.min("event_time").alias("first_purchase_time"))
            .withColumn("cohort_month", utc_month("first_purchase_time")))


def cohort_retention(sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """Active signed-in users per cohort month and month offset, over the cohort size."""
    user_months = (sessions.join(identities, on="anonymous_id", how="inner")
                   .select(F.col("stitched_user_id").alias("user"), utc_month("session_start_time").alias("month"))
                   .distinct())
    per_user = Window.partitionBy("user")
    active = (user_months.withColumn("cohort_month", F.min("month").over(per_user))
              .withColumn("month_number", month_offset("cohort_month", "month"))
              .groupBy("cohort_month", "month_number").agg(F.count(F.lit(1)).alias("active_users")))
    per_cohort = Window.partitionBy("cohort_month")
    return (active.withColumn("cohort_size",
                              F.max(F.when(F.col("month_number") == 0, F.col("active_users"))).over(per_cohort))
            .select("cohort_month", F.col("cohort_size").cast("long").alias("cohort_size"),
                    "month_number", F.col("active_users").cast("long").alias("active_users"),
                    (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention_rate"))
            .orderBy("cohort_month", "month_number"))


def cohort_retention_by_channel(sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """Retention of signed-in users per entry channel of their first session, cohort month and month offset."""
    first = F.min(F.struct("session_start_time", "custom_session_id", "start_source"))
    user_months = (sessions.join(identities, on="anonymous_id", how="inner")
                   .groupBy(F.col("stitched_user_id").alias("user"), utc_month("session_start_time").alias("month"))
                   .agg(first.alias("first")))
    per_user = Window.partitionBy("user")
    active = (user_months.select("month", F.min("month").over(per_user).alias("cohort_month"), F.coalesce(
        F.min("first").over(per_user)["start_source"], F.lit("direct")).alias("channel"))
        .withColumn("month_number", month_offset("cohort_month", "month"))
        .groupBy("channel", "cohort_month", "month_number").agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_users"))).over(
        Window.partitionBy("channel", "cohort_month"))
    return active.select("channel", "cohort_month", size.alias("cohort_size"), "month_number", "active_users",
                         (F.col("active_users") / size).alias("retention_rate"))


def first_purchases(sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """(global_user_id, first, second): times of each purchaser's first two purchases, `second` NULL if there is none.

    Purchases are counted by session, so an order sent twice is no second purchase.
    """
    purchases = resolve_identity(sessions.where((F.col("total_purchases") > 0) & F.col("anonymous_id").isNotNull())
                                 .select("anonymous_id", "session_start_time"), identities)
    # The rank limit is applied before the shuffle too, so a user sends at most two rows per task.
    place = F.row_number().over(Window.partitionBy("global_user_id").orderBy("session_start_time"))
    return (purchases.withColumn("place", place).where(F.col("place") <= 2).groupBy("global_user_id")
            .agg(F.min("session_start_time").alias("first"),
                 F.max(F.when(F.col("place") == 2, F.col("session_start_time"))).alias("second")))


def repeat_purchase_rate(staged: DataFrame, sessions: DataFrame, identities: DataFrame, days=(30, 60, 90)) -> DataFrame:
    """Share of each first-purchase month's purchasers whose second purchasing session starts within some days."""
    gap = F.unix_micros("second") - F.unix_micros("first")
    within = F.explode(F.array(*map(F.lit, days)))
    users = first_purchase_cohorts(staged, identities).where(F.col("global_user_id").isNotNull())
    return (users.join(first_purchases(sessions, identities), "global_user_id", "left")
            .select("cohort_month", gap.alias("gap"), within.alias("within_days"))
            .groupBy("cohort_month", "within_days")
            .agg(F.count(F.lit(1)).alias("purchasers"),
                 F.count_if(F.col("gap") <= F.col("within_days") * F.lit(DAY_MICROS)).alias("repeat_purchasers"))
            .withColumn("repeat_rate", F.col("repeat_purchasers") / F.col("purchasers")))


def purchase_survival(staged: DataFrame, sessions: DataFrame, identities: DataFrame) -> DataFrame:
    """Share of purchasers still without a second purchase after each whole day since their first.

    Someone without a second purchase is observed up to the latest event and counts until then, not as lost: the share
    falls on a day only by the part of those still observed who bought again. One row per day from 0 to the longest time,
    so the running product orders no more rows than the period has days.
    """
    end = staged.agg(F.max("event_timestamp")).scalar()
    until = F.coalesce(F.unix_micros("second"), end)
    days = first_purchases(sessions, identities).select(
        whole_days(F.unix_micros("first"), until).alias("days_since_first"), F.col("second").isNotNull().alias("again"))
    counts = days.groupBy("days_since_first").agg(F.count(F.lit(1)).alias("ended"), F.count_if("again").alias("repurchased"))
    every_day = counts.agg(F.max("days_since_first").alias("last")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("days_since_first"))
    in_order = Window.orderBy("days_since_first")
    at_risk = F.sum("ended").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    counts = (every_day.join(counts, "days_since_first", "left").na.fill(0, ["ended", "repurchased"])
              .select("days_since_first", at_risk.alias("at_risk"), "repurchased"))
    remaining = F.product(1 - F.col("repurchased") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("remaining_share", remaining)


def cohort_clv(staged: DataFrame, identities: DataFrame) -> DataFrame:
    """Per purchase cohort and month offset: buyers, revenue, running revenue and running revenue per user."""
    purchases = (resolve_identity(purchase_events(staged), identities)
                 .where(F.col("global_user_id").isNotNull()))
    user_months = purchases.groupBy("global_user_id", utc_month("event_time").alias("month")).agg(
        F.sum(F.col("purchase_revenue").cast(MONEY_TYPE)).alias("revenue"))
    per_user = Window.partitionBy("global_user_id")
    cells = (user_months.withColumn("cohort_month", F.min("month").over(per_user))
             .withColumn("month_index", month_offset("cohort_month", "month"))
             .groupBy("cohort_month", "month_index")
             .agg(F.count(F.lit(1)).alias("active_purchasers"), F.sum("revenue").alias("month_revenue")))
    per_cohort = Window.partitionBy("cohort_month")
    running = per_cohort.orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    cells = (cells.withColumn("cohort_size",
                              F.max(F.when(F.col("month_index") == 0, F.col("active_purchasers"))).over(per_cohort))
             .withColumn("cumulative_revenue", F.sum("month_revenue").over(running)))
    return (cells.select(
        "cohort_month", F.col("cohort_size").cast("long").alias("cohort_size"), "month_index",
        F.col("active_purchasers").cast("long").alias("active_purchasers"),
        F.col("month_revenue").cast("double").alias("month_revenue"),
        F.col("cumulative_revenue").cast("double").alias("cumulative_revenue"),
        (F.col("cumulative_revenue").cast("double") / F.col("cohort_size")).alias("cumulative_clv"))
        .orderBy("cohort_month", "month_index"))


def cohort_matrix(cohorts: DataFrame, offset_col: str, value_col: str, offsets=range(12)) -> DataFrame:
    """Cohort-by-offset grid `m_0..m_k` of one measure; missing cells stay NULL.

    The offsets are given, so the pivot needs no extra pass to find them. A cohort with other offsets only keeps its row.
    """
    offsets = list(offsets)
    return (cohorts.groupBy("cohort_month").pivot(offset_col, offsets).agg(F.first(value_col))
            .select("cohort_month", *[F.col(str(k)).cast("double").alias(f"m_{k}") for k in offsets])
            .orderBy("cohort_month"))

"""Anomaly drivers: which channels, devices and countries, alone or combined, made a flagged revenue day.

A group's revenue on the day is held against its mean over the days from which
the day's revenue band was made. Revenue is added up per day and full combination
first; only these sums, and only those of days near a flagged one, are then
rolled up to all coarser groups by a CUBE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MONEY_TYPE

GROUPS = ["channel", "device_category", "country"]
NOT_SET = "(not set)"


def anomaly_drivers(purchases: DataFrame, bands: DataFrame, min_share: float = 0.2, window_rows: int = 15) -> DataFrame:
    """Groups that explain at least `min_share` of the difference between a flagged day's revenue and its rolling mean.

    `purchases` are rows of `purchases_with_channel`, `bands` those of `revenue_bands` with the same `window_rows`. A group
    fixes one, two or all of channel, device category and country; NULL means not fixed, an unknown value is `(not set)`.
    Days of the band without such a purchase count as 0, those without known revenue not at all. Over all groups that fix
    the same columns, the shares of a day sum to 1, so some can be negative. Groups without purchases on the day take part.
    """
    band = Window.orderBy("purchase_date").rowsBetween(1 - window_rows, 0)
    known = F.when(F.col("daily_revenue").isNotNull(), F.col("purchase_date"))
    flagged = (bands.withColumn("_days", F.collect_list(known).over(band)).where(F.col("anomaly_flag") != "Normal")
               .select(F.col("purchase_date").alias("flagged_date"), F.size("_days").alias("days"),
                       (F.col("daily_revenue") - F.col("rolling_14d_avg_revenue")).alias("excess"),
                       F.explode("_days").alias("purchase_date")))
    sums = (purchases.select("purchase_date", "purchase_revenue", *[F.coalesce(c, F.lit(NOT_SET)).alias(c) for c in GROUPS])
            .groupBy("purchase_date", *GROUPS).agg(F.sum(F.col("purchase_revenue").cast(MONEY_TYPE)).alias("amount")))
    on_day = F.when(F.col("purchase_date") == F.col("flagged_date"), F.col("amount"))
    near = sums.join(flagged, "purchase_date").select("flagged_date", "days", "excess", *GROUPS, "amount", on_day.alias("own"))
    # All columns of the flagged day are fixed in every grouping set; the one that fixes no group is the day itself.
    rolled = near.sparkSession.sql(
        f"SELECT flagged_date AS purchase_date, {', '.join(GROUPS)}, coalesce(CAST(sum(own) AS DOUBLE), 0) AS revenue, "
        "coalesce(CAST(sum(amount) AS DOUBLE), 0) / days AS expected_revenue, excess, grouping_id() AS free "
        f"FROM {{near}} GROUP BY flagged_date, days, excess, CUBE ({', '.join(GROUPS)})", near=near)
    share = (F.col("revenue") - F.col("expected_revenue")) / F.col("excess")
    return (rolled.where(F.col("free") < 2 ** len(GROUPS) - 1).withColumn("explained_share", share)
            .where(F.col("explained_share") >= min_share).drop("excess", "free"))

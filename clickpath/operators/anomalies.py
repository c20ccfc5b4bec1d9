"""Revenue anomalies: daily purchase revenue against rolling deviation bands.

Daily revenue sums every purchase hit (a resent purchase adds revenue but no
order); orders are distinct transaction ids. The bands use the day and the
14 preceding purchase days (rows, not calendar days, so a day without any
purchase is skipped rather than counted as zero). The daily series has one row
per calendar day, so the rolling window runs over a table whose size is fixed
by the period, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS, MONEY_TYPE, time_bucket
from clickpath.operators.staging import purchase_events

BAND_COLUMNS = ["purchase_date", "daily_revenue", "daily_orders", "rolling_14d_avg_revenue",
                "rolling_14d_stddev_revenue", "upper_band", "lower_band", "anomaly_flag"]
ANOMALY_COLUMNS = ["purchase_date", "daily_revenue", "rolling_14d_avg_revenue", "upper_band", "lower_band",
                   "anomaly_flag"]


def _daily(purchases: DataFrame, keys: list) -> DataFrame:
    # Revenue per (keys, transaction) first: the order count is then a plain
    # count of non-NULL ids, with no distinct aggregate next to the sum.
    per_txn = purchases.groupBy(*keys, "transaction_id").agg(
        F.sum(F.col("purchase_revenue").cast(MONEY_TYPE)).alias("_rev"))
    return per_txn.groupBy(*keys).agg(F.sum("_rev").cast("double").alias("daily_revenue"),
                                      F.count("transaction_id").alias("daily_orders"))


def daily_revenue(staged: DataFrame) -> DataFrame:
    """Revenue and distinct orders per UTC day of purchase hits."""
    purchases = purchase_events(staged).withColumn("purchase_date", F.to_date("event_time"))
    return _daily(purchases, ["purchase_date"])


def in_sessions(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `channel`, the entry source of the session that each purchase (anonymous_id, _t, _day) belongs to."""
    spans = (sessions.where(F.col("anonymous_id").isNotNull())
             .select("anonymous_id", F.coalesce("start_source", F.lit("direct")).alias("channel"),
                     F.unix_micros("session_start_time").alias("_s"), F.unix_micros("session_end_time").alias("_e"))
             .withColumn("_day", F.explode(F.sequence(time_bucket("_s", DAY_MICROS), time_bucket("_e", DAY_MICROS)))))
    return (purchases.join(spans, on=["anonymous_id", "_day"], how="inner")
            .where((F.col("_s") <= F.col("_t")) & (F.col("_t") <= F.col("_e"))))


def purchases_with_channel(staged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Purchase hits with the entry channel of the session each belongs to.

    A device's sessions are disjoint time intervals, so a purchase belongs to
    the session whose [start, end] contains it. That range join is done as an
    equi-join on (device, day), each session listed under the days it spans,
    so the job sessionizes once and a device with many sessions spreads over
    many tasks. Purchases of the unidentified device take the entry source of
    that device's single session group.
    """
    purchases = (purchase_events(staged)
                 .select("anonymous_id", "transaction_id", "purchase_revenue", "device_category", "country",
                         F.to_date("event_time").alias("purchase_date"),
                         F.col("event_timestamp").alias("_t"),
                         time_bucket("event_timestamp", DAY_MICROS).alias("_day")))
    identified = in_sessions(purchases.where(F.col("anonymous_id").isNotNull()), sessions)
    unidentified_source = sessions.where(F.col("anonymous_id").isNull()).agg(F.max("start_source")).scalar()
    unidentified = (purchases.where(F.col("anonymous_id").isNull())
                    .withColumn("channel", F.coalesce(unidentified_source, F.lit("direct"))))
    cols = ["purchase_date", "channel", "device_category", "country", "transaction_id", "purchase_revenue"]
    return identified.select(*cols).unionByName(unidentified.select(*cols))


def daily_channel_revenue(staged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily revenue and orders per entry channel of the session each purchase belongs to."""
    return _daily(purchases_with_channel(staged, sessions), ["purchase_date", "channel"])


def revenue_bands(daily: DataFrame, window_rows: int = 15, sigmas: float = 2.0) -> DataFrame:
    """Rolling mean/deviation bands and a Spike/Drop/Normal flag per day, latest day first.

    d is the deviation, or 0 when it is NULL; bands are mean +- sigmas*d with
    the lower band floored at 0, both NULL when the mean is. A day is flagged
    only when d > 0 and its revenue is strictly outside the bands.
    """
    w = Window.orderBy("purchase_date").rowsBetween(1 - window_rows, 0)
    mean = F.avg("daily_revenue").over(w)
    sd = F.stddev_samp("daily_revenue").over(w)
    banded = daily.withColumns({"rolling_14d_avg_revenue": mean, "rolling_14d_stddev_revenue": sd})
    d = F.coalesce(F.col("rolling_14d_stddev_revenue"), F.lit(0.0))
    avg = F.col("rolling_14d_avg_revenue")
    banded = banded.withColumns({
        "upper_band": F.when(avg.isNotNull(), avg + F.lit(sigmas) * d),
        "lower_band": F.when(avg.isNotNull(), F.greatest(F.lit(0.0), avg - F.lit(sigmas) * d)),
    })
    revenue = F.col("daily_revenue")
    flag = (F.when((revenue > F.col("upper_band")) & (d > 0), F.lit("Spike"))
            .when((revenue < F.col("lower_band")) & (d > 0), F.lit("Drop"))
            .otherwise(F.lit("Normal")))
    return (banded.withColumn("anomaly_flag", flag).select(*BAND_COLUMNS)
            .orderBy(F.col("purchase_date").desc()))


def anomalous_days(bands: DataFrame) -> DataFrame:
    return bands.where(F.col("anomaly_flag") != F.lit("Normal")).select(*ANOMALY_COLUMNS)

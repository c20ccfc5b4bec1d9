"""Purchases and revenue still to come from each customer, learned from how earlier customers went on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS
from clickpath.operators.sessions import sessionize
from clickpath.operators.staging import PURCHASE
from clickpath.session import materialize

# Classes of days and of purchases double in width; the last one is open.
CLASSES = 13
# A class's own customers count as much as the overall mean once they were expected to make this many purchases.
PRIOR_PURCHASES = 1.0


def fit_rates(customers: np.ndarray, purchases: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Purchases per customer for every (recency class, frequency class), both arguments being tables of these.

    Purchases are taken as Poisson counts whose rate is a factor of the recency times a factor of the frequency. Setting
    one kind of factor to its most likely value for the other, in turn, ends at the most likely pair. A gamma prior
    draws classes with few customers towards the overall mean, which is also what no customers at all give.
    """
    mean = (purchases.sum() + PRIOR_PURCHASES) / (customers.sum() + CLASSES)
    recency, frequency = np.full(CLASSES, mean), np.ones(CLASSES)
    for _ in range(rounds):
        recency = (purchases.sum(axis=1) + PRIOR_PURCHASES) / (customers @ frequency + PRIOR_PURCHASES / mean)
        frequency = (purchases.sum(axis=0) + PRIOR_PURCHASES) / (recency @ customers + PRIOR_PURCHASES)
    return np.outer(recency, frequency)


def _class_of(count: Column) -> Column:
    return F.least(F.floor(F.log2(count + 1)), F.lit(CLASSES - 1)).cast("int")


def expected_lifetime_value(staged: DataFrame, score_micros: int, horizon_days: int = 90) -> DataFrame:
    """(anonymous_id, expected_purchases, expected_revenue, actual_purchases, actual_revenue) of earlier purchasers.

    One row per device that purchased before `score_micros`. A purchase is a session with a purchase hit. The expected
    number follows from days since the last visit and purchases so far. Its rates are those of the horizon that ends at
    the score time, among devices that had purchased before it. Revenue is that number times the device's mean
    purchase, drawn towards the mean of all. The actual figures are of the horizon from the score time, both ends included,
    and change no estimate.
    """
    horizon = horizon_days * DAY_MICROS
    ts, bought = F.col("event_timestamp"), F.col("event_name").eqNullSafe(PURCHASE)
    earlier, before = ts < score_micros - horizon, ts < score_micros
    seen = staged.where(F.col("anonymous_id").isNotNull() & (ts <= score_micros + horizon))
    revenue = lambda when: F.sum(F.when(bought & when, F.col("purchase_revenue").cast("decimal(38,18)")))
    visits = sessionize(seen).groupBy("anonymous_id", "session_index").agg(
        F.max(F.when(earlier, ts)).alias("earlier_visit"), F.max(F.when(before, ts)).alias("visit"),
        F.max((bought & earlier).cast("int")).alias("earlier"), F.max((bought & before).cast("int")).alias("past"),
        F.max((bought & before & ~earlier).cast("int")).alias("recent"), F.max((bought & ~before).cast("int")).alias("later"),
        revenue(before).alias("past_revenue"), revenue(~before).alias("later_revenue"))
    age = lambda start, visit: _class_of(F.floor((F.lit(start) - F.max(visit)) / DAY_MICROS))
    # One row per purchaser, read twice: to learn the rates and to apply them.
    devices = materialize(visits.groupBy("anonymous_id").agg(
        age(score_micros - horizon, "earlier_visit").alias("earlier_age"), age(score_micros, "visit").alias("age"),
        *[F.sum(c).alias(c) for c in ("earlier", "past", "recent", "later")],
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in ("past_revenue", "later_revenue")]
    ).where(F.col("past") > 0))

    learned = devices.groupBy(
        F.when(F.col("earlier") > 0, F.col("earlier_age")).alias("age"), _class_of(F.col("earlier")).alias("frequency")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("recent"), F.sum("past"), F.sum("past_revenue"))
    customers, purchases, sold, income = np.zeros((CLASSES, CLASSES)), np.zeros((CLASSES, CLASSES)), 0, 0.0
    for recency, frequency, n, recent, past, amount in learned.collect():  # at most one row per pair of classes
        sold, income = sold + past, income + amount
        if recency is not None:
            customers[recency, frequency], purchases[recency, frequency] = n, recent
    rates = [(i, j, float(rate)) for (i, j), rate in np.ndenumerate(fit_rates(customers, purchases))]
    table = staged.sparkSession.createDataFrame(rates, "age int, frequency int, expected_purchases double")
    mean_purchase = (F.col("past_revenue") + (income / sold if sold else 0.0)) / (F.col("past") + 1)
    return (devices.withColumn("frequency", _class_of(F.col("past"))).join(F.broadcast(table), ["age", "frequency"])
            .select("anonymous_id", "expected_purchases",
                    F.greatest(F.col("expected_purchases") * mean_purchase, F.lit(0.0)).alias("expected_revenue"),
                    F.col("later").cast("long").alias("actual_purchases"), F.col("later_revenue").alias("actual_revenue")))

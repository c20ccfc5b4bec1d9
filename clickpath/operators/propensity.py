"""Probability that a device purchases soon, learned from how earlier visitors behaved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS, time_bucket
from clickpath.operators.staging import PURCHASE

# Classes double in width; the last one is open, so there are at most 13 x 13 of them.
LAST_CLASS = 12
# A class's own rate counts as much as the overall rate once it has this many devices.
PRIOR_DEVICES = 5


def _habit(last_visit: Column, visit_days: Column) -> Column:
    """Class of a device by days since its last visit and number of days with a visit."""
    width = lambda days: F.least(F.floor(F.log2(days + 1)), F.lit(LAST_CLASS)).cast("int")
    return F.when(visit_days > 0, width(last_visit) * (LAST_CLASS + 1) + width(visit_days))


def repurchase_propensity(staged: DataFrame, score_micros: int, horizon_days: int = 90) -> DataFrame:
    """(anonymous_id, purchase_probability, purchased) for every device seen before `score_micros`.

    The probability is the share of devices with the same visiting habits one horizon earlier that purchased in the
    horizon up to the score time, drawn towards the overall share where there were few. `purchased` tells what the
    device did in the horizon after the score time, both ends included. Repeated rows change neither.
    """
    day = F.col("_day")
    # Days count back from the score time; the horizon is whole days, so both moments share them.
    days = (staged.where(F.col("anonymous_id").isNotNull()
                         & (F.col("event_timestamp") <= score_micros + horizon_days * DAY_MICROS))
            .groupBy("anonymous_id", time_bucket(F.lit(score_micros - 1) - F.col("event_timestamp"), DAY_MICROS).alias("_day"))
            .agg(F.max(F.col("event_name").eqNullSafe(PURCHASE)).alias("_bought")))
    habit_at = lambda start: _habit(F.min(F.when(day >= start, day - start)), F.count_if(day >= start))
    devices = days.groupBy("anonymous_id").agg(
        habit_at(0).alias("habit"), F.max(F.col("_bought") & (day < 0)).alias("purchased"),
        habit_at(horizon_days).alias("earlier_habit"),
        F.max(F.col("_bought") & (day >= 0) & (day < horizon_days)).alias("earlier_purchased"))
    rates = (devices.where(F.col("earlier_habit").isNotNull()).groupBy(F.col("earlier_habit").alias("habit"))
             .agg(F.count(F.lit(1)).alias("seen"), F.count_if("earlier_purchased").alias("bought")))
    overall = rates.agg(((F.coalesce(F.sum("bought"), F.lit(0)) + 1) / (F.coalesce(F.sum("seen"), F.lit(0)) + 2))).scalar()
    known = lambda name: F.coalesce(name, F.lit(0))
    return (devices.where(F.col("habit").isNotNull()).join(F.broadcast(rates), "habit", "left")
            .select("anonymous_id", ((known("bought") + PRIOR_DEVICES * overall) / (known("seen") + PRIOR_DEVICES))
                    .alias("purchase_probability"), "purchased"))

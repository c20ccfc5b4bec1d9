"""Automated traffic: devices whose events follow a rhythm that people don't have.

The pauses of a device are kept as a histogram of whole seconds. Within a
session a pause is shorter than 31 minutes, so a histogram has fewer than 1,860
entries however many events the device sends, and histograms of different tasks
simply add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MINUTE_MICROS, int_div
from clickpath.functions.sequence import with_neighbor


def automated_traffic(staged: DataFrame, min_gaps: int = 30, fast_seconds: float = 10, steady_share: float = 0.5,
                      gap_minutes: int = 30) -> DataFrame:
    """Rhythm of every device with at least `min_gaps` pauses between consecutive events of a session.

    A device is automated if its median pause is below `fast_seconds`, faster than people read, or if at least `steady_share`
    of its pauses have the same length in seconds, steadier than people click. Redelivered events count once; events
    without a device are left out.
    """
    events = (staged.where(F.col("anonymous_id").isNotNull())
              .select("event_id", "anonymous_id", "event_timestamp").dropDuplicates(["event_id"]))
    paced = with_neighbor(events, ["anonymous_id"], "event_timestamp", "event_id", ["event_timestamp"])
    pause = F.col("event_timestamp") - F.col("prev_event_timestamp")
    seconds = F.when(pause < (gap_minutes + 1) * MINUTE_MICROS, int_div(pause, 1_000_000))
    histogram = paced.groupBy("anonymous_id", seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    # The first event of a session has no pause; it only counts as an event.
    pauses = F.when(F.col("seconds").isNotNull(), F.col("n"))
    device = Window.partitionBy("anonymous_id")
    placed = histogram.select("anonymous_id", "seconds", "n", pauses.alias("pauses"), F.sum(pauses).over(device).alias("gaps"),
                              F.sum(pauses).over(device.orderBy("seconds")).alias("upto"))
    middle = lambda place: F.min(F.when(F.col("upto") * 2 >= place, F.col("seconds")))
    return (placed.groupBy("anonymous_id").agg(
        F.sum("n").alias("events"), F.max("gaps").alias("gaps"),
        ((middle(F.col("gaps")) + middle(F.col("gaps") + 1)) / 2).alias("median_gap_seconds"),
        (F.max("pauses") / F.max("gaps")).alias("top_gap_share"))
        .where(F.col("gaps") >= min_gaps)
        .withColumn("is_automated", (F.col("median_gap_seconds") < fast_seconds) | (F.col("top_gap_share") >= steady_share)))

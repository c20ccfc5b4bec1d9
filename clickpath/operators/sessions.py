"""Sessions: split each device's events by inactivity.

A session breaks when the time since the device's previous event, in whole
minutes rounded toward zero, exceeds the gap (30 by default): a gap of
30:59.999999 continues a session, 31:00 starts a new one, equal timestamps
never split. Events are ordered by time, then event id. All events of the
unidentified (NULL) device form one group with a NULL session index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import HOUR_MICROS, MINUTE_MICROS, MONEY_TYPE, time_bucket, whole_minutes
from clickpath.functions.sequence import gap_session_index

SESSION_COLUMNS = [
    "anonymous_id", "custom_session_id", "session_start_time", "session_end_time", "events_in_session",
    "total_purchases", "session_revenue", "primary_device", "geo_country", "start_source", "start_medium",
]


def sessionize(staged: DataFrame, gap_minutes: int = 30, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Staged events with a `session_index` column (all staged columns kept)."""
    gap_micros = (gap_minutes + 1) * MINUTE_MICROS
    return gap_session_index(staged, "anonymous_id", "event_timestamp", "event_id", gap_micros,
                             out="session_index", bucket_micros=bucket_micros)


def assign_sessions(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per-event session index from 1 per device (published shape)."""
    return sessionize(staged, gap_minutes).select("event_id", "anonymous_id", "event_time", "session_index")


def session_runs(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Summaries of stretches of events without a break, cut at fixed times.

    Two events in one stretch of time as long as the gap are never far enough
    apart for a break, so the events of a device in it are one run, whatever
    their order. They are added up where they are read, and only runs are
    shuffled. Runs can be merged in any grouping and order, so those of
    different inputs may be put together before `merge_runs`.
    """
    stretch = time_bucket("event_timestamp", (gap_minutes + 1) * MINUTE_MICROS)
    first = F.struct("event_timestamp", "event_id", "param_source", "param_medium")
    return staged.groupBy("anonymous_id", stretch.alias("_stretch")).agg(
        F.min("event_time").alias("session_start_time"),
        F.max("event_time").alias("session_end_time"),
        F.count("event_name").alias("events_in_session"),
        F.count_if(F.col("event_name") == F.lit("purchase")).alias("total_purchases"),
        F.sum(F.col("purchase_revenue").cast(MONEY_TYPE)).alias("session_revenue"),
        F.max("device_category").alias("primary_device"),
        F.max("country").alias("geo_country"),
        F.min(first).alias("_first")).drop("_stretch")


def join_runs(runs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The longest runs that the given ones make together: one per session, with its `session_index`.

    A device has few runs per hour however many events it sends, so its runs
    are ordered in one window. A run opens a session when it starts late enough
    after all earlier runs have ended.
    """
    in_order = Window.partitionBy("anonymous_id").orderBy("session_start_time", "session_end_time")
    before = F.max("session_end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start_time") - F.unix_micros(before)
    opens = F.coalesce(pause >= F.lit((gap_minutes + 1) * MINUTE_MICROS), F.lit(True)).cast("long")
    index = F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = runs.withColumn("_opens", opens).withColumn(
        "session_index", F.when(F.col("anonymous_id").isNotNull(), index))
    return numbered.groupBy("anonymous_id", "session_index").agg(
        F.min("session_start_time").alias("session_start_time"), F.max("session_end_time").alias("session_end_time"),
        *[F.sum(c).cast("long").alias(c) for c in ("events_in_session", "total_purchases")],
        F.sum("session_revenue").alias("session_revenue"),
        F.max("primary_device").alias("primary_device"), F.max("geo_country").alias("geo_country"),
        F.min("_first").alias("_first"))


def merge_runs(runs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Session table (published columns plus `session_index`) from runs."""
    return join_runs(runs, gap_minutes).select(
        "anonymous_id",
        F.concat("anonymous_id", F.lit("-"), F.col("session_index").cast("string")).alias("custom_session_id"),
        "session_start_time", "session_end_time", "events_in_session", "total_purchases",
        F.col("session_revenue").cast("double").alias("session_revenue"), "primary_device", "geo_country",
        F.col("_first.param_source").alias("start_source"), F.col("_first.param_medium").alias("start_medium"),
        "session_index")


def sessions_from_staged(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Session table (published columns plus `session_index`) straight from staged events, read once."""
    return merge_runs(session_runs(staged, gap_minutes), gap_minutes)


def session_engagement(session_table: DataFrame) -> DataFrame:
    """Engagement per device category: sessions, events per session, duration, bounces and converting sessions.

    Sessions of identified devices only (the unidentified-device group is not a
    real visit). Duration is whole minutes from first to last event; a bounce is
    a session with at most one named event. One partial aggregation.
    """
    visits = session_table.where(F.col("anonymous_id").isNotNull())
    minutes = whole_minutes(F.unix_micros("session_start_time"), F.unix_micros("session_end_time"))
    return visits.groupBy("primary_device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("events_in_session").alias("avg_events_per_session"),
        F.avg(minutes).alias("avg_duration_minutes"),
        F.avg((F.col("events_in_session") <= 1).cast("double")).alias("bounce_rate"),
        F.count_if(F.col("total_purchases") > 0).cast("long").alias("converting_sessions"),
        F.avg((F.col("total_purchases") > 0).cast("double")).alias("conversion_rate"),
    )


def session_distribution(session_table: DataFrame, percentiles=(10, 25, 50, 75, 90, 95, 99)) -> DataFrame:
    """Percentiles of session length and events per session, per device category; each is a value that occurs.

    Equal values are counted together first. Running counts are then taken over value ranges, and within each range
    by itself, so no task orders all sessions of a device category.
    """
    length = F.unix_micros("session_end_time") - F.unix_micros("session_start_time")
    measures = F.array(F.struct(F.lit(True).alias("is_length"), length.alias("value")),
                       F.struct(F.lit(False).alias("is_length"), F.col("events_in_session").alias("value")))
    group = ["primary_device", "is_length"]
    counts = (session_table.where(F.col("custom_session_id").isNotNull())
              .select("primary_device", F.inline(measures)).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col("value") / F.when(F.col("is_length"), 1_000_000).otherwise(1_000))))
    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counts.groupBy(*group, "range").agg(F.sum("n").alias("n"))
              .select(F.col("primary_device").alias("_device"), F.col("is_length").alias("_is_length"),
                      F.col("range").alias("_range"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                      F.sum("n").over(Window.partitionBy(*group)).alias("sessions")))
    within = Window.partitionBy(*group, "range").orderBy("value")
    placed = counts.withColumn("upto", F.sum("n").over(within)).join(
        ranges, F.col("primary_device").eqNullSafe(F.col("_device")) & (F.col("is_length") == F.col("_is_length"))
        & (F.col("range") == F.col("_range")))
    reached = lambda p: (F.col("before") + F.col("upto")) * 100 >= F.col("sessions") * p
    smallest = lambda p, is_length: F.min(F.when(reached(p) & (F.col("is_length") == is_length), F.col("value")))
    rows = F.array(*[F.struct(F.lit(p).alias("percentile"), F.max("sessions").alias("sessions"),
                              (smallest(p, True) / 1e6).alias("duration_seconds"), smallest(p, False).alias("events"))
                     for p in percentiles])
    return placed.groupBy("primary_device").agg(rows.alias("rows")).select("primary_device", F.inline("rows"))

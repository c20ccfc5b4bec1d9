"""Structured Streaming versions of the core jobs over the arriving event export.

The export folder is read as a file stream with the declared schema, in file
order; late and redelivered rows may arrive in any file, however old they are.
No job therefore drops late rows. Each micro-batch is reduced to small partial
results that can be merged in any order. When the available input is read, the
job's table is merged from the partial results of all batches and replaces the
one stored before, in one step: a late row changes its session, alert or map
entry, and none is stored twice. The partial results are:

* daily revenue and alerts: purchase hits;
* funnel: depth and first times per tracker session;
* identity map: earliest sign-in per device;
* sessions: runs of events without a break, which a late run may join up.

`stored_table` reads a job's table without running its stream.

Deduplication keeps the event ids it has seen in Spark's own state store.

Stored results and the checkpoint both lie under `root`, which should be on
storage that all machines share. Running a job again on the same `root`
continues where it stopped and takes up the files that have come since. Each
call processes the available input (`availableNow`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import anomalies, funnels, sessions, staging
from clickpath.session import output_root, use_utc
from clickpath.sources import store
from clickpath.sources.events import EVENT_TABLE, RAW_EVENT_SCHEMA
from clickpath.streaming.state import BatchTable


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw export shards in `folder` (files named web_events*.parquet) as a stream."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA).option("pathGlobFilter", f"{EVENT_TABLE}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    use_utc(spark)
    return (root or f"{output_root(spark, 'streams')}/{name}-{store.new_run_id()}").rstrip("/")


def _run(writer, root: str) -> None:
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A job's table under `root`, as its last run left it: sessions, daily_revenue, alerts, funnel or identity_map."""
    return store.read_current(spark, f"{root.rstrip('/')}/{name}")


def _store(result: DataFrame, root: str, name: str) -> DataFrame:
    store.write_version(result, f"{root}/{name}")
    return stored_table(result.sparkSession, root, name)


def collect_batches(spark: SparkSession, data_dir: str, root: str, partial: Callable[[DataFrame], DataFrame],
                    max_files_per_trigger: int | None = None,
                    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Store `partial(staged events)` of every micro-batch; returns the rows of all batches so far.

    `merge` makes fewer rows of many partial results, in the same columns.
    """
    schema = partial(staging.stage_events(spark.createDataFrame([], RAW_EVENT_SCHEMA))).schema
    table = BatchTable(spark, f"{root}/batches", schema)
    stream = event_stream(spark, data_dir, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(
        lambda batch, batch_id: table.write(partial(staging.stage_events(batch)), batch_id)), root)
    table.compact(merge)
    return table.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue and orders of all purchases that have arrived."""
    root = _root(spark, "daily_revenue", root)
    purchases = collect_batches(
        spark, data_dir, root,
        lambda staged: staging.purchase_events(staged).select(
            "event_name", "event_time", "event_timestamp", "transaction_id", "purchase_revenue"), max_files_per_trigger)
    return _store(anomalies.daily_revenue(purchases), root, "daily_revenue")


def stream_revenue_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Spike and drop alerts on daily revenue; a late purchase may add, change or withdraw one."""
    root = _root(spark, "revenue_alerts", root)
    daily = stream_daily_revenue(spark, data_dir, root, max_files_per_trigger)
    return _store(anomalies.anomalous_days(anomalies.revenue_bands(daily)), root, "alerts")


def stream_funnel_summary(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Live funnel, from the depth each tracker session has reached in any batch."""
    def deepest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*funnels.SESSION_KEYS).agg(
            F.max("max_funnel_step").alias("max_funnel_step"), F.min("first_page_view_time").alias("first_page_view_time"),
            F.min("purchase_time").alias("purchase_time"))

    root = _root(spark, "funnel", root)
    depth = collect_batches(spark, data_dir, root, funnels.depth_from_staged, max_files_per_trigger, deepest)
    return _store(funnels.funnel_summary(deepest(depth)), root, "funnel")


def stream_identity_map(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Device-to-login map: a late, earlier sign-in replaces the entry."""
    def earliest(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("anonymous_id").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("anonymous_id").agg(F.min(F.struct("event_time", "user_id")).alias("_first"))
                .select("anonymous_id", "_first.*"))

    root = _root(spark, "identity_map", root)
    sign_ins = collect_batches(spark, data_dir, root, earliest, max_files_per_trigger, earliest)
    found = earliest(sign_ins).select("anonymous_id", F.col("user_id").alias("stitched_user_id"))
    return _store(found, root, "identity_map")


def stream_sessions(spark: SparkSession, data_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of all events that have arrived, each once; those still open end with their last event so far."""
    root = _root(spark, "sessions", root)
    runs = collect_batches(spark, data_dir, root, sessions.session_runs, max_files_per_trigger, sessions.join_runs)
    return _store(sessions.merge_runs(runs).select(*sessions.SESSION_COLUMNS), root, "sessions")


def stream_dedup_events(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each event id appended once to a clean Parquet table (copies are identical, so any copy will do)."""
    root = _root(spark, "dedup", root)
    deduped = event_stream(spark, data_dir, max_files_per_trigger).dropDuplicates(["event_id"])
    _run(deduped.writeStream.format("parquet").option("path", f"{root}/clean"), root)
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(f"{root}/clean").select(
        "event_id", "event_date", "event_timestamp", "event_name", "user_pseudo_id")

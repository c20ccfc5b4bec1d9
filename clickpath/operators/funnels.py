"""Funnels: how deep tracker sessions get into the five-step purchase funnel.

A session is a (device, tracker session id) pair; a NULL device is a group
value of its own. Depth is the deepest step seen, in any order, so a session
with only a purchase counts at every step and the counts never increase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import micros, whole_minutes
from clickpath.functions.sequence import with_neighbor

# Funnel event names in step order (step 1 to 5) and their display labels.
FUNNEL_STEPS = ["page_view", "view_item", "add_to_cart", "begin_checkout", "purchase"]
STEP_LABELS = ["Page View", "View Item", "Add to Cart", "Begin Checkout", "Purchase"]
STEP_COLUMNS = ["step_1_page_view", "step_2_view_item", "step_3_add_to_cart", "step_4_checkout",
                "step_5_purchase"]
SUMMARY_COLUMNS = ["total_sessions", *STEP_COLUMNS, "avg_time_to_convert_minutes"]
SESSION_KEYS = ["anonymous_id", "session_id"]


def funnel_step(name_col: str = "event_name"):
    expr = None
    for number, name in enumerate(FUNNEL_STEPS, start=1):
        cond = F.col(name_col) == F.lit(name)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.cast("int")


def funnel_events(staged: DataFrame) -> DataFrame:
    """The five funnel events of tracker sessions with their step and the next funnel event.

    The next event is found per (device, session id) by (time, event id) with
    a bucketed `lead`, so one long session does not sort in a single task.
    """
    kept = (staged.where(F.col("event_name").isin(FUNNEL_STEPS) & F.col("session_id").isNotNull())
            .select("event_id", "anonymous_id", "session_id", "event_name", "event_time", "event_timestamp"))
    nexts = with_neighbor(kept, SESSION_KEYS, "event_timestamp", "event_id", ["event_name", "event_time"],
                          direction="next")
    return nexts.select("event_id", "anonymous_id", "session_id", "event_name", "event_time",
                        "next_event_name", "next_event_time", funnel_step().alias("funnel_step"))


def _depth_aggregates(step):
    return [
        F.max(step).alias("max_funnel_step"),
        F.min(F.when(step == 1, F.col("event_time"))).alias("first_page_view_time"),
        F.min(F.when(step == 5, F.col("event_time"))).alias("purchase_time"),
    ]


def session_funnel_depth(funnel: DataFrame) -> DataFrame:
    """Per (device, session id): deepest step, first page-view time and first purchase time."""
    return funnel.groupBy(*SESSION_KEYS).agg(*_depth_aggregates(F.col("funnel_step")))


def depth_from_staged(staged: DataFrame, with_channel: bool = False) -> DataFrame:
    """Session depth in one aggregation over staged events (no per-event ordering needed).

    With `with_channel`, the entry source of the session (the `source`
    parameter of its first event of any name, by time then event id, or
    'direct') is taken in the same pass.
    """
    tracked = staged.where(F.col("session_id").isNotNull())
    step = funnel_step()
    aggs = _depth_aggregates(step)
    if with_channel:
        aggs.append(F.min_by(F.col("param_source"), F.struct("event_timestamp", "event_id")).alias("_entry"))
    depth = tracked.groupBy(*SESSION_KEYS).agg(*aggs).where(F.col("max_funnel_step").isNotNull())
    if with_channel:
        depth = depth.withColumn("channel", F.coalesce("_entry", F.lit("direct"))).drop("_entry")
    return depth


def _minutes_to_convert(depth: DataFrame):
    return whole_minutes(micros("first_page_view_time"), micros("purchase_time"))


def _step_counts(depth_col):
    counts = [F.count_if(depth_col >= k).cast("long").alias(STEP_COLUMNS[k - 1]) for k in range(1, 5)]
    counts.append(F.count_if(depth_col == 5).cast("long").alias(STEP_COLUMNS[4]))
    return counts


def funnel_summary(depth: DataFrame, compat: bool = False) -> DataFrame:
    """One row: sessions in total and at or beyond each step, and mean whole minutes to convert.

    By default sessions are (device, session id) pairs. With `compat`, counts
    are distinct session ids: an id's depth is its deepest across devices, so
    the distinct counts come from one grouping by id instead of six distinct
    aggregates. The mean time is over pairs in both modes.
    """
    avg_minutes = F.avg(_minutes_to_convert(depth)).alias("avg_time_to_convert_minutes")
    if not compat:
        return depth.agg(F.count(F.lit(1)).alias("total_sessions"), *_step_counts(F.col("max_funnel_step")),
                         avg_minutes)
    per_id = depth.groupBy("session_id").agg(F.max("max_funnel_step").alias("_depth"))
    return per_id.agg(F.count(F.lit(1)).alias("total_sessions"), *_step_counts(F.col("_depth")),
                      depth.agg(avg_minutes).scalar().alias("avg_time_to_convert_minutes"))


def funnel_by_channel(depth_with_channel: DataFrame) -> DataFrame:
    """Funnel counts per entry channel of the tracker session."""
    return depth_with_channel.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total_sessions"), *_step_counts(F.col("max_funnel_step")))


def funnel_steps(summary: DataFrame) -> DataFrame:
    """One row per step: sessions, share of step one, drop-off to the next step (NULL on zero division)."""
    v = [F.col(c).cast("double") for c in STEP_COLUMNS]
    rows = []
    for i in range(5):
        drop = F.try_divide(v[i] - v[i + 1], v[i]) if i < 4 else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(i + 1).alias("step_number"), F.lit(STEP_LABELS[i]).alias("step"),
                             F.col(STEP_COLUMNS[i]).alias("sessions"),
                             F.try_divide(v[i], v[0]).alias("share_of_first"),
                             drop.alias("drop_to_next")))
    return summary.select(F.explode(F.array(*rows)).alias("_s")).select(
        F.col("_s.step_number").cast("int").alias("step_number"), "_s.step",
        F.col("_s.sessions").cast("long").alias("sessions"),
        F.col("_s.share_of_first").cast("double").alias("share_of_first"),
        F.col("_s.drop_to_next").cast("double").alias("drop_to_next"))


def funnel_kpis(summary: DataFrame) -> DataFrame:
    """Overall conversion, mean time to convert, and the largest step drop (earliest step on a tie)."""
    steps = funnel_steps(summary).where(F.col("step_number") <= 4)
    labels = F.array(*[F.lit(label) for label in STEP_LABELS])
    candidate = steps.where(F.col("drop_to_next").isNotNull())
    best = candidate.agg(F.max_by(F.struct("drop_to_next", "step_number"),
                                  F.struct(F.col("drop_to_next"), -F.col("step_number")))).scalar()
    head = summary.select(
        F.try_divide(F.col("step_5_purchase").cast("double"), F.col("step_1_page_view").cast("double"))
        .alias("overall_conversion"), "avg_time_to_convert_minutes", best.alias("_b"))
    return head.select(
        F.col("overall_conversion").cast("double").alias("overall_conversion"),
        "avg_time_to_convert_minutes",
        F.col("_b.drop_to_next").alias("largest_drop"),
        F.element_at(labels, F.col("_b.step_number").cast("int")).alias("drop_from_step"),
        F.element_at(labels, F.col("_b.step_number").cast("int") + 1).alias("drop_to_step"))

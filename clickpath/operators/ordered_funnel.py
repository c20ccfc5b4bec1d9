"""Ordered funnel: how far devices get through steps that must happen in order and within a time limit.

A device's events run through a state machine that keeps, for every step, the
latest start from which the step has been reached; a later start leaves more
time, so earlier ones can be forgotten. One automated device can hold a large
share of all events, so no task orders a whole device: each hour is summed up
by itself, and the summaries, at most one per device and hour, are then merged
in time order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS, HOUR_MICROS, time_bucket
from clickpath.operators.funnels import FUNNEL_STEPS, STEP_LABELS, funnel_step


def _started(step: int) -> str:
    """Latest start of a sequence that lies in the hour up to `step`."""
    return f"started_{step}"


def _reached(done: int, step: int) -> str:
    """Earliest time in the hour at which a sequence that had `done` steps before the hour gets to `step`."""
    return f"reached_{done}_{step}"


def summarize_hour(events: Column, steps: int, limit: int) -> Column:
    """What the events (`t`, `event_id`, `step`) of one hour, in order, do to sequences begun before or within it."""
    later = [(i, j) for i in range(1, steps) for j in range(i + 1, steps + 1)]
    names = [*map(_started, range(1, steps + 1)), *(_reached(i, j) for i, j in later)]

    def after(state: Column, event: Column) -> Column:
        t, is_step = event["t"], lambda j: event["step"] == j
        new = {_started(1): F.when(is_step(1), t).otherwise(state[_started(1)])}
        for j in range(2, steps + 1):
            start, own = state[_started(j - 1)], state[_started(j)]
            new[_started(j)] = F.when(is_step(j) & (t - start <= limit), F.greatest(own, start)).otherwise(own)
        for i, j in later:
            own, ready = state[_reached(i, j)], F.lit(True) if j == i + 1 else state[_reached(i, j - 1)].isNotNull()
            new[_reached(i, j)] = F.when(own.isNull() & is_step(j) & ready, t).otherwise(own)
        return F.struct(*[new[name].alias(name) for name in names])

    nothing = F.struct(*[F.lit(None).cast("long").alias(name) for name in names])
    return F.aggregate(events, nothing, after)


def merge_hours(hours: Column, steps: int, limit: int) -> Column:
    """Latest start per step, as an array, after all hours' summaries in time order."""

    def after(starts: Column, hour: Column) -> Column:
        best = []
        for j in range(1, steps + 1):
            carried = [F.when(hour[_reached(i, j)] - starts[i - 1] <= limit, starts[i - 1]) for i in range(1, j)]
            known = [starts[j - 1], hour[_started(j)], *carried]
            best.append(reduce(lambda a, b: F.greatest(a, b), known))
        return F.array(*best)

    return F.aggregate(hours, F.array(*[F.lit(None).cast("long")] * steps), after)


def ordered_funnel(staged: DataFrame, within_days: int = 7) -> DataFrame:
    """One row per funnel step: devices that reach it, their share of step one, and the share lost before the next step.

    A device reaches step n with n events, one for each of the first n steps, each later than the one before (by time,
    then event id), and the last at most `within_days` times 24 hours after the first. Other events may lie between,
    visits play no part, and any page view may be the start. Repeated rows change nothing; events without a device are
    left out. A share of nothing is NULL.
    """
    steps, limit = len(FUNNEL_STEPS), within_days * DAY_MICROS
    events = (staged.where(F.col("event_name").isin(FUNNEL_STEPS) & F.col("anonymous_id").isNotNull())
              .select("anonymous_id", time_bucket("event_timestamp", HOUR_MICROS).alias("hour"),
                      F.struct(F.col("event_timestamp").alias("t"), "event_id", funnel_step().alias("step")).alias("event")))
    hours = (events.groupBy("anonymous_id", "hour").agg(F.sort_array(F.collect_list("event")).alias("events"))
             .select("anonymous_id", F.struct("hour", summarize_hour(F.col("events"), steps, limit).alias("done")).alias("hour")))
    devices = (hours.groupBy("anonymous_id").agg(F.sort_array(F.collect_list("hour")).alias("hours"))
               .select(F.size(F.array_compact(merge_hours(F.col("hours.done"), steps, limit))).alias("depth")))
    counts = devices.agg(*[F.count_if(F.col("depth") >= n).alias(f"s{n}") for n in range(1, steps + 1)])
    share = lambda n, of: F.try_divide(F.col(f"s{n}").cast("double"), F.col(f"s{of}").cast("double"))
    rows = [F.struct(F.lit(n).alias("step_number"), F.lit(STEP_LABELS[n - 1]).alias("step"), F.col(f"s{n}").alias("devices"),
                     share(n, 1).alias("share_of_first"),
                     (1 - share(n + 1, n) if n < steps else F.lit(None).cast("double")).alias("drop_to_next"))
            for n in range(1, steps + 1)]
    return counts.select(F.inline(F.array(*rows)))

"""Attribution: credit purchase revenue to the marketing channels of earlier sessions.

A conversion's journey is every session of the purchasing device that
started at or before the purchase, with no lookback limit. Purchases sharing a
transaction id form one journey (so a shared placeholder id merges unrelated
purchases). Five models split revenue over the journey: first touch, last
touch, linear, U-shaped (40/20/40) and position decay (each step back halves).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import DAY_MICROS, exact_sum, micros, time_bucket
from clickpath.functions.sequence import bucketed_row_number
from clickpath.operators.identity import resolve_identity
from clickpath.operators.staging import purchase_events

MODEL_COLUMNS = ["first_touch_revenue", "last_touch_revenue", "linear_revenue", "ushaped_revenue",
                 "time_decay_revenue"]
# Display labels of the five models, in the order of MODEL_COLUMNS.
MODEL_LABELS = ["First Touch", "Last Touch", "Linear", "U-Shaped", "Time Decay"]

TOUCHPOINT_COLUMNS = ["transaction_id", "conversion_time", "purchase_revenue", "custom_session_id",
                      "session_start_time", "channel", "touchpoint_rank", "total_touchpoints"]
CREDIT_COLUMNS = ["transaction_id", "custom_session_id", "channel", "touchpoint_rank", "total_touchpoints",
                  "purchase_revenue", *MODEL_COLUMNS]

UNTAGGED_CHANNEL = "direct"


def purchase_touch_attribution(staged: DataFrame, identities: DataFrame) -> DataFrame:
    """Each purchase tagged with the source/medium of its user's first and last purchase events.

    Users are global user ids (NULL ids form one group); purchase events are
    ordered by (time, event id). Exact duplicate output tuples collapse.
    """
    purchases = resolve_identity(purchase_events(staged), identities)
    order = F.struct("event_timestamp", "event_id")
    touch = F.struct("param_source", "param_medium")
    per_user = purchases.groupBy("global_user_id").agg(
        F.min_by(touch, order).alias("_first"), F.max_by(touch, order).alias("_last"))
    joined = purchases.alias("p").join(
        per_user.alias("u"), F.col("p.global_user_id").eqNullSafe(F.col("u.global_user_id")), "inner")
    return joined.select(
        F.col("p.global_user_id").alias("global_user_id"), "transaction_id", "purchase_revenue", "event_time",
        F.col("_first.param_source").alias("first_touch_source"),
        F.col("_first.param_medium").alias("first_touch_medium"),
        F.col("_last.param_source").alias("last_touch_source"),
        F.col("_last.param_medium").alias("last_touch_medium"),
    ).distinct()


def journey_pairs(staged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Conversion x earlier-session pairs, with the session's device category; not ranked yet.

    The range join (same device, session start <= purchase time) is done in
    two equi-joins so that a device with a huge number of sessions is spread
    over many tasks: conversions are first paired with the days on which their
    device was active (at most one row per device and day, a partial aggregate
    straight from the events, so the session table is not read twice), then
    joined to the sessions on (device, session-start day); days without a
    session start simply find no partner.
    """
    conversions = (purchase_events(staged)
                   .where(F.col("transaction_id").isNotNull() & F.col("anonymous_id").isNotNull())
                   .select("anonymous_id", "transaction_id",
                           F.col("event_time").alias("conversion_time"),
                           F.col("event_timestamp").alias("_conv_us"),
                           "purchase_revenue"))
    touch_sessions = (sessions.where(F.col("anonymous_id").isNotNull())
                      .select("anonymous_id", "custom_session_id", "session_start_time", "primary_device",
                              F.coalesce("start_source", F.lit(UNTAGGED_CHANNEL)).alias("channel"),
                              micros("session_start_time").alias("_start_us"))
                      .withColumn("_day", time_bucket("_start_us", DAY_MICROS)))
    device_days = (staged.where(F.col("anonymous_id").isNotNull())
                   .select("anonymous_id", time_bucket("event_timestamp", DAY_MICROS).alias("_day")).distinct())
    conversion_days = (conversions.join(device_days, on="anonymous_id", how="inner")
                       .where(F.col("_day") <= time_bucket("_conv_us", DAY_MICROS)))
    return (conversion_days.join(touch_sessions, on=["anonymous_id", "_day"], how="inner")
            .where(F.col("_start_us") <= F.col("_conv_us")))


def within_lookback(pairs: DataFrame, days: int) -> DataFrame:
    """Pairs whose session started at most `days` times 24 hours before the purchase."""
    return pairs.where(F.col("_conv_us") - F.col("_start_us") <= F.lit(days * DAY_MICROS))


def rank_touchpoints(pairs: DataFrame) -> DataFrame:
    """Pairs numbered in time within their transaction.

    The numbering is bucketed by session-start day, because a shared placeholder
    transaction id can gather a large share of all pairs.
    """
    ranked = bucketed_row_number(
        pairs, ["transaction_id"], F.col("_day"),
        [F.col("session_start_time").asc(), F.col("custom_session_id").asc(),
         F.col("conversion_time").asc(), F.col("purchase_revenue").asc_nulls_first()],
        out="touchpoint_rank", total="total_touchpoints")
    return ranked.select(*TOUCHPOINT_COLUMNS, "primary_device")


def journey_touchpoints(staged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every conversion's journey: its earlier sessions, ranked."""
    return rank_touchpoints(journey_pairs(staged, sessions))


def conversion_touchpoints(staged: DataFrame, sessions: DataFrame) -> DataFrame:
    """Published shape of the journeys."""
    return journey_touchpoints(staged, sessions).select(*TOUCHPOINT_COLUMNS)


def attribution_credits(touchpoints: DataFrame) -> DataFrame:
    """Five model credits per touchpoint: revenue times the model's weight.

    The decay weight 2^(r-n) is normalised by its sum over the journey's n
    touchpoints, which is the geometric series 2 - 2^(1-n); no join back to a
    per-transaction aggregate is needed.
    """
    r, n = F.col("touchpoint_rank"), F.col("total_touchpoints")
    revenue = F.col("purchase_revenue")
    one, zero = F.lit(1.0), F.lit(0.0)
    first = F.when(r == 1, one).otherwise(zero)
    last = F.when(r == n, one).otherwise(zero)
    linear = one / n
    ushaped = (F.when(n == 1, one).when(n == 2, F.lit(0.5))
               .when((r == 1) | (r == n), F.lit(0.4))
               .otherwise(F.lit(0.2) / (n - 2)))
    decay = F.pow(F.lit(2.0), r - n) / (F.lit(2.0) - F.pow(F.lit(2.0), 1 - n))
    extra = [c for c in ("primary_device", "conversion_time") if c in touchpoints.columns]
    return touchpoints.select(
        "transaction_id", "custom_session_id", "channel", "touchpoint_rank", "total_touchpoints",
        "purchase_revenue",
        (revenue * first).alias("first_touch_revenue"),
        (revenue * last).alias("last_touch_revenue"),
        (revenue * linear).alias("linear_revenue"),
        (revenue * ushaped).alias("ushaped_revenue"),
        (revenue * decay).alias("time_decay_revenue"),
        *extra,
    )


def _model_sums():
    # Plain doubles: a long journey has credits far below any fixed number of decimals.
    return [F.sum(c).alias(c) for c in MODEL_COLUMNS]


def channel_attribution(credits: DataFrame) -> DataFrame:
    """Revenue per channel under the five models, by linear revenue descending."""
    return (credits.groupBy("channel").agg(*_model_sums())
            .orderBy(F.col("linear_revenue").desc_nulls_last(), F.col("channel").asc()))


def channel_attribution_by_device(credits: DataFrame) -> DataFrame:
    """Revenue per channel and device category of the touchpoint's session."""
    return credits.groupBy("channel", "primary_device").agg(*_model_sums())


def attribution_by_model(channels: DataFrame) -> DataFrame:
    """Long form: one row per channel and model label."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(label).alias("model"), F.col(column).alias("revenue"))
        for label, column in zip(MODEL_LABELS, MODEL_COLUMNS)]))
    return channels.select("channel", stacked.alias("_m")).select("channel", "_m.model", "_m.revenue")


def lookback_comparison(limited: DataFrame, unlimited: DataFrame) -> DataFrame:
    """Revenue per channel and model within a lookback window, beside that of the unlimited journeys.

    Both inputs have the rows of `attribution_by_model`; a channel without a session in the window has NULL revenue.
    """
    return (unlimited.withColumnRenamed("revenue", "unlimited_revenue").join(limited, ["channel", "model"], "left")
            .select("channel", "model", "revenue", "unlimited_revenue"))


def channel_steps(sessions: DataFrame) -> DataFrame:
    """How often each step between channels was taken: (source, target, converts, steps).

    A NULL `source` is the start of a path, a NULL `target` its end, with `converts` telling whether in a purchase.
    A session with a purchase ends its path, and the device's next session starts a new one.
    """
    in_order = Window.partitionBy("anonymous_id").orderBy("session_start_time", "custom_session_id")
    visits = sessions.where(F.col("anonymous_id").isNotNull()).select(
        "anonymous_id", "session_start_time", "custom_session_id", (F.col("total_purchases") > 0).alias("bought"),
        F.coalesce("start_source", F.lit(UNTAGGED_CHANNEL)).alias("channel"))
    visits = visits.select("channel", "bought", F.lead("channel").over(in_order).isNull().alias("last"), F.when(
        ~F.lag("bought").over(in_order), F.lag("channel").over(in_order)).alias("before"))
    entered = F.struct(F.col("before").alias("source"), F.col("channel").alias("target"), F.lit(False).alias("converts"))
    ended = F.when(F.col("bought") | F.col("last"), F.struct(
        F.col("channel").alias("source"), F.lit(None).cast("string").alias("target"), F.col("bought").alias("converts")))
    return (visits.select(F.explode(F.array_compact(F.array(entered, ended))).alias("step")).select("step.*")
            .groupBy("source", "target", "converts").agg(F.count(F.lit(1)).alias("steps")))


def removal_effects(steps: list[tuple[str | None, str | None, bool, int]]) -> dict[str, float | None]:
    """Share of conversions lost without each channel, in the Markov chain that the counted steps describe.

    A conversion is lost when its path visits the channel, so the loss is the chance of ever reaching the channel
    times the chance of converting from there. Both follow from the expected numbers of visits.
    """
    channels = sorted({target for _, target, _, _ in steps if target is not None})
    at = {None: 0, **{c: i for i, c in enumerate(channels, 1)}}
    moves, converts, total = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for source, target, bought, n in steps:
        total[at[source]] += n
        if target is not None:
            moves[at[source], at[target]] += n
        elif bought:
            converts[at[source]] += n
    if not channels:
        return {}
    visits = np.linalg.inv(np.eye(len(at)) - moves / total[:, None])
    chance = visits @ (converts / total)
    if not converts.any():
        return dict.fromkeys(channels)
    return {c: float(visits[0, i] / visits[i, i] * chance[i] / chance[0]) for i, c in enumerate(channels, 1)}


def data_driven_attribution(sessions: DataFrame) -> DataFrame:
    """Credit per channel by the conversions that would be lost without it, learned from all paths.

    Only the counted steps between channels come to the driver: at most one row per pair of channels.
    """
    effects = removal_effects([tuple(r) for r in channel_steps(sessions).collect()])
    total = sum(e or 0.0 for e in effects.values())
    rows = [(c, e, e / total if total else None) for c, e in effects.items()]
    sold = sessions.where(F.col("anonymous_id").isNotNull() & (F.col("total_purchases") > 0)).agg(exact_sum("session_revenue"))
    return (sessions.sparkSession.createDataFrame(rows, "channel string, removal_effect double, conversion_share double")
            .withColumn("attributed_revenue", F.col("conversion_share") * sold.scalar()))

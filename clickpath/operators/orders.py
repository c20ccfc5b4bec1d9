"""Order reconciliation: each order once, beside the revenue that repeated and resent purchase hits add to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import exact_sum
from clickpath.functions.sequence import gap_session_index
from clickpath.operators.staging import purchase_events


def order_reconciliation(staged: DataFrame, resend_seconds: int = 60) -> DataFrame:
    """One row per order: its first purchase hit, the revenue all its hits report, and their number.

    Hits of a device with the same transaction id belong to one order while each comes at most `resend_seconds` after the
    one before, so unrelated purchases that share a placeholder id stay apart. An unknown device or id is a value of its
    own. The orders' reported revenue adds up to the daily revenue.
    """
    # NULL fields are left out of the JSON text, which tells them from all strings.
    key = F.to_json(F.struct("anonymous_id", "transaction_id"))
    hits = gap_session_index(purchase_events(staged).withColumn("_key", key), "_key", "event_timestamp", "event_id",
                             resend_seconds * 1_000_000 + 1, out="_order")
    first = F.min(F.struct("event_timestamp", "event_id", "event_time", "purchase_revenue"))
    return (hits.groupBy("anonymous_id", "transaction_id", "_order")
            .agg(first.alias("_first"), exact_sum("purchase_revenue").alias("reported_revenue"), F.count(F.lit(1)).alias("hits"))
            .select("_first.event_id", F.col("_first.event_time").alias("order_time"), "anonymous_id", "transaction_id",
                    F.col("_first.purchase_revenue").alias("order_revenue"), "reported_revenue", "hits"))

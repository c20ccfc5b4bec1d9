"""Staging: flatten the nested export into typed, named columns.

Staging neither filters nor deduplicates: redelivered hits stay, and every
later operator states how it treats them. Text is kept exactly as collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import event_param

STAGED_COLUMNS = [
    "event_id", "event_date", "event_timestamp", "event_time", "event_name", "anonymous_id", "user_id",
    "device_category", "operating_system", "browser", "continent", "country", "city",
    "start_source", "start_medium", "start_campaign", "page_location", "session_id", "session_number",
    "param_source", "param_medium", "param_campaign", "purchase_revenue", "transaction_id",
    "total_item_quantity",
]

PURCHASE = "purchase"


def stage_events(raw: DataFrame) -> DataFrame:
    """One row per raw hit with device, geo, traffic and order fields lifted and six parameters extracted.

    `event_time` is the microsecond timestamp as a UTC instant; `anonymous_id`
    is the device id. Parameters take the first entry with the exact key and
    the slot of their type; anything else gives NULL.
    """
    return raw.select(
        "event_id",
        "event_date",
        "event_timestamp",
        F.timestamp_micros("event_timestamp").alias("event_time"),
        "event_name",
        F.col("user_pseudo_id").alias("anonymous_id"),
        "user_id",
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("operating_system"),
        F.col("device.web_info.browser").alias("browser"),
        F.col("geo.continent").alias("continent"),
        F.col("geo.country").alias("country"),
        F.col("geo.city").alias("city"),
        F.col("traffic_source.source").alias("start_source"),
        F.col("traffic_source.medium").alias("start_medium"),
        F.col("traffic_source.name").alias("start_campaign"),
        event_param("page_location", "string_value").alias("page_location"),
        event_param("ga_session_id", "int_value").alias("session_id"),
        event_param("ga_session_number", "int_value").alias("session_number"),
        event_param("source", "string_value").alias("param_source"),
        event_param("medium", "string_value").alias("param_medium"),
        event_param("campaign", "string_value").alias("param_campaign"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
    )


def purchase_events(staged: DataFrame) -> DataFrame:
    """Staged rows of `purchase` hits (exact name; a custom `Purchase` event is not one)."""
    return staged.where(F.col("event_name") == F.lit(PURCHASE))


def stage_items(raw: DataFrame) -> DataFrame:
    """One row per item element of each purchase hit that has a transaction id.

    Empty lists give no row; elements with NULL fields still give one; repeated
    hits and repeated elements each give their own row.
    """
    purchases = raw.where((F.col("event_name") == F.lit(PURCHASE)) & F.col("ecommerce.transaction_id").isNotNull())
    exploded = purchases.select(F.col("ecommerce.transaction_id").alias("transaction_id"),
                                F.explode("items").alias("item"))
    return exploded.select("transaction_id",
                           F.col("item.item_id").alias("item_id"),
                           F.col("item.item_name").alias("item_name"),
                           F.col("item.price").alias("price"))

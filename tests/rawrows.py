"""Builders for small hand-made raw export rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from clickpath.sources.events import RAW_EVENT_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
_next_id = [1]


BASE_US = int(BASE.timestamp()) * 1_000_000


def micros(minutes: float = 0, days: float = 0, seconds: float = 0) -> int:
    return BASE_US + round(days * 86_400_000_000 + minutes * 60_000_000 + seconds * 1_000_000)


def param(key, string=None, integer=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "double_value": double}}


def hit(device, ts, name="page_view", *, user=None, source=None, medium=None, session=None, category="mobile",
        country="Germany", revenue=None, txn=None, items=(), params=None, event_id=None, event_date="20240101",
        traffic=None):
    if event_id is None:
        event_id = _next_id[0]
        _next_id[0] += 1
    if params is None:
        params = []
        if session is not None:
            params.append(param("ga_session_id", integer=session))
        if source is not None:
            params.append(param("source", string=source))
        if medium is not None:
            params.append(param("medium", string=medium))
    ecommerce = None
    if revenue is not None or txn is not None:
        ecommerce = {"purchase_revenue_in_usd": revenue, "transaction_id": txn, "total_item_quantity": None}
    return {
        "event_id": event_id, "event_date": event_date, "event_timestamp": ts, "event_name": name,
        "event_params": params, "user_id": user, "user_pseudo_id": device,
        "device": {"category": category, "operating_system": "Android", "web_info": {"browser": "Chrome"}},
        "geo": {"continent": "Europe", "country": country, "city": "Berlin"},
        "traffic_source": traffic or {"source": None, "medium": None, "name": None},
        "ecommerce": ecommerce,
        "items": [{"item_id": i_id, "item_name": i_name, "item_category": None, "price": price, "quantity": 1}
                  for i_id, i_name, price in items],
    }


def raw_frame(spark, rows):
    ordered = [tuple(r[f] for f in RAW_EVENT_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(ordered, RAW_EVENT_SCHEMA)

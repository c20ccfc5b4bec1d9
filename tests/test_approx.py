"""Approximate summaries stay within their stated bounds of exact values computed independently."""

import math

from clickpath.plans import approx, jobs
from compare import duckdb_rows
from conftest import data_root


def test_daily_visitors_within_five_percent(spark):
    data = f"{data_root()}/sf0.01"
    got = {r.visit_date.isoformat(): r.visitors for r in approx.approx_daily_visitors(spark, data).collect()}
    _, exact = duckdb_rows(data, """
        SELECT CAST(make_timestamp(event_timestamp) AS DATE)::VARCHAR, count(DISTINCT user_pseudo_id)
        FROM web_events GROUP BY 1""")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def _rank_ok(values, value, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_time_to_convert_quantiles_rank_bound(spark, small_dir):
    depth = jobs.session_funnel_depth(spark, small_dir).collect()
    values = [int((r.purchase_time - r.first_page_view_time).total_seconds() * 1_000_000) for r in depth
              if r.purchase_time is not None and r.first_page_view_time is not None]
    minutes = [int(v / 60_000_000) for v in values]
    for row in approx.approx_time_to_convert_quantiles(spark, small_dir).collect():
        assert _rank_ok(minutes, row.minutes, row.quantile), row


def test_rfm_quintile_bounds_rank_bound(spark, small_dir):
    health = jobs.customer_health(spark, small_dir).collect()
    rows = approx.approx_rfm_quintile_bounds(spark, small_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = [float(getattr(h, row.metric)) for h in health if getattr(h, row.metric) is not None]
        assert _rank_ok(values, row.value, row.boundary / 5), row


def test_frequent_pairs_bounds(spark, small_dir):
    phi, eps = 0.01, 0.002
    pairs = jobs.item_pairs(spark, small_dir).collect()
    total = jobs.item_frequencies(spark, small_dir).first().total_txn
    exact = {}
    for p in pairs:
        exact[(p.item_a, p.item_b)] = exact.get((p.item_a, p.item_b), 0) + 1
    got = {(r.item_a, r.item_b): r.estimated_count
           for r in approx.approx_frequent_pairs(spark, small_dir, phi, eps).collect()}
    for pair, ab in exact.items():
        if ab >= phi * total:
            assert pair in got
    for pair, estimate in got.items():
        assert exact[pair] >= (phi - eps) * total
        assert exact[pair] - eps * total <= estimate <= exact[pair]

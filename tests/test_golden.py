"""Hand-derived cases for the core operators, on small raw rows built here (made-up values)."""

import math

from pyspark.sql import functions as F

from clickpath.operators import (anomalies, attribution, audiences, baskets, cohorts, customers, funnels,
                                 identity, quality, sessions, staging)
from rawrows import hit, micros, param, raw_frame


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_sessions_break_only_at_31_whole_minutes(spark):
    rows = [
        hit("a", micros(0), "page_view", category="mobile"),
        hit("a", micros(30), "view_item", source="email", category="mobile"),
        hit("a", micros(60, seconds=59.999999), "purchase", source="email", category="tablet", revenue=10.0,
            txn="t1"),
        hit("a", micros(91, seconds=59.999999), "page_view", source="social", category="desktop"),
        hit("a", micros(121, seconds=59.999999), "page_view", source="x"),
        hit("a", micros(152, seconds=59.999999), "page_view", source="y"),
        hit(None, micros(5), "page_view"),
        hit(None, micros(500), "page_view"),
    ]
    staged = staging.stage_events(raw_frame(spark, rows))
    out = _by(sessions.sessions_from_staged(staged).collect(), "custom_session_id")
    a1, a2 = out["a-1"], out["a-2"]
    assert (a1.events_in_session, a1.total_purchases, a1.session_revenue) == (3, 1, 10.0)
    assert a1.primary_device == "tablet" and a1.start_source is None
    assert (a2.events_in_session, a2.total_purchases, a2.session_revenue, a2.start_source) == (2, 0, None, "social")
    assert out[None].events_in_session == 2 and out[None].anonymous_id is None
    assert out["a-3"].start_source == "y"
    assert len(out) == 4


def test_identity_first_login_wins(spark):
    rows = [hit("a", micros(0), user="u2"), hit("a", micros(10), user="u1"), hit("a", micros(-5)),
            hit("b", micros(1), user="u2"), hit("c", micros(2))]
    staged = staging.stage_events(raw_frame(spark, rows))
    ids = identity.stitch_identities(staged)
    assert sorted(map(tuple, ids.collect())) == [("a", "u2"), ("b", "u2")]
    resolved = identity.resolved_events(staged, ids).collect()
    assert {r.anonymous_id: r.global_user_id for r in resolved} == {"a": "u2", "b": "u2", "c": "c"}


def test_five_model_credits(spark):
    rows = [
        hit("d", micros(0, days=0), source="search"),
        hit("d", micros(0, days=1), source="email"),
        hit("d", micros(0, days=2)),
        hit("d", micros(0, days=3), source="social"),
        hit("d", micros(10, days=3), "purchase", revenue=150.0, txn="t9"),
        hit("d", micros(0, days=4), source="late"),
    ]
    staged = staging.stage_events(raw_frame(spark, rows))
    sess = sessions.sessions_from_staged(staged)
    credits = attribution.attribution_credits(attribution.journey_touchpoints(staged, sess))
    got = {r.touchpoint_rank: r for r in credits.collect()}
    expected = {1: ("search", 150, 0, 37.5, 60, 10), 2: ("email", 0, 0, 37.5, 15, 20),
                3: ("direct", 0, 0, 37.5, 15, 40), 4: ("social", 0, 150, 37.5, 60, 80)}
    assert sorted(got) == [1, 2, 3, 4]
    for rank, (channel, first, last, linear, ushaped, decay) in expected.items():
        r = got[rank]
        assert r.channel == channel
        for value, want in zip((r.first_touch_revenue, r.last_touch_revenue, r.linear_revenue, r.ushaped_revenue,
                                r.time_decay_revenue), (first, last, linear, ushaped, decay)):
            assert math.isclose(value, want, abs_tol=1e-9)
    totals = attribution.channel_attribution(credits).agg(*[F.sum(c) for c in attribution.MODEL_COLUMNS]).first()
    assert all(math.isclose(v, 150.0) for v in totals)


def _health_rows():
    day = 24 * 60
    return [hit("h", micros(0), "purchase", revenue=10.0, txn="t1"),
            hit("h", micros(10 * day), "purchase", revenue=20.0, txn="t2"),
            hit("h", micros(30 * day), "purchase", revenue=30.0, txn="t3"),
            hit("h", micros(35 * day), "page_view")]


def test_customer_health_default_and_compat(spark):
    staged = staging.stage_events(raw_frame(spark, _health_rows()))
    sess = sessions.sessions_from_staged(staged)
    as_of = "2024-03-03 00:00:00"  # day 62 after the first purchase
    default = customers.customer_health(sess, as_of).first()
    assert (default.total_sessions, default.lifetime_purchases, default.lifetime_revenue, default.recency_days) \
        == (4, 3, 60.0, 27)
    assert default.avg_days_between_purchases == 15.0
    assert math.isclose(default.stddev_days_between_purchases, 7.0710678, rel_tol=1e-6)
    assert default.rfm_concat_score == "111" and default.rfm_segment == "Lost Customers"
    assert default.is_high_churn_risk is False
    compat = customers.customer_health(sess, as_of, compat=True).first()
    assert (compat.lifetime_purchases, compat.lifetime_revenue) == (9, 180.0)
    assert math.isclose(compat.stddev_days_between_purchases, 5.345225, rel_tol=1e-6)
    assert compat.is_high_churn_risk is True


def test_funnel_depth_counts_and_compat(spark):
    rows = [hit("a", micros(0), "page_view", session=1), hit("a", micros(10, seconds=59), "purchase", session=1),
            hit("b", micros(0), "page_view", session=1),
            hit("c", micros(0), "purchase", session=2),
            hit("d", micros(0), "purchase", session=3), hit("d", micros(1.5), "page_view", session=3),
            hit("e", micros(0), "page_view", session=4), hit("e", micros(1), "add_to_cart", session=4),
            hit("f", micros(0), "page_view")]
    staged = staging.stage_events(raw_frame(spark, rows))
    depth = funnels.depth_from_staged(staged)
    s = funnels.funnel_summary(depth).first()
    assert (s.total_sessions, s.step_1_page_view, s.step_2_view_item, s.step_3_add_to_cart, s.step_4_checkout,
            s.step_5_purchase) == (5, 5, 4, 4, 3)[:1] + (5, 4, 4, 3, 3)
    assert s.avg_time_to_convert_minutes == 4.5
    c = funnels.funnel_summary(depth, compat=True).first()
    assert (c.step_1_page_view, c.step_2_view_item, c.step_3_add_to_cart, c.step_4_checkout, c.step_5_purchase) \
        == (4, 4, 4, 3, 3)
    from_events = funnels.session_funnel_depth(funnels.funnel_events(staged))
    assert sorted(map(tuple, from_events.collect()), key=str) == sorted(map(tuple, depth.collect()), key=str)


def test_funnel_report_figures(spark):
    summary = spark.createDataFrame([(10000, 10000, 6500, 2200, 1100, 650, 12.0)],
                                    "total_sessions long, step_1_page_view long, step_2_view_item long, "
                                    "step_3_add_to_cart long, step_4_checkout long, step_5_purchase long, "
                                    "avg_time_to_convert_minutes double")
    k = funnels.funnel_kpis(summary).first()
    assert math.isclose(k.overall_conversion, 0.065)
    assert math.isclose(k.largest_drop, 0.661538, rel_tol=1e-5)
    assert (k.drop_from_step, k.drop_to_step) == ("View Item", "Add to Cart")
    steps = funnels.funnel_steps(summary).orderBy("step_number").collect()
    assert steps[4].drop_to_next is None and steps[0].share_of_first == 1.0


def test_cohorts_retention_and_clv(spark):
    def at(y, m, d):
        import datetime as dt
        return int(dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    rows = [hit("a", at(2023, 12, 31), "purchase", user="u1", revenue=100.0, txn="t1"),
            hit("a", at(2024, 2, 1), "purchase", revenue=50.0, txn="t2"),
            hit("b", at(2023, 12, 15), "purchase", revenue=20.0, txn="t3"),
            hit("c", at(2023, 11, 20), "page_view", user="u2"),
            hit("c", at(2024, 1, 10), "purchase", revenue=40.0, txn="t4")]
    staged = staging.stage_events(raw_frame(spark, rows))
    ids = identity.stitch_identities(staged)
    sess = sessions.sessions_from_staged(staged)
    ret = [(str(r.cohort_month), r.cohort_size, r.month_number, r.retention_rate)
           for r in cohorts.cohort_retention(sess, ids).collect()]
    assert ret == [("2023-11-01", 1, 0, 1.0), ("2023-11-01", 1, 2, 1.0),
                   ("2023-12-01", 1, 0, 1.0), ("2023-12-01", 1, 2, 1.0)]
    clv = [(str(r.cohort_month), r.cohort_size, r.month_index, r.active_purchasers, r.month_revenue,
            r.cumulative_revenue, r.cumulative_clv) for r in cohorts.cohort_clv(staged, ids).collect()]
    assert clv == [("2023-12-01", 2, 0, 2, 120.0, 120.0, 60.0), ("2023-12-01", 2, 2, 1, 50.0, 170.0, 85.0),
                   ("2024-01-01", 1, 0, 1, 40.0, 40.0, 40.0)]
    matrix = cohorts.cohort_matrix(cohorts.cohort_clv(staged, ids), "month_index", "cumulative_clv").collect()
    assert matrix[0].m_0 == 60.0 and matrix[0].m_1 is None and matrix[0].m_2 == 85.0


def test_basket_rule_counts(spark):
    rows = []
    for i in range(5):
        items = [("1", "A", 1.0), ("2", "B", 2.0)] + ([("1", "A", 1.0)] if i == 0 else [])
        rows.append(hit("x", micros(i), "purchase", txn=f"ab{i}", revenue=1.0, items=items))
    rows.append(hit("x", micros(10), "purchase", txn="a0", revenue=1.0, items=[("1", "A", 1.0)]))
    for i in range(4):
        rows.append(hit("x", micros(20 + i), "purchase", txn=f"cd{i}", revenue=1.0,
                        items=[("3", "C", 1.0), ("4", "D", 1.0)]))
    for i in range(2):
        rows.append(hit("x", micros(30 + i), "purchase", txn=f"n{i}", revenue=1.0, items=[("5", None, 1.0)]))
    rows.append(hit("x", micros(40), "Purchase", txn="custom", revenue=1.0, items=[("1", "A", 1.0)]))
    items = staging.stage_items(raw_frame(spark, rows))
    rules = baskets.association_rules(items).collect()
    assert len(rules) == 1
    r = rules[0]
    assert (r.item_a, r.item_b, r.pair_txn_count, r.item_a_txn_count, r.item_b_txn_count) == ("A", "B", 5, 6, 5)
    assert math.isclose(r.support, 5 / 12) and math.isclose(r.confidence_a_to_b, 5 / 6)
    assert r.confidence_b_to_a == 1.0 and math.isclose(r.lift, 2.0)
    freq = _by(baskets.item_frequencies(items).collect(), "item_name")
    assert freq[None].item_txn_count == 2 and freq["A"].total_txn == 12


def _bands_last(spark, values, rows=15):
    import datetime as dt
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1) + dt.timedelta(days=i), v, 1) for i, v in enumerate(values)],
        "purchase_date date, daily_revenue double, daily_orders long")
    return anomalies.revenue_bands(daily, rows).orderBy(F.col("purchase_date").desc()).first()


def test_revenue_bands(spark):
    one = _bands_last(spark, [100.0])
    assert (one.rolling_14d_avg_revenue, one.rolling_14d_stddev_revenue, one.anomaly_flag) == (100.0, None, "Normal")
    assert one.upper_band == 100.0 and one.lower_band == 100.0
    spike = _bands_last(spark, [100.0] * 5 + [200.0])
    assert spike.anomaly_flag == "Spike" and math.isclose(spike.upper_band, 198.316325, rel_tol=1e-6)
    normal = _bands_last(spark, [100.0] * 4 + [200.0])
    assert normal.anomaly_flag == "Normal" and math.isclose(normal.upper_band, 209.442719, rel_tol=1e-6)
    drop = _bands_last(spark, [100.0] * 5 + [0.0])
    assert drop.anomaly_flag == "Drop" and math.isclose(drop.lower_band, 1.683675, rel_tol=1e-5)
    empty = _bands_last(spark, [None])
    assert empty.upper_band is None and empty.anomaly_flag == "Normal"
    assert _bands_last(spark, [float(v) for v in range(1, 17)]).rolling_14d_avg_revenue == 9.0
    assert _bands_last(spark, [float(v) for v in range(1, 17)], rows=14).rolling_14d_avg_revenue == 9.5


def test_staging_parameters_and_items(spark):
    rows = [hit("a", micros(0), params=None),
            hit("b", micros(1), params=[]),
            hit("c", micros(2), params=[param("ga_session_id", string="123")]),
            hit("d", micros(3), params=[param("source", string="first"), param("source", string="second")]),
            hit("e", micros(4), "purchase", txn="t1", revenue=5.0, items=[("1", "A", 1.0), ("2", "B", None)]),
            hit("f", micros(5), "purchase", txn=None, revenue=5.0, items=[("1", "A", 1.0)]),
            hit("g", micros(6), "purchase", txn="t2", revenue=5.0, items=[]),
            hit("h", micros(7), "page_view", txn="t3", items=[("1", "A", 1.0)])]
    rows[0]["event_params"] = None
    staged = _by(staging.stage_events(raw_frame(spark, rows)).collect(), "anonymous_id")
    assert staged["a"].session_id is None and staged["b"].session_id is None
    assert staged["c"].session_id is None
    assert staged["d"].param_source == "first"
    items = staging.stage_items(raw_frame(spark, rows)).collect()
    assert sorted((r.transaction_id, r.item_name) for r in items) == [("t1", "A"), ("t1", "B")]


def test_checks_on_made_up_values(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 0.0), (4, -1.0), (5, None), (6, None)],
                               "event_id long, v double")
    assert quality.check_unique(df, "v").count() == 1
    assert quality.check_not_null(df, "v").count() == 2
    assert quality.check_between(df, "v", low=0.0).count() == 1


def test_projection_arithmetic(spark):
    kpis = spark.createDataFrame([("Champions", 10000, 120.25, 0.124)],
                                 "rfm_segment string, customers long, ltv double, churn_rate double")
    scen = spark.createDataFrame([(1, "baseline", 5.0, 2.0)],
                                 "scenario_id long, scenario_name string, retention_shift_pct double, "
                                 "aov_shift_pct double")
    rows = audiences.segment_revenue_projection(kpis, scen).orderBy("month").collect()
    assert len(rows) == 12
    m1 = rows[0]
    assert math.isclose(m1.retention_new, 0.9198) and math.isclose(m1.ltv_new, 128.78775)
    assert math.isclose(m1.total_delta, 85377.5, rel_tol=1e-9)
    assert math.isclose(m1.month_revenue_current, 87782.5, rel_tol=1e-9)
    assert math.isclose(m1.month_revenue_new, 98715.810375, rel_tol=1e-9)

"""Lifetime value, churn backtest, change points and page paths, against plain versions and made-up rows."""

import datetime as dt
import itertools
import math
import random

import numpy as np

from clickpath.operators import change_points, customers, lifetime, page_paths, staging
from clickpath.plans import reports
from conftest import data_root
from rawrows import hit, micros, param, raw_frame


def plain_cuts(values, min_days):
    """Every way to cut the series, compared by exact cost, number of periods and place of the cuts."""
    n = len(values)
    price = 2 * np.var(values, ddof=1) * math.log(n)
    cost = lambda part: sum((v - sum(part) / len(part)) ** 2 for v in part)
    ways = [(0, *cuts, n) for k in range(n // min_days) for cuts in itertools.combinations(range(1, n), k)]
    ways = [w for w in ways if all(b - a >= min_days for a, b in zip(w, w[1:]))]
    return min(ways, key=lambda w: (round(sum(cost(values[a:b]) for a, b in zip(w, w[1:])) + price * (len(w) - 2), 6), len(w), w))[:-1]


def test_series_are_cut_where_it_costs_least():
    rng = random.Random(4)
    for _ in range(60):
        levels = [rng.choice([0, 0, 5, 20]) for _ in range(3)]
        values = np.array([float(level + rng.randrange(3)) for level in levels for _ in range(rng.randrange(2, 6))])
        if len(values) >= 6:
            assert tuple(change_points.cut_series(values, 3)) == plain_cuts(values, 3), values
    assert change_points.cut_series(np.full(40, 0.1), 3) == [0]
    assert change_points.cut_series(np.array([0.0] * 3 + [9.0] * 2), 3) == [0]


def test_periods_cover_every_channel(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [(day(n), "a", 1.0 if n < 10 else 50.0) for n in range(20)] + [(day(3), "b", None), (day(4), "b", 8.0)]
    frame = lambda rows: spark.createDataFrame(rows, "purchase_date date, channel string, daily_revenue double")
    found = sorted(map(tuple, change_points.revenue_change_points(frame(rows), min_days=5).collect()))
    assert found == [("a", day(0), day(9), 1.0, None), ("a", day(10), day(19), 50.0, 1.0), ("b", day(0), day(19), 0.4, None)]
    assert change_points.revenue_change_points(frame([])).count() == 0


def test_page_patterns_equal_a_plain_count(spark):
    rng = random.Random(5)
    journeys = [[rng.choice("abc") for _ in range(rng.randrange(0, 7))] for _ in range(40)]
    counts = {}
    for journey in journeys:
        for pattern in {p for k in range(2, len(journey) + 1) for p in itertools.combinations(journey, k)}:
            counts[pattern] = counts.get(pattern, 0) + 1
    frame = spark.createDataFrame([(str(i), j) for i, j in enumerate(journeys)], "anonymous_id string, pages array<string>")
    for least in (5, 8, 41):
        found = page_paths.page_path_patterns(frame, least).collect()
        assert {tuple(r.pages): r.journeys for r in found} == {p: n for p, n in counts.items() if n >= least}
        assert all(r.share == r.journeys / 40 for r in found)
    assert page_paths.page_path_patterns(frame, 1, min_share=0.25).count() == sum(n >= 10 for n in counts.values())
    assert page_paths.page_path_patterns(frame.limit(0)).count() == 0


def test_journeys_end_with_the_first_purchase(spark):
    view = lambda device, minute, page, **more: hit(device, micros(minute), params=[param("page_location", string=page)], **more)
    again = view("a", 3, "/x?q=2", event_id=9_000_001)
    rows = [view("a", 2, "/y"), view("a", 1, "/x?q=1"), again, again, hit("a", micros(4), "purchase"), view("a", 5, "/z"),
            hit("a", micros(6), "purchase"), hit("b", micros(1), "purchase"), view("c", 1, "/x"), hit("d", micros(1)),
            hit("d", micros(2), "purchase"), view(None, 1, "/x"), hit(None, micros(2), "purchase")]
    found = page_paths.purchase_journeys(staging.stage_events(raw_frame(spark, rows))).collect()
    assert {r.anonymous_id: r.pages for r in found} == {"a": ["/x", "/y", "/x"], "b": [], "d": []}


def test_rates_follow_the_counts():
    customers_, purchases = np.zeros((13, 13)), np.zeros((13, 13))
    recency, frequency = np.array([0.5, 0.1]), np.array([1.0, 2.0, 4.0])
    customers_[:2, :3] = 1e6
    purchases[:2, :3] = 1e6 * np.outer(recency, frequency)
    assert np.allclose(lifetime.fit_rates(customers_, purchases)[:2, :3], np.outer(recency, frequency), rtol=1e-3)
    none = lifetime.fit_rates(np.zeros((13, 13)), np.zeros((13, 13)))
    assert np.isfinite(none).all() and (none > 0).all()


def test_expected_value_uses_only_what_came_before(spark):
    rows = [hit("a", micros(days=1), "purchase", revenue=10.0), hit("a", micros(days=15), "purchase", revenue=20.0),
            hit("a", micros(days=20), "purchase", revenue=5.0), hit("a", micros(days=20, minutes=5), "purchase", revenue=6.0),
            hit("a", micros(days=30), "purchase"), hit("b", micros(days=19), "purchase"),
            hit("b", micros(days=30, seconds=1), "purchase", revenue=9.0), hit("c", micros(days=20), "purchase"),
            hit("d", micros(days=1)), hit(None, micros(days=1), "purchase")]
    score = lambda rows: {r.anonymous_id: r for r in lifetime.expected_lifetime_value(
        staging.stage_events(raw_frame(spark, rows)), micros(days=20), horizon_days=10).collect()}
    found = score(rows)
    assert {d: (r.actual_purchases, r.actual_revenue) for d, r in found.items()} == {"a": (2, 11.0), "b": (0, 0.0)}
    before = score([r for r in rows if r["event_timestamp"] < micros(days=20)])
    expected = lambda found: {d: (r.expected_purchases, r.expected_revenue) for d, r in found.items()}
    assert expected(before) == expected(found) and all(min(e) > 0 for e in expected(found).values())
    assert score([]) == {}


def test_expected_value_holds_on_later_purchases(spark):
    rows = reports.expected_lifetime_value(spark, f"{data_root()}/sf0.1").collect()
    total = lambda name: sum(getattr(r, name) for r in rows)
    assert total("actual_purchases") >= 30
    assert 1 / 3 <= total("expected_purchases") / total("actual_purchases") <= 3
    assert 1 / 3 <= total("expected_revenue") / total("actual_revenue") <= 3
    first = sorted(rows, key=lambda r: (-r.expected_purchases, r.anonymous_id))[:len(rows) // 5]
    assert sum(r.actual_purchases for r in first) >= 0.6 * total("actual_purchases")


def test_backtest_counts_who_came_back(spark):
    health = spark.createDataFrame([("a", "Lost", True), ("b", "Lost", True), ("c", "New", False), (None, "New", False)],
                                   "anonymous_id string, rfm_segment string, is_high_churn_risk boolean")
    later = spark.createDataFrame([("a", 2.0), ("a", 2.0), ("x", 5.0), (None, 1.0), ("c", None)],
                                  "anonymous_id string, purchase_revenue double")
    assert sorted(map(tuple, customers.churn_flag_backtest(health, later).collect())) == [
        ("Lost", True, 2, 1, 0.5, 4.0), ("New", False, 1, 1, 1.0, 0.0)]


def test_backtest_of_the_stored_export(spark, small_dir):
    rows = reports.churn_flag_backtest(spark, small_dir, horizon_days=60).collect()
    assert rows and all(0 <= r.returned <= r.devices for r in rows)
    assert reports.churn_flag_backtest(spark, small_dir, score_time="2020-01-01").count() == 0

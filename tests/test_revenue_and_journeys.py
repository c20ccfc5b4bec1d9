"""Ordered funnel, seasonal anomalies, their drivers, item sets and survival on made-up rows."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

from clickpath.operators import automated, baskets, cohorts, drivers, identity, ordered_funnel, orders, sessions, staging
from clickpath.operators.funnels import FUNNEL_STEPS
from rawrows import hit, micros, raw_frame


def depth_by_trying_all(events, limit):
    """Deepest step over every start, always going on with the next fitting event."""
    best = 0
    for n, (start, _, name) in enumerate(events):
        if name != FUNNEL_STEPS[0]:
            continue
        step = 1
        for t, _, name in events[n + 1:]:
            if step < len(FUNNEL_STEPS) and name == FUNNEL_STEPS[step] and t - start <= limit:
                step += 1
        best = max(best, step)
    return best


def test_ordered_funnel_equals_trying_all_starts(spark):
    rng, rows, depths = random.Random(8), [], []
    for device in range(150):
        own = [hit(str(device), micros(minutes=rng.choice([rng.randrange(600), 60 * rng.randrange(10)])), rng.choice(
            [*FUNNEL_STEPS, *FUNNEL_STEPS[:2], "scroll"])) for _ in range(rng.randrange(1, 25))]
        rows += [*own, own[0]]
        depths.append(depth_by_trying_all(sorted((r["event_timestamp"], r["event_id"], r["event_name"]) for r in own),
                                          limit=5 * 3_600_000_000))
    rows += [hit(None, micros(n), name) for n, name in enumerate(FUNNEL_STEPS)]
    staged = staging.stage_events(raw_frame(spark, rows))
    found = ordered_funnel.ordered_funnel(staged, within_days=5 / 24).collect()
    expected = [sum(d >= n for d in depths) for n in range(1, 6)]
    assert [r.devices for r in found] == expected and expected[4] > 0
    assert math.isclose(found[1].drop_to_next, 1 - expected[2] / expected[1]) and found[4].drop_to_next is None
    nobody = ordered_funnel.ordered_funnel(staged.limit(0)).collect()
    assert [(r.devices, r.share_of_first) for r in nobody] == [(0, None)] * 5


def test_time_limit_of_the_ordered_funnel_includes_its_end(spark):
    steps = lambda device, last: [hit(device, micros(0)), hit(device, micros(days=3), "view_item"), hit(device, last, "add_to_cart")]
    rows = steps("a", micros(days=7)) + steps("b", micros(days=7) + 1)
    found = ordered_funnel.ordered_funnel(staging.stage_events(raw_frame(spark, rows))).collect()
    assert [r.devices for r in found] == [2, 2, 1, 0, 0]


def test_drivers_of_a_made_up_spike(spark):
    day = lambda n: dt.date(2024, 1, n)
    purchases = spark.createDataFrame(
        [(day(1), "a", "mobile", "X", 10.0), (day(2), "b", None, "X", 10.0), (day(3), "a", "mobile", "X", 70.0), (day(3), "b", "mobile", "Y", 20.0)],
        "purchase_date date, channel string, device_category string, country string, purchase_revenue double")
    bands = spark.createDataFrame(
        [(day(1), 10.0, 10.0, "Normal"), (day(2), 10.0, 10.0, "Normal"), (day(3), 90.0, 110 / 3, "Spike")],
        "purchase_date date, daily_revenue double, rolling_14d_avg_revenue double, anomaly_flag string")
    found = {(r.channel, r.device_category, r.country): r for r in drivers.anomaly_drivers(purchases, bands, min_share=-9).collect()}
    excess = 90 - 110 / 3
    a, b = found["a", None, None], found["b", None, None]
    assert (a.revenue, b.revenue) == (70, 20) and math.isclose(a.expected_revenue, 80 / 3)
    assert math.isclose(a.explained_share, (70 - 80 / 3) / excess) and math.isclose(a.explained_share + b.explained_share, 1)
    unseen = found["b", "(not set)", "X"]  # nothing bought on the day itself
    assert unseen.revenue == 0 and math.isclose(unseen.explained_share, -10 / 3 / excess)
    for fixed in ({0}, {1}, {2}, {0, 1}, {0, 2}, {1, 2}, {0, 1, 2}):
        shares = [r.explained_share for key, r in found.items() if {i for i, v in enumerate(key) if v is not None} == fixed]
        assert math.isclose(sum(shares), 1)
    assert {k for k in found if found[k].explained_share >= 0.5} == {
        (r.channel, r.device_category, r.country) for r in drivers.anomaly_drivers(purchases, bands, min_share=0.5).collect()}


def test_item_sets_equal_all_subsets(spark):
    rng = random.Random(6)
    orders = [rng.sample(["a", "B", "é", "c ", "c", "d", "rare"], rng.randint(1, 6)) for _ in range(60)]
    rows = [(str(n), name) for n, order in enumerate(orders) for name in [*order, order[0], None]]
    items = spark.createDataFrame(rows, "transaction_id string, item_name string")
    counts = Counter(names for order in orders for size in range(3, 7)
                     for names in combinations(sorted(order, key=str.encode), size))
    for least in (2, 5):
        found = baskets.frequent_item_sets(items, least).collect()
        assert {tuple(r["items"]): r.txn_count for r in found} == {s: n for s, n in counts.items() if n >= least}
        assert len(found) == len({tuple(r["items"]) for r in found})
        assert all(r.item_count == len(r["items"]) and math.isclose(r.support, r.txn_count / 60) for r in found)
    assert baskets.frequent_item_sets(items, 61).count() == baskets.frequent_item_sets(items.limit(0)).count() == 0


def test_item_sets_with_a_placeholder_basket_of_all_products(spark):
    names = [f"product {n:03}" for n in range(900)]  # each is bought in one order of three and under the placeholder id
    rows = [("(not set)", name) for name in names] + [(str(n // 3), name) for n, name in enumerate(names)]
    found = baskets.frequent_item_sets(spark.createDataFrame(rows, "transaction_id string, item_name string"), 2).collect()
    assert sorted(r["items"] for r in found) == [names[n:n + 3] for n in range(0, 900, 3)]
    assert {(r.item_count, r.txn_count) for r in found} == {(3, 2)}


def test_survival_of_made_up_purchasers(spark):
    buy = lambda device, days: hit(device, micros(days=days), "purchase", revenue=1.0)
    rows = [buy("a", 0), buy("a", 2.5), buy("b", 0), buy("b", 2), buy("b", 3), buy("c", 1), buy("d", 4), hit("e", micros(days=5))]
    staged = staging.stage_events(raw_frame(spark, rows + rows[:2]))
    found = cohorts.purchase_survival(staged, sessions.sessions_from_staged(staged), identity.stitch_identities(staged)).collect()
    # a and b come back after 2 days; c is seen for 4 days and d for 1 without a second purchase.
    assert [(r.days_since_first, r.at_risk, r.repurchased) for r in found] == [(0, 4, 0), (1, 4, 0), (2, 3, 2), (3, 1, 0), (4, 1, 0)]
    assert [round(r.remaining_share, 9) for r in found] == [1, 1, *[round(1 / 3, 9)] * 3]


def test_rhythm_of_made_up_devices(spark):
    at = lambda device, seconds: [hit(device, micros(seconds=s)) for s in seconds]
    steady = at("steady", range(0, 600, 60))  # nine pauses of a minute
    fast = at("fast", [0, 1, 3, 6, 10, 15, 21])  # pauses 1 to 6
    human = at("human", [0, 20, 50, 90, 5000, 5100, 5100.9])  # 20, 30, 40, then a new visit, 100 and 0
    rows = [*steady, *fast, *human, *at("few", [0, 1]), *at(None, range(9)), *steady[:3]]
    found = automated.automated_traffic(staging.stage_events(raw_frame(spark, rows)), min_gaps=5).collect()
    assert {r.anonymous_id: tuple(r)[1:] for r in found} == {
        "steady": (10, 9, 60.0, 1.0, True), "fast": (7, 6, 3.5, 1 / 6, True), "human": (7, 5, 30.0, 0.2, False)}


def test_resent_purchases_are_one_order(spark):
    buy = lambda device, seconds, txn, revenue: hit(device, micros(seconds=seconds), "purchase", txn=txn, revenue=revenue)
    rows = [buy("a", 0, "1", 5.0), buy("a", 60, "1", 5.0), buy("a", 120, "1", 5.0), buy("a", 181, "1", 7.0), buy("b", 0, "1", None),
            buy("a", 30, None, 2.0), buy(None, 30, None, 3.0), buy(None, 31, None, 3.0), buy("a", 30, "null", 4.0)]
    found = orders.order_reconciliation(staging.stage_events(raw_frame(spark, [*rows, rows[0]]))).collect()
    assert {r.event_id: tuple(r)[2:] for r in found} == {
        rows[0]["event_id"]: ("a", "1", 5.0, 20.0, 4), rows[3]["event_id"]: ("a", "1", 7.0, 7.0, 1),
        rows[4]["event_id"]: ("b", "1", None, None, 1), rows[5]["event_id"]: ("a", None, 2.0, 2.0, 1),
        rows[6]["event_id"]: (None, None, 3.0, 6.0, 2), rows[8]["event_id"]: ("a", "null", 4.0, 4.0, 1)}

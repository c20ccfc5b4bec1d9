"""Reports: equal to SQL on the odd and the small tables, and hand-derived cases on made-up rows."""

import math
import random
from itertools import combinations

import pytest

from clickpath.operators import attribution, cohorts, identity, products, propensity, sessions, staging
from clickpath.plans import report_sql, reports
from compare import compare
from conftest import data_root
from rawrows import hit, micros, raw_frame


@pytest.mark.parametrize("name", sorted(report_sql.REPORT_SQL))
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_equals_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    problems = compare(getattr(reports, name)(spark, folder), folder, report_sql.REPORT_SQL[name])
    assert not problems, problems


def test_conversions_lost_without_a_channel():
    # Paths: email > purchase; search > email > purchase; search > nothing; search > nothing.
    steps = [(None, "email", False, 1), (None, "search", False, 3), ("search", "email", False, 1),
             ("search", None, False, 2), ("email", None, True, 2)]
    effects = attribution.removal_effects(steps)
    assert math.isclose(effects["email"], 1.0)
    assert math.isclose(effects["search"], 0.5)  # 1/4 of 2/4 conversions pass through search
    assert attribution.removal_effects([(None, "a", False, 1), ("a", None, False, 1)]) == {"a": None}
    assert attribution.removal_effects([]) == {}


def test_a_purchase_ends_its_path(spark):
    rows = [hit("a", micros(days=0), source="search"), hit("a", micros(days=1), "purchase", source="email", revenue=8.0),
            hit("a", micros(days=2), source="email"), hit("b", micros(days=0))]
    table = sessions.sessions_from_staged(staging.stage_events(raw_frame(spark, rows)))
    found = sorted(map(tuple, attribution.channel_steps(table).collect()), key=str)
    assert found == sorted([(None, "search", False, 1), ("search", "email", False, 1), ("email", None, True, 1),
                            (None, "email", False, 1), ("email", None, False, 1), (None, "direct", False, 1),
                            ("direct", None, False, 1)], key=str)
    shares = attribution.data_driven_attribution(table).collect()
    assert math.isclose(sum(r.conversion_share for r in shares), 1.0)
    assert math.isclose(sum(r.attributed_revenue for r in shares), 8.0)


def test_offers_leave_out_owned_products(spark):
    rows = [hit("a", micros(0), "purchase", items=[("1", "A", 1.0)]),
            hit("b", micros(0), "purchase", items=[("1", "A", 1.0), ("2", "B", 1.0)]),
            hit("c", micros(0), items=[("1", "A", 1.0)])]
    raw = raw_frame(spark, rows)
    rules = spark.createDataFrame([("A", "B", 0.5, 0.9), ("A", "C", 0.7, 0.1), ("B", "C", 0.7, 0.2)],
                                  "item_a string, item_b string, confidence_a_to_b double, confidence_b_to_a double")
    offers = products.cross_sell_offers(raw, identity.stitch_identities(staging.stage_events(raw)), rules)
    assert sorted(map(tuple, offers.collect())) == [("a", 1, "C", "A", 0.7), ("a", 2, "B", "A", 0.5), ("b", 1, "C", "A", 0.7)]


def test_offers_meet_few_of_many_rules(spark):
    rng = random.Random(3)
    names = [f"p{n:02}" for n in range(60)]
    confidence = {pair: (rng.randint(1, 9) / 10, rng.randint(1, 9) / 10) for pair in combinations(names, 2)}  # many ties
    rules = spark.createDataFrame([(a, b, *both) for (a, b), both in confidence.items()],
                                  "item_a string, item_b string, confidence_a_to_b double, confidence_b_to_a double")
    owned = {f"c{n}": sorted(rng.sample(names, n)) for n in (1, 2, 3, 8, 30, 58, 60)}
    raw = raw_frame(spark, [hit(c, micros(0), "purchase", items=[(x, x, 1.0) for x in has]) for c, has in owned.items()])
    found = products.cross_sell_offers(raw, identity.stitch_identities(staging.stage_events(raw)), rules)
    towards = lambda x, y: confidence[x, y][0] if x < y else confidence[y, x][1]
    expected = []
    for customer, has in owned.items():
        best = sorted(min((-towards(x, y), y, x) for x in has) for y in names if y not in has)
        expected += [(customer, n + 1, y, x, -minus) for n, (minus, y, x) in enumerate(best[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    rows = spark.createDataFrame([(c, x) for c, has in owned.items() for x in has], "global_user_id string, owned string")
    met = {r.global_user_id: r["count"] for r in products.offer_candidates(rows, rules).groupBy("global_user_id").count().collect()}
    assert (met["c1"], met["c2"], met["c3"]) == (5, 12, 21)  # of 59 rules for each product


def test_overview_is_the_same_when_run_again(spark, small_dir, scratch):
    first, second = (reports.executive_overview(spark, small_dir, root=scratch).collect() for _ in range(2))
    assert first == second and len(first) == 1
    row = first[0]
    assert row.customers > 0 and math.isclose(row.pass_rate, row.checks_passed / row.checks)
    assert spark.table("marts.customer_health").count() == row.customers


def test_propensity_of_made_up_devices(spark):
    rows = [hit("a", micros(days=1)), hit("a", micros(days=12), "purchase"), hit("a", micros(days=20), "purchase"),
            hit("b", micros(days=1)), hit("b", micros(days=30), "purchase"),
            hit("c", micros(days=19)), hit("c", micros(days=30, seconds=1), "purchase"),
            hit("d", micros(days=20), "purchase"), hit(None, micros(days=1), "purchase")]
    score = lambda rows: {r.anonymous_id: r for r in propensity.repurchase_propensity(
        staging.stage_events(raw_frame(spark, rows)), micros(days=20), horizon_days=10).collect()}
    found = score(rows + rows[:3])
    assert {device: r.purchased for device, r in found.items()} == {"a": True, "b": True, "c": False}
    # Ten days earlier, a and b had been seen once, nine days before, and a went on to purchase: 1 of 2, overall 2 of 4.
    assert all(math.isclose(r.purchase_probability, 0.5) for r in found.values())
    before = score([r for r in rows if r["event_timestamp"] < micros(days=20)])
    assert {d: r.purchase_probability for d, r in before.items()} == {d: r.purchase_probability for d, r in found.items()}
    assert score([]) == {}


def test_propensity_ranks_purchasers_first(spark):
    rows = reports.repurchase_propensity(spark, f"{data_root()}/sf0.1").collect()
    bought, other = ([r.purchase_probability for r in rows if r.purchased is flag] for flag in (True, False))
    assert len(bought) >= 50 and all(0 <= r.purchase_probability <= 1 for r in rows)
    ahead = sum((b > o) + (b == o) / 2 for b in bought for o in other)
    assert ahead >= 0.8 * len(bought) * len(other)


def test_matrix_keeps_cohorts_without_cells(spark):
    cells = spark.createDataFrame([("2024-01", 0, 1.0), ("2024-01", 2, 0.5), ("2024-02", 7, 0.1)],
                                  "cohort_month string, month int, rate double")
    grid = cohorts.cohort_matrix(cells, "month", "rate", range(3)).collect()
    assert list(map(tuple, grid)) == [("2024-01", 1.0, None, 0.5), ("2024-02", None, None, None)]

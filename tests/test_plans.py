"""Plan shape: no Python evaluation, no Cartesian products, no whole-table windows over events or journeys."""

import random
import re

import pytest

from clickpath.operators import sessions, staging
from clickpath.plans import jobs
from rawrows import hit, raw_frame

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_parents(plan):
    """Operators fed by a single-partition exchange (only whole-table aggregates are acceptable)."""
    lines = plan.split("\n")
    wrappers = ("ShuffleQueryStage", "AQEShuffleRead", "ReusedExchange", "InputAdapter")
    parents = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for above in reversed(lines[:i]):
                above_depth = len(above) - len(above.lstrip(" :+-"))
                if above_depth < depth:
                    depth = above_depth
                    if not above.strip(" :+-").startswith(wrappers):
                        parents.append(above.strip(" :+-"))
                        break
    return parents


@pytest.mark.parametrize("name", ["summarize_sessions", "channel_attribution", "funnel_summary", "cohort_clv",
                                  "association_rules", "daily_channel_revenue", "purchase_intervals"])
def test_no_python_cartesian_or_single_partition(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.collect()
    plan = _plan(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    for parent in _single_partition_parents(plan):
        assert re.search(r"Aggregate\(keys?=\[\]", parent), f"{name} runs {parent[:80]} in one partition"


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = jobs.daily_revenue(spark, small_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,purchase)]" in plan
    assert "ReadSchema: struct<event_timestamp:bigint,event_name:string,ecommerce:struct<purchase_revenue_in_usd" \
        in plan
    assert "items" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_events_are_added_up_before_they_are_shuffled(spark):
    rng = random.Random(5)
    minute, break_after = 60_000_000, 31 * 60_000_000
    times = {device: [0] for device in "abc"}
    for seen in times.values():
        for _ in range(80):
            seen.append(seen[-1] + rng.choice([0, 1, 9 * minute, 30 * minute, break_after - 1, break_after, 50 * minute]))
    raw = raw_frame(spark, [hit(device, at) for device, seen in times.items() for at in seen])
    staged = staging.stage_events(raw)
    plan = _plan(sessions.session_runs(staged))
    assert "Window" not in plan and "partial_max" in plan.split("Exchange")[-1]
    expected = []
    for device, seen in times.items():
        starts = [n for n, at in enumerate(seen) if not n or at - seen[n - 1] >= break_after]
        expected += [(f"{device}-{k + 1}", end - start) for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(seen)]))]
    table = sessions.sessions_from_staged(staged).select("custom_session_id", "events_in_session")
    assert sorted(map(tuple, table.collect())) == sorted(expected)

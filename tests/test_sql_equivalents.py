"""Every job with an SQL statement returns the same rows as DuckDB on the odd table set and at sf0.001."""

import pytest

from clickpath.plans import jobs, sql_equivalents
from clickpath.streaming import streams
from compare import compare

NAMES = sorted(sql_equivalents.ORACLE_SQL)


def job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    problems = compare(job(name)(spark, odd_dir), odd_dir, sql_equivalents.ORACLE_SQL[name])
    assert not problems, problems


@pytest.mark.parametrize("name", ["summarize_sessions", "channel_attribution", "customer_health",
                                  "customer_health_compat", "association_rules", "revenue_bands",
                                  "cohort_retention", "funnel_summary_compat", "daily_channel_revenue"])
def test_small_tables(spark, small_dir, name):
    problems = compare(job(name)(spark, small_dir), small_dir, sql_equivalents.ORACLE_SQL[name])
    assert not problems, problems

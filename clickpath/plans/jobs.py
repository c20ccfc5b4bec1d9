"""End-to-end jobs: each reads the tables in `data_dir` and returns one result DataFrame.

Every job has the signature `(spark, data_dir, **parameters)`. They build one
lazy plan from the raw export, so Catalyst prunes columns and pushes filters
into the Parquet scan; nothing is collected except bounded metadata such as
the declared quality checks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import (anomalies, attribution, audiences, baskets, cohorts, customers, funnels,
                                 identity, quality, sessions, staging)
from clickpath.session import materialize, output_root, use_utc
from clickpath.sources import events as src
from clickpath.sources import ingest, store

# Reference instant for recency in the published marts: the start of 2025 (UTC).
DEFAULT_AS_OF = "2025-01-01 00:00:00"


class Pipeline:
    """Shared intermediate relations of one job, built lazily from the raw export."""

    def __init__(self, spark: SparkSession, data_dir: str, materialize_sessions: bool = False):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.materialize_sessions = materialize_sessions
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw(self) -> DataFrame:
        return self._get("raw", lambda: src.read_events(self.spark, self.data_dir))

    @property
    def staged(self) -> DataFrame:
        return self._get("staged", lambda: staging.stage_events(self.raw))

    @property
    def identities(self) -> DataFrame:
        return self._get("identities", lambda: identity.stitch_identities(self.staged))

    @property
    def sessionized(self) -> DataFrame:
        return self._get("sessionized", lambda: sessions.sessionize(self.staged))

    @property
    def sessions(self) -> DataFrame:
        """The session table.

        Sessionization is the most expensive step (a full shuffle of the
        events). A job that reads the table along many branches, such as the
        rebuild of all marts, materializes it once; single jobs let Spark plan
        it inline, which measured faster where the table is small.
        """
        def build():
            table = sessions.sessions_from_staged(self.staged)
            return materialize(table) if self.materialize_sessions else table
        return self._get("sessions", build)

    @property
    def items(self) -> DataFrame:
        return self._get("items", lambda: staging.stage_items(self.raw))

    @property
    def depth(self) -> DataFrame:
        return self._get("depth", lambda: funnels.depth_from_staged(self.staged))

    @property
    def daily(self) -> DataFrame:
        return self._get("daily", lambda: anomalies.daily_revenue(self.staged))

    @property
    def rules(self) -> DataFrame:
        return self._get("rules", lambda: baskets.association_rules(self.items))

    def health(self, as_of=DEFAULT_AS_OF, compat: bool = False) -> DataFrame:
        key = f"health:{as_of}:{compat}"
        return self._get(key, lambda: customers.customer_health(self.sessions, as_of, compat))

    def metrics(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        return self._get(f"metrics:{as_of}", lambda: customers.customer_metrics(self.sessions, as_of))

    def marts(self, as_of=DEFAULT_AS_OF) -> dict:
        """The seven published marts as lazy DataFrames."""
        return {
            "customer_health": self.health(as_of),
            "cohort_retention": cohorts.cohort_retention(self.sessions, self.identities),
            "cohort_clv": cohorts.cohort_clv(self.staged, self.identities),
            "channel_attribution": attribution.channel_attribution(self.credits),
            "conversion_funnel": funnels.funnel_summary(self.depth),
            "basket_rules": self.rules,
            "revenue_anomalies": anomalies.revenue_bands(self.daily),
        }

    @property
    def credits(self) -> DataFrame:
        return self._get("credits", lambda: attribution.attribution_credits(
            attribution.journey_touchpoints(self.staged, self.sessions)))


# ---------------------------------------------------------------- ingest and staging

def read_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the raw export with the declared nested schema."""
    return Pipeline(spark, data_dir).raw


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).staged.select(*staging.STAGED_COLUMNS)


def stage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_items(Pipeline(spark, data_dir).raw)


# ---------------------------------------------------------------- identity and sessions

def stitch_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).identities


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return identity.resolved_events(p.staged, p.identities)


def assign_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return sessions.assign_sessions(Pipeline(spark, data_dir).staged, gap_minutes)


def summarize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).sessions.select(*sessions.SESSION_COLUMNS)


def session_engagement_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, events per session, duration, bounce and conversion rates per device category."""
    return sessions.session_engagement(Pipeline(spark, data_dir).sessions)


# ---------------------------------------------------------------- attribution

def purchase_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return attribution.purchase_touch_attribution(p.staged, p.identities)


def conversion_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return attribution.conversion_touchpoints(p.staged, p.sessions)


def attribution_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).credits.select(*attribution.CREDIT_COLUMNS)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.channel_attribution(Pipeline(spark, data_dir).credits)


def attribution_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.attribution_by_model(channel_attribution(spark, data_dir))


def channel_attribution_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.channel_attribution_by_device(Pipeline(spark, data_dir).credits)


# ---------------------------------------------------------------- funnels

def funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_events(Pipeline(spark, data_dir).staged)


def session_funnel_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).depth


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_summary(Pipeline(spark, data_dir).depth)


def funnel_summary_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_summary(Pipeline(spark, data_dir).depth, compat=True)


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_steps(funnel_summary(spark, data_dir))


def funnel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_kpis(funnel_summary(spark, data_dir))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnels.funnel_by_channel(funnels.depth_from_staged(Pipeline(spark, data_dir).staged, with_channel=True))


# ---------------------------------------------------------------- cohorts

def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return cohorts.first_purchase_cohorts(p.staged, p.identities)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return cohorts.cohort_retention(p.sessions, p.identities)


def cohort_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return cohorts.cohort_clv(p.staged, p.identities)


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_retention(spark, data_dir), "month_number", "retention_rate")


def cohort_clv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_clv(spark, data_dir), "month_index", "cumulative_clv")


# ---------------------------------------------------------------- customers

def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.purchase_intervals(Pipeline(spark, data_dir).sessions)


def customer_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Pipeline(spark, data_dir).metrics(as_of).select(*customers.METRIC_COLUMNS)


def rfm_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_scores(Pipeline(spark, data_dir).metrics(as_of)).select(
        "anonymous_id", "recency_days", "lifetime_purchases", "lifetime_revenue", *customers.SCORE_COLUMNS)


def rfm_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Pipeline(spark, data_dir).health(as_of).select(
        "anonymous_id", "r_score", "f_score", "m_score", "rfm_segment")


def churn_risk(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.churn_risk(Pipeline(spark, data_dir).metrics(as_of))


def customer_health(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Pipeline(spark, data_dir).health(as_of)


def customer_health_compat(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Pipeline(spark, data_dir).health(as_of, compat=True)


def segment_values(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audiences.segment_values(Pipeline(spark, data_dir).health(as_of))


def select_audience(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, segment: str | None = None,
                    churn_only: bool = False) -> DataFrame:
    return audiences.select_audience(Pipeline(spark, data_dir).health(as_of), segment, churn_only)


def audience_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, segment: str | None = None,
                     churn_only: bool = False) -> DataFrame:
    return audiences.audience_summary(select_audience(spark, data_dir, as_of, segment, churn_only))


def customer_kpis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audiences.customer_kpis(customers.purchasing_customers(Pipeline(spark, data_dir).metrics(as_of)))


def customer_kpis_by_segment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audiences.customer_kpis(Pipeline(spark, data_dir).health(as_of), by=("rfm_segment",))


def segment_revenue_projection(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               months: int = 12) -> DataFrame:
    kpis = customer_kpis_by_segment(spark, data_dir, as_of)
    return audiences.segment_revenue_projection(kpis, src.read_scenarios(spark, data_dir), months)


def segment_acquisition_mix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return audiences.segment_acquisition_mix(p.health(as_of), p.raw)


def export_segment_audience(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, segment: str = "At Risk",
                            churn_only: bool = False, folder: str | None = None) -> DataFrame:
    """Write the selected customers as `audience_<segment>.csv` and return the file read back.

    The health mart is materialized first, so the written file and the
    returned rows come from one computation.
    """
    health = materialize(Pipeline(spark, data_dir).health(as_of))
    chosen = audiences.filter_audience(health, segment, churn_only).select(*customers.HEALTH_COLUMNS)
    folder = folder or f"{output_root(spark, 'audiences')}/{store.new_run_id()}"
    path = store.write_single_csv(chosen, folder, store.audience_file_name(segment))
    return store.read_csv(spark, path, chosen.schema)


# ---------------------------------------------------------------- baskets

def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.item_pairs(Pipeline(spark, data_dir).items)


def item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.item_frequencies(Pipeline(spark, data_dir).items)


def association_rules(spark: SparkSession, data_dir: str, min_count: int = 5, min_lift: float = 1.0) -> DataFrame:
    return baskets.association_rules(Pipeline(spark, data_dir).items, min_count, min_lift)


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.rule_summary(Pipeline(spark, data_dir).rules)


def top_rules(spark: SparkSession, data_dir: str, min_lift: float = 1.5, k: int = 20) -> DataFrame:
    return baskets.top_rules(Pipeline(spark, data_dir).rules, min_lift, k)


def rule_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.rule_items(top_rules(spark, data_dir))


def lift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.lift_matrix(top_rules(spark, data_dir))


# ---------------------------------------------------------------- revenue

def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).daily


def revenue_bands(spark: SparkSession, data_dir: str, window_rows: int = 15) -> DataFrame:
    return anomalies.revenue_bands(Pipeline(spark, data_dir).daily, window_rows)


def revenue_bands_14(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_bands(spark, data_dir, window_rows=14)


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomalous_days(revenue_bands(spark, data_dir))


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return anomalies.daily_channel_revenue(p.staged, p.sessions)


# ---------------------------------------------------------------- data quality

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once in the raw export."""
    return quality.check_unique(Pipeline(spark, data_dir).raw, "event_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hits without a device id."""
    return quality.check_not_null(Pipeline(spark, data_dir).raw, "user_pseudo_id")


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hits with negative purchase revenue."""
    raw = Pipeline(spark, data_dir).raw.withColumn("purchase_revenue", F.col("ecommerce.purchase_revenue_in_usd"))
    return quality.check_between(raw, "purchase_revenue", low=0.0)


def quarantine_bad_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Split the raw export into clean and quarantined tables; returns the quarantine read back."""
    raw = Pipeline(spark, data_dir).raw
    root = root or f"{output_root(spark, 'load')}/{store.new_run_id()}"
    written = ingest.load_with_quarantine(raw, root)
    return spark.read.parquet(written["quarantine"]).select("event_id", "reason")


def incremental_event_merge(spark: SparkSession, data_dir: str, root: str | None = None,
                            days_per_batch: int = 180) -> DataFrame:
    """Merge new export days into a deduplicated stored table: a nightly day by itself, a backlog by the half-year.

    Each export folder has one stored table, which later runs go on merging into.
    """
    raw = Pipeline(spark, data_dir).raw
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    merge = ingest.EventMerge(spark, root or f"{output_root(spark, 'events_merged')}/{own}")
    merge.merge_by_day(raw, days_per_batch)
    return merge.stored()


# ---------------------------------------------------------------- marts

def build_marts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Rebuild and store the seven marts; one row per mart with the row count read back from storage."""
    root = root or output_root(spark, "marts")
    written = store.publish_tables(Pipeline(spark, data_dir, materialize_sessions=True).marts(as_of), root)
    counts = [(name, spark.read.parquet(path).count()) for name, path in written.items()]
    return spark.createDataFrame(counts, "mart string, row_count long")


def test_marts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Build the marts, then run the declared checks on the stored marts."""
    root = root or output_root(spark, "marts")
    written = store.publish_tables(Pipeline(spark, data_dir, materialize_sessions=True).marts(as_of), root)
    stored = {name: spark.read.parquet(path) for name, path in written.items()}
    return quality.run_checks(spark, stored, src.read_checks(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.quality_report(test_marts(spark, data_dir, as_of))

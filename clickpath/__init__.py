"""clickpath: clickstream commerce analytics as Spark DataFrame jobs.

From one nested web-analytics event export the library derives sessions,
cross-device identities, multi-touch attribution, conversion funnels, cohort
retention and lifetime value, RFM customer health with churn flags,
market-basket rules and daily revenue anomalies, plus audience exports,
data-quality checks and streaming variants of the core jobs.

Layout:
  sources/    reading the raw export, storing marts, audience files, merges
  functions/  reusable column expressions and skew-safe ordering helpers
  operators/  the DataFrame -> DataFrame building blocks, one module per area
  plans/      end-to-end jobs of (spark, data_dir) that read tables and compose operators
  streaming/  Structured Streaming versions of sessions, revenue, funnel and identity
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

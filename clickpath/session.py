"""Spark session settings the jobs rely on.

All time arithmetic is done in UTC: calendar dates and months of event times
are UTC dates. Adaptive execution is kept on so that shuffle partition counts,
join strategies and skewed join partitions are re-planned from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "clickpath",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and months are UTC calendar values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result that several later steps read.

    With a shared checkpoint folder the result is written there (reliable: it
    survives the loss of executors). Without one it is persisted to memory and
    disk, which Spark recomputes from lineage if an executor is lost.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        # Writing a checkpoint runs the plan again unless it is cached, so the
        # result is cached for the duration of the write only.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        written = cached.checkpoint(eager=True)
        cached.unpersist()
        return written
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted


def output_root(spark: SparkSession, name: str) -> str:
    """Default folder for stored results: `spark.clickpath.output.dir`, else the SQL warehouse."""
    root = spark.conf.get("spark.clickpath.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return root.rstrip("/") + "/" + name

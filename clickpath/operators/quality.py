"""Data-quality checks: uniqueness, not-null and inclusive range, on any table and column.

Each check returns its violations; no rows means it passes. `run_checks`
evaluates a declared list of checks against named tables and reports one
verdict per check, including checks that name a missing table or column.
All failure counts of one table are taken in a single aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIQUE, NOT_NULL, RANGE = "unique", "not_null", "accepted_range"

RESULT_SCHEMA = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str, id_column: str = "event_id") -> DataFrame:
    """The rows whose column is NULL, identified by `id_column` (repeats kept)."""
    return df.where(F.col(column).isNull()).select(id_column)


def out_of_range(value: Column, low=None, high=None) -> Column:
    """True when a non-NULL value lies outside inclusive bounds; a missing bound is open."""
    cond = F.lit(False)
    if low is not None:
        cond = cond | (value < F.lit(low))
    if high is not None:
        cond = cond | (value > F.lit(high))
    return value.isNotNull() & cond


def check_between(df: DataFrame, column: str, low=None, high=None, id_column: str = "event_id") -> DataFrame:
    """The rows whose non-NULL value lies outside [low, high], with the value."""
    return (df.where(out_of_range(F.col(column), low, high))
            .select(id_column, F.col(column).cast("double").alias("value")))


def _failure_count(df: DataFrame, check: dict) -> Column | None:
    column, test = check["column_name"], check["test_name"]
    if column not in df.columns:
        return None
    if test == NOT_NULL:
        return F.count_if(F.col(column).isNull())
    if test == RANGE and isinstance(df.schema[column].dataType, T.NumericType):
        return F.count_if(out_of_range(F.col(column), check.get("min_value"), check.get("max_value")))
    return None


def run_checks(spark: SparkSession, tables: dict, checks_table: DataFrame) -> DataFrame:
    """One verdict row per declared check.

    `tables` maps model names to DataFrames; `checks_table` has check_id,
    model_name, column_name, test_name, min_value, max_value. The declared
    checks are a small control table: they are read once on the driver to
    build the plan. Not-null and
    range checks of one table share one aggregation; a uniqueness check is a
    grouped count of duplicated values. A check that cannot run (unknown
    table, column or test, a range of something that is no number) reports
    NULL failures and does not pass; the others run all the same.
    """
    checks = [row.asDict() for row in checks_table.collect()]
    parts = []
    by_table: dict[str, list[dict]] = {}
    for check in checks:
        by_table.setdefault(check["model_name"], []).append(check)
    for model, model_checks in by_table.items():
        df = tables.get(model)
        scalar_checks, unique_checks, broken = [], [], []
        for check in model_checks:
            if df is None or check["column_name"] not in df.columns:
                broken.append(check)
            elif check["test_name"] == UNIQUE and not isinstance(df.schema[check["column_name"]].dataType, T.MapType):
                unique_checks.append(check)
            elif _failure_count(df, check) is not None:
                scalar_checks.append(check)
            else:
                broken.append(check)
        if scalar_checks:
            counts = df.agg(*[_failure_count(df, c).cast("long").alias(f"c{i}")
                              for i, c in enumerate(scalar_checks)])
            parts.append(counts.select(F.explode(F.array(*[
                F.struct(F.lit(c["check_id"]).cast("long").alias("check_id"), F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(scalar_checks)])).alias("_r")).select("_r.*"))
        for check in unique_checks:
            dup = check_unique(df, check["column_name"])
            parts.append(dup.agg(F.count(F.lit(1)).cast("long").alias("failures"))
                         .select(F.lit(check["check_id"]).cast("long").alias("check_id"), "failures"))
        for check in broken:
            parts.append(spark.range(1).select(F.lit(check["check_id"]).cast("long").alias("check_id"),
                                               F.lit(None).cast("long").alias("failures")))
    declared = checks_table.select("check_id", "model_name", "column_name", "test_name")
    if not parts:
        return declared.select("*", F.lit(None).cast("long").alias("failures"), F.lit(False).alias("passed"))
    failures = parts[0]
    for part in parts[1:]:
        failures = failures.unionByName(part)
    return (declared.join(failures, on="check_id", how="left")
            .select("check_id", "model_name", "column_name", "test_name", "failures",
                    F.coalesce(F.col("failures") == 0, F.lit(False)).alias("passed")))


def quality_report(results: DataFrame) -> DataFrame:
    """Checks run, checks failed (including those that could not run) and the pass rate."""
    return results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed")).alias("failed")).select(
        "checks", F.col("failed").cast("long").alias("failed"),
        F.try_divide((F.col("checks") - F.col("failed")).cast("double"), F.col("checks").cast("double"))
        .alias("pass_rate"))

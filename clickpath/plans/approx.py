"""Jobs of the approximate dashboard summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import approx, customers
from clickpath.plans.jobs import DEFAULT_AS_OF, Pipeline


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_visitors(Pipeline(spark, data_dir).raw)


def approx_time_to_convert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_time_to_convert_quantiles(Pipeline(spark, data_dir).depth)


def approx_rfm_quintile_bounds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx.approx_rfm_quintile_bounds(customers.purchasing_customers(Pipeline(spark, data_dir).metrics(as_of)))


def approx_frequent_pairs(spark: SparkSession, data_dir: str, phi: float = 0.001,
                          epsilon: float = 0.0002) -> DataFrame:
    return approx.approx_frequent_pairs(Pipeline(spark, data_dir).items, phi, epsilon)

"""The raw event export and the control tables: declared schemas and readers.

The export is read with a declared nested schema, never an inferred one, so
every shard yields the same columns and a field missing from a shard reads as
NULL. Only Parquet column pruning and filter pushdown decide what is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
])

ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]))),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("web_info", T.StructType([T.StructField("browser", T.StringType())])),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("continent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
    T.StructField("traffic_source", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("total_item_quantity", T.LongType()),
    ])),
    T.StructField("items", T.ArrayType(ITEM)),
])

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("retention_shift_pct", T.DoubleType()),
    T.StructField("aov_shift_pct", T.DoubleType()),
])

CHECK_SCHEMA = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

EVENT_TABLE = "web_events"
SCENARIO_TABLE = "what_if_scenarios"
CHECK_TABLE = "mart_checks"


def read_event_shards(spark: SparkSession, path, fmt: str = "parquet") -> DataFrame:
    """Every shard of the raw export as one relation with the declared schema.

    `path` is a file, a folder, a glob (`.../events_*`) or a list of them.
    No filter, no dedup, no text normalisation.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(RAW_EVENT_SCHEMA).format(fmt).load(paths)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `web_events` export found in `data_dir`."""
    return read_event_shards(spark, table_path(data_dir, EVENT_TABLE))


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCENARIO_SCHEMA).parquet(table_path(data_dir, SCENARIO_TABLE))


def read_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CHECK_SCHEMA).parquet(table_path(data_dir, CHECK_TABLE))

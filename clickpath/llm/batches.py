"""Handing texts of very different lengths to Python tasks, and keeping what they made."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickpath.session import checkpoint_dir, output_root

BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Limit what a Python task is handed at once by size instead of rows; holds for the whole session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as a compressed table to the shared checkpoint folder and read back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark) or output_root(spark, 'tables')}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)

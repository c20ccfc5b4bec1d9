"""Tables written batch by batch from `foreachBatch`, so micro-batches can be replayed safely.

Every micro-batch is stored as a version tagged with its batch id, from that
batch's rows alone. A version counts once Spark's job commit has marked it
finished. A batch replayed after a stop is written again, and readers take the
newest finished version of every batch, so its rows count once.

After many batches `compact` writes one merged version in place of all before
it. The versions it replaces are no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpath.sources import store


MERGED = "merged"


class BatchTable:
    #: So many versions are read side by side before they are merged into one.
    most_versions = 20

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        store.write_version(df, self.path, f"{batch_id:012d}-{store.new_run_id()}")

    def versions(self) -> dict[str, str]:
        """Batch id -> folder of the versions that count, a merged one first; names sort by batch id, then by time."""
        newest = {}
        for path in store.finished_versions(self.spark, self.path):
            batch_id, kind, *_ = path.rsplit("=", 1)[-1].split("-")
            if kind == MERGED:  # holds every batch up to its own id
                newest.clear()
            newest[batch_id] = path
        return newest

    def read(self) -> DataFrame:
        """The rows of all batches."""
        folders = self.versions()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders.values())

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge the versions once there are many. Only for a stopped stream: a merged batch can't be written again."""
        folders = self.versions()
        if len(folders) > self.most_versions:
            merged = merge(self.read()).select(*[F.col(field.name).cast(field.dataType) for field in self.schema])
            store.write_version(merged, self.path, f"{max(folders)}-{MERGED}-{store.new_run_id()}")

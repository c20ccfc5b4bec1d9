"""Loading the raw export into stored tables: validation on load and the incremental merge.

Validation tags each raw row with the first rule it fails and routes it either
to the clean event table or to a quarantine table, from one tagged relation,
so no row is lost or written to both.

The incremental merge keeps a deduplicated event table keyed by event id. New
export days are merged in batches: rows whose id is already stored are left
out, copies inside the batch collapse, and the batch is committed as its own
folder before its days are recorded in the merge log. Copies of an event are
identical, export day included, so the lookup of stored ids only reads the
stored partitions of the days being merged. The log holds how many rows a day
had and a sum over their ids, so a day that gets more events later, as rows
without an export day do all the time, is merged again. Events stay stored when
the export no longer has them. Rerunning or restarting after a
stop repeats no row: a batch that committed without its log entry is simply
merged again and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickpath.sources import store
from clickpath.sources.events import RAW_EVENT_SCHEMA

# Validation rules in the order they are checked; a row gets the first it fails.
RULES = ["missing_device", "missing_name", "bad_date", "negative_revenue", "purchase_without_transaction"]
EVENTS_PER_TASK = 250_000
DAY_SCHEMA = "event_date string, n_rows long, id_sum decimal(30,0)"


def valid_export_day(day: Column) -> Column:
    """True when the text is eight digits forming a real calendar date yyyyMMdd."""
    return day.isNotNull() & day.rlike("^[0-9]{8}$") & F.try_to_date(day, "yyyyMMdd").isNotNull()


def quarantine_reason(raw: DataFrame) -> Column:
    missing_device, missing_name, bad_date, negative_revenue, no_transaction = RULES
    return (F.when(F.col("user_pseudo_id").isNull(), F.lit(missing_device))
            .when(F.col("event_name").isNull(), F.lit(missing_name))
            .when(~valid_export_day(F.col("event_date")), F.lit(bad_date))
            .when(F.col("ecommerce.purchase_revenue_in_usd") < 0, F.lit(negative_revenue))
            .when((F.col("event_name") == F.lit("purchase")) & F.col("ecommerce.transaction_id").isNull(),
                  F.lit(no_transaction)))


def tag_events(raw: DataFrame) -> DataFrame:
    """Raw rows with a `reason` column: NULL for clean rows."""
    return raw.withColumn("reason", quarantine_reason(raw))


def quarantined(raw: DataFrame) -> DataFrame:
    """(event_id, reason) of every row failing a rule, repeats kept."""
    return tag_events(raw).where(F.col("reason").isNotNull()).select("event_id", "reason")


def load_with_quarantine(raw: DataFrame, root: str, run_id: str | None = None) -> dict:
    """Write clean rows to `<root>/events` and failing rows with reasons to `<root>/quarantine`."""
    run_id = run_id or store.new_run_id()
    tagged = tag_events(raw)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return {
        "events": store.write_version(clean, f"{root}/events", run_id),
        "quarantine": store.write_version(bad, f"{root}/quarantine", run_id),
    }


class EventMerge:
    """A stored, deduplicated event table under `root`, merged export day by export day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = f"{self.root}/table"
        self.log = f"{self.root}/merged_days"

    def merged_days(self) -> DataFrame:
        """(event_date, n_rows, id_sum) of every merged state of a day; both are NULL where only the day was logged."""
        versions = store.finished_versions(self.spark, self.log)
        if not versions:
            return self.spark.createDataFrame([], DAY_SCHEMA)
        return self.spark.read.schema(DAY_SCHEMA).parquet(*versions)

    def stored(self) -> DataFrame:
        versions = store.finished_versions(self.spark, self.table)
        if not versions:
            return self.spark.createDataFrame([], RAW_EVENT_SCHEMA)
        # All commits in one scan; below the table, each folder's run and export day are partition columns.
        rows = self.spark.read.schema(RAW_EVENT_SCHEMA).option("basePath", self.table).parquet(*versions)
        return rows.select(*RAW_EVENT_SCHEMA.fieldNames())

    def pending(self, raw: DataFrame) -> list[Row]:
        """Export days whose rows are not those recorded as merged, in ascending order, the NULL day last.

        The listed days are bounded metadata (one row per day).
        """
        days = raw.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum(F.xxhash64("event_id").cast("decimal(20,0)")).alias("id_sum"))
        done = {tuple(r) for r in self.merged_days().distinct().collect()}
        return sorted((r for r in days.collect() if tuple(r) not in done),
                      key=lambda r: (r["event_date"] is None, r["event_date"] or ""))

    def merge(self, raw: DataFrame, days: list | None = None) -> int:
        """Merge pending days (or the given subset) in one batch; returns the number of days merged."""
        return self._merge_days(raw, [r for r in self.pending(raw) if days is None or r["event_date"] in days])

    def _merge_days(self, raw: DataFrame, pending: list[Row]) -> int:
        if not pending:
            return 0
        batch_days = [r["event_date"] for r in pending]
        stored = self.stored()
        non_null = [d for d in batch_days if d is not None]
        same_days = F.col("event_date").isin(non_null) if non_null else F.lit(False)
        if any(d is None for d in batch_days):
            same_days = same_days | F.col("event_date").isNull()
        known_ids = stored.where(same_days).select(F.col("event_id").alias("_known_id"))
        # Whole events are sorted to find copies and to write them by day, so tasks get a fixed number of them.
        tasks = -(-sum(r["n_rows"] for r in pending) // EVENTS_PER_TASK)
        new_rows = (raw.where(same_days).repartition(tasks, "event_id").dropDuplicates(["event_id"])
                    .join(known_ids, F.col("event_id").eqNullSafe(F.col("_known_id")), "left_anti"))
        run_id = store.new_run_id()
        # One or two files per day, or a few for a very large one.
        by_day = new_rows.repartitionByRange(tasks, "event_date", "event_id")
        store.write_version(by_day, self.table, run_id, partition_by=["event_date"])
        store.write_version(self.spark.createDataFrame(pending, DAY_SCHEMA), self.log, run_id)
        return len(batch_days)

    def merge_by_day(self, raw: DataFrame, days_per_batch: int = 180) -> int:
        """Merge all pending days in ascending order (NULL last), `days_per_batch` days per commit."""
        pending = self.pending(raw)
        merged = 0
        for start in range(0, len(pending), days_per_batch):
            merged += self._merge_days(raw, pending[start:start + days_per_batch])
        return merged

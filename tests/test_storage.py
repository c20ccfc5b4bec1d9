"""Stored outputs: audience CSV round trip, versioned marts, incremental merge reruns, stream restarts."""

import os

import pytest
from pyspark.sql import functions as F

from clickpath.operators import audiences, customers, quality, sessions, staging
from clickpath.plans import jobs
from clickpath.sources import ingest, store
from compare import spark_rows
from rawrows import hit, micros, raw_frame


def _sorted(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_audience_csv_reads_back_equal(spark, scratch):
    day = 24 * 60
    # Made-up customers, one with a quote and a comma in its device id.
    rows = [hit('dev "q", x', micros(0), "purchase", revenue=10.5, txn="t1"),
            hit('dev "q", x', micros(20 * day), "purchase", revenue=None, txn="t2"),
            hit("plain", micros(3 * day), "purchase", revenue=-2.25, txn="t3")]
    health = customers.customer_health(sessions.sessions_from_staged(staging.stage_events(raw_frame(spark, rows))),
                                       "2024-06-01 00:00:00")
    chosen = audiences.filter_audience(health, "All").select(*customers.HEALTH_COLUMNS)
    path = store.write_single_csv(chosen, scratch, store.audience_file_name("All"))
    assert os.path.basename(path) == "audience_all.csv"
    assert [n for n in os.listdir(scratch) if not n.startswith(".")] == ["audience_all.csv"]
    back = store.read_csv(spark, path, chosen.schema)
    assert _sorted(back) == _sorted(chosen)
    with pytest.raises(FileExistsError):
        store.write_single_csv(chosen, scratch, "audience_all")
    empty = audiences.filter_audience(health, "No Such Segment").select(*customers.HEALTH_COLUMNS)
    empty_path = store.write_single_csv(empty, scratch, store.audience_file_name("At Risk"))
    assert os.path.basename(empty_path) == "audience_at_risk.csv"
    with open(empty_path, encoding="utf-8") as fh:
        assert fh.read().startswith("anonymous_id,")


def test_a_mart_shows_one_finished_build(spark, scratch, small_dir, monkeypatch):
    first = jobs.build_marts(spark, small_dir, root=scratch)
    second = jobs.build_marts(spark, small_dir, root=scratch)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert first.count() == 7
    assert _sorted(spark.table("marts.basket_rules")) == _sorted(jobs.association_rules(spark, small_dir))

    def fail(df, path, run_id):
        raise OSError("stopped before the build was finished")

    monkeypatch.setattr(store, "write_version", fail)
    with pytest.raises(OSError):
        store.publish_tables({"basket_rules": spark.range(3)}, scratch)
    assert _sorted(spark.table("marts.basket_rules")) == _sorted(jobs.association_rules(spark, small_dir))


def test_every_check_gets_its_verdict(spark):
    # Made-up table: one failing, one passing, one missing-column and one wrong-type check.
    table = spark.createDataFrame([(1, 5.0, "a"), (1, -1.0, "b")], "id int, amount double, name string")
    declared = spark.createDataFrame(
        [(1, "t", "id", "unique", None, None), (2, "t", "name", "not_null", None, None),
         (3, "t", "gone", "not_null", None, None), (4, "t", "name", "accepted_range", 0.0, None),
         (5, "t", "amount", "accepted_range", 0.0, None)],
        "check_id long, model_name string, column_name string, test_name string, min_value double, max_value double")
    results = quality.run_checks(spark, {"t": table}, declared)
    assert {r.check_id: (r.failures, r.passed) for r in results.collect()} == {
        1: (1, False), 2: (0, True), 3: (None, False), 4: (None, False), 5: (1, False)}
    assert tuple(quality.quality_report(results).first()) == (5, 4, 0.2)


def test_csv_keeps_blanks_line_breaks_and_empty_texts(spark, scratch):
    rows = spark.createDataFrame([(" a ", "x\ny"), ("", None), ('"q"', ",")], "a string, b string")
    assert _sorted(store.read_csv(spark, store.write_single_csv(rows, scratch, "f"), rows.schema)) == _sorted(rows)


def test_quarantine_splits_without_loss(spark, scratch, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/web_events.parquet")
    written = ingest.load_with_quarantine(jobs.Pipeline(spark, odd_dir).raw, scratch)
    clean = spark.read.parquet(written["events"])
    bad = spark.read.parquet(written["quarantine"])
    assert clean.count() + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_incremental_merge_rerun_and_restart(spark, scratch, odd_dir):
    raw = jobs.Pipeline(spark, odd_dir).raw
    merge = ingest.EventMerge(spark, scratch)
    days = sorted({r.event_date for r in raw.select("event_date").distinct().collect()},
                  key=lambda d: (d is None, d or ""))
    # A first run stops after a few days; the restart merges the rest.
    merge.merge(raw, days[:3])
    assert merge.merge(raw, days[:3]) == 0
    merge.merge_by_day(raw)
    assert merge.merge_by_day(raw) == 0
    stored = merge.stored()
    assert stored.count() == raw.select("event_id").distinct().count()
    assert stored.select("event_id").distinct().count() == stored.count()


def test_merge_tasks_get_a_fixed_number_of_events(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "EVENTS_PER_TASK", 50)
    rows = [hit("a", micros(n), event_id=n, event_date="20240101" if n % 4 else None) for n in range(400)]
    merge = ingest.EventMerge(spark, scratch)
    assert merge.merge_by_day(raw_frame(spark, rows + rows[:100])) == 2
    stored = merge.stored()
    assert sorted(r.event_id for r in stored.select("event_id").collect()) == list(range(400))
    files = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(files) >= 8 and max(files) <= 100  # ten tasks


def test_merge_takes_late_events_of_merged_days_and_of_no_day(spark, scratch, small_dir):
    rows = jobs.Pipeline(spark, small_dir).raw.dropDuplicates(["event_id"]).orderBy("event_id").limit(6).collect()
    schema = jobs.Pipeline(spark, small_dir).raw.schema

    def export(numbers):
        # Made-up days: even rows have none, the others share one.
        return spark.createDataFrame([rows[n] for n in numbers], schema).withColumn(
            "event_date", F.when(F.col("event_id").isin([rows[n]["event_id"] for n in (1, 3, 5)]), F.lit("20240105")))

    merge = ingest.EventMerge(spark, scratch)
    for numbers, days, stored in [([0, 1], 2, 2), ([0, 1], 0, 2), ([0, 1, 2, 3], 2, 4), ([4, 5], 2, 6), ([4, 5], 0, 6)]:
        assert merge.merge_by_day(export(numbers)) == days
        assert merge.stored().count() == merge.stored().select("event_id").distinct().count() == stored


def test_merge_stopped_between_table_and_log_keeps_each_event_once(spark, scratch, odd_dir, monkeypatch):
    raw, write = jobs.Pipeline(spark, odd_dir).raw, store.write_version

    def stop_at_log(df, path, run_id, **options):
        if path.endswith("merged_days"):
            raise RuntimeError("stopped")
        return write(df, path, run_id, **options)

    with monkeypatch.context() as stopping:
        stopping.setattr(store, "write_version", stop_at_log)
        with pytest.raises(RuntimeError):
            ingest.EventMerge(spark, scratch).merge_by_day(raw, 300)
    merge = ingest.EventMerge(spark, scratch)
    merge.merge_by_day(raw, 300)
    assert merge.stored().count() == raw.select("event_id").distinct().count()

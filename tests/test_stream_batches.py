"""Streams fed file by file, stopped and continued, end equal to the batch jobs."""

import pyarrow.parquet as pq
import pytest

from clickpath.plans import jobs
from clickpath.sources import store
from clickpath.streaming import streams
from clickpath.streaming.state import BatchTable
from compare import spark_rows

TABLES = {"stream_sessions": "sessions", "stream_daily_revenue": "daily_revenue", "stream_revenue_alerts": "alerts",
          "stream_funnel_summary": "funnel", "stream_identity_map": "identity_map"}
BATCH_JOBS = {
    "stream_sessions": jobs.summarize_sessions,
    "stream_daily_revenue": jobs.daily_revenue,
    "stream_revenue_alerts": jobs.anomalous_days,
    "stream_funnel_summary": jobs.funnel_summary,
    "stream_identity_map": jobs.stitch_identities,
}


def _sorted(df):
    return sorted(spark_rows(df)[1], key=repr)


def put_files(table, folder, numbers, parts=6):
    for i in numbers:
        start = i * table.num_rows // parts
        pq.write_table(table.slice(start, (i + 1) * table.num_rows // parts - start), f"{folder}/web_events_{i}.parquet")


@pytest.fixture()
def export(small_dir, tmp_path):
    """The small export and an empty folder; rows without an export day come last, with times of any age."""
    return pq.read_table(f"{small_dir}/web_events.parquet"), tmp_path


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_stop_restart_and_new_file(spark, export, small_dir, scratch, name, monkeypatch):
    table, folder = export
    put_files(table, folder, range(5))
    run = lambda: getattr(streams, name)(spark, str(folder), root=scratch, max_files_per_trigger=2)
    write = BatchTable.write
    monkeypatch.setattr(BatchTable, "most_versions", 2)  # the second run merges its batches, the third reads them so

    def write_and_stop(self, df, batch_id):
        write(self, df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after the table write, before the stream's own commit")

    with monkeypatch.context() as stopping:
        stopping.setattr(BatchTable, "write", write_and_stop)
        with pytest.raises(Exception, match="stopped after the table write"):
            run()
    run()
    assert any("-merged-" in folder for folder in store.list_children(spark, f"{scratch}/batches"))
    put_files(table, folder, [5])
    expected = _sorted(BATCH_JOBS[name](spark, small_dir))
    assert _sorted(run()) == expected
    assert _sorted(streams.stored_table(spark, scratch, TABLES[name])) == expected


def test_dedup_takes_up_new_files_and_adds_nothing_twice(spark, export, scratch):
    table, folder = export
    put_files(table, folder, range(5))
    run = lambda: streams.stream_dedup_events(spark, str(folder), root=scratch, max_files_per_trigger=2)
    assert run().count() == run().count()
    put_files(table, folder, [5])
    ids = [r["event_id"] for r in run().collect()]
    assert sorted(ids) == sorted(set(table.column("event_id").to_pylist()))

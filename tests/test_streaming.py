"""Streaming extraction: one run per micro-batch, late rows reported, replays skipped."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from netdelta.plans.store import ChangeStore
from netdelta.streaming import jobs

from helpers import as_set, feed, table

P = dt.datetime(2026, 3, 15)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_runs_per_batch_with_replay_and_late_rows(spark, work_dir):
    tracked = table(spark, "tracked_tables", [(1, 1, "T", "S", True)])
    keys = table(spark, "table_keys", [(1, 1, "Id")])
    incoming = f"{work_dir}/incoming"
    batches = [
        [(1, 1, None, 5, 0, "I"), (1, 2, None, 6, 0, "I")],
        [(1, 1, None, 8, 0, "U"), (1, 3, None, 4, 0, "I"), (1, 2, None, 9, 0, "D")],
        [(1, 4, None, 10, 0, "I"), (1, 4, None, 10, 1, "U"), (9, 1, None, 11, 0, "I")],
    ]
    for i, rows in enumerate(batches):
        feed(spark, rows).coalesce(1).write.parquet(f"{work_dir}/staging/{i}")
    os.makedirs(_local(incoming))

    def publish(i):
        src = _local(f"{work_dir}/staging/{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dest = os.path.join(_local(incoming), f"{i:03d}-{name}")
                os.link(os.path.join(src, name), dest)
                os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))

    checkpoint = f"{work_dir}/checkpoint"
    store = ChangeStore(spark, f"{work_dir}/store")

    def run():
        return jobs.stream_extract(jobs.read_feed_stream(spark, incoming), store, tracked, keys, 1, P,
                                   checkpoint)

    publish(0)
    publish(1)
    run()
    commits = _local(f"{checkpoint}/commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # As if stopped after the batch's writes but before its commit was recorded.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    publish(2)
    items = run()
    got = as_set(items, "run_id", "key_json", "version", "operation")
    assert got == {(1, '{"Id":1}', 5, "I"), (1, '{"Id":2}', 6, "I"),
                   (2, '{"Id":1}', 8, "U"), (2, '{"Id":2}', 9, "D"),
                   (3, '{"Id":4}', 10, "I")}
    runs = store.store_runs().orderBy("run_id").collect()
    assert [(r["run_id"], r["batch_id"], r["version"], r["change_count"]) for r in runs] == \
        [(1, 0, 6, 2), (2, 1, 9, 2), (3, 2, 10, 1)]
    late = store.read("late_rows", jobs.LATE_SCHEMA)
    assert as_set(late, "key_1", "version", "watermark") == {(3, 4, 6)}
    assert items.filter(F.col("run_id") == 2).agg(F.min("version")).first()[0] > 6


@pytest.fixture()
def arrivals(spark, work_dir):
    """Two feed files; the second repeats a change of the first."""
    folder = f"{work_dir}/arrivals"
    for rows in ([(1, 1, None, 5, 0, "I"), (1, 2, None, 6, 0, "I")],
                 [(1, 2, None, 6, 0, "I"), (1, 2, None, 7, 0, "U"), (1, 3, None, 8, 0, "I")]):
        feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _fail_at_call(monkeypatch, owner, name, number):
    """Let the given call of a function fail once, as if the job were stopped there."""
    real, calls = getattr(owner, name), []

    def stopping(*args, **kwargs):
        calls.append(name)
        if len(calls) == number:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)
    monkeypatch.setattr(owner, name, stopping)


@pytest.mark.parametrize("batch", [1, 2])
def test_pending_monitor_counts_a_batch_that_stopped_before_its_snapshot(spark, work_dir, arrivals, monkeypatch, batch):
    tracked = table(spark, "tracked_tables", [(1, 1, "T", "S", True)])
    runs = table(spark, "extract_runs", [])
    store = ChangeStore(spark, f"{work_dir}/store")
    _fail_at_call(monkeypatch, store, "write_snapshot", batch)
    run = lambda: jobs.stream_pending_monitor(jobs.read_feed_stream(spark, arrivals), store, tracked, runs,
                                              f"{work_dir}/checkpoint")
    with pytest.raises(StreamingQueryException):
        run()
    assert as_set(run()) == {(1, 3, 4, 8)}


@pytest.mark.parametrize("batch", [1, 2])
def test_hourly_counts_include_a_batch_that_stopped_before_its_recount(spark, work_dir, arrivals, monkeypatch, batch):
    store = ChangeStore(spark, f"{work_dir}/store")
    _fail_at_call(monkeypatch, jobs, "hourly_change_volume", batch)
    run = lambda: jobs.stream_change_counts(jobs.read_feed_stream(spark, arrivals), store, f"{work_dir}/checkpoint")
    with pytest.raises(StreamingQueryException):
        run()
    assert as_set(run(), "entity_id", "inserts", "updates", "deletes", "keys") == {(1, 3, 1, 0, 3)}


def test_snapshots_are_compared_however_they_arrive(spark, work_dir):
    """Three snapshots in several files, with a stop in the middle of one, against the comparison of whole snapshots."""
    from netdelta.operators.capture import capture_changes
    rows = [(no, P + dt.timedelta(days=no), 1, key, None, f"s{key * no // 7}", -0.0 if no == 2 else 0.0, key % no, "n", None)
            for no in (2, 4, 5) for key in range(20) if (key + no) % 5]
    rows += [(4, P, 1, 3, None, "again", 0.0, 1, "n", None), (5, P, 1, None, None, "no key", 0.0, 1, "n", None)]
    rows.sort(key=lambda r: r[0])
    snapshots = table(spark, "table_snapshots", rows)
    store, incoming = ChangeStore(spark, f"{work_dir}/store"), f"{work_dir}/incoming"
    for stop in (0, 20, 40):
        for start in range(stop, min(stop + 20, len(rows)), 7):
            part = rows[start:min(start + 7, stop + 20)]
            table(spark, "table_snapshots", part).coalesce(1).write.parquet(f"{incoming}/{start:03d}")
        found = jobs.stream_capture_changes(jobs.read_snapshot_stream(spark, f"{incoming}/*"), store, f"{work_dir}/checkpoint")
    expected = set()
    for before, after in ((2, 4), (4, 5)):
        pair = snapshots.filter(F.col("snapshot_no").isin(before, after))
        expected |= as_set(capture_changes(pair, after, P + dt.timedelta(days=after), before, after))
    assert as_set(found) == expected and len(expected) > 5
    rejects = store.published("captured-5", jobs.CAPTURED)["rejects"]
    assert as_set(rejects, "snapshot_no", "key_1", "reason") == {(4, 3, "duplicate_key"), (5, None, "null_key")}

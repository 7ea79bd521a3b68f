"""The extraction cycle over one store: onboarding, extraction, reload, expiry, and stops in between."""

import datetime as dt

import pytest

from netdelta.plans import cycle_jobs
from netdelta.plans.store import ChangeStore

from helpers import TS0, as_set, feed, folder, table

CLOCK = TS0 + dt.timedelta(hours=1, seconds=20)  # with one hour of retention, versions below 20 have expired
COLUMNS = ("entity_id", "mode", "watermark", "expired_through", "run_id", "version", "change_count")


@pytest.fixture()
def tables(spark, work_dir):
    """Made-up sources and tables: 1 is up to date, 2 is behind expired history, 3 has no key, 4 is inactive."""
    changes = [(1, 1, None, 10, 0, "I"), (1, 1, None, 30, 0, "u "), (1, 2, None, 25, 0, "I"), (2, 1, None, 5, 0, "I"),
               (2, 2, None, 6, 0, "I"), (2, 2, None, 40, 0, "D"), (2, 3, None, 21, 0, "X"), (3, 1, None, 30, 0, "I"),
               (4, 1, None, 30, 0, "I"), (5, 1, None, 33, 0, "I"), (8, 1, None, 33, 0, "I"), (1, 2, None, 25, 0, "I")]
    return folder(
        spark, work_dir, row_changes=feed(spark, changes),
        authorities=table(spark, "authorities", [(1, "sales", ".", "salesdb", None, None, 1, True)]),
        tracked_tables=table(spark, "tracked_tables", [
            (1, 1, "A", "S", True), (2, 1, "B", "S", True), (3, 1, "C", "S", True), (4, 1, "D", "S", False)]),
        table_keys=table(spark, "table_keys", [(1, 1, "Id"), (2, 1, "Id"), (4, 1, "Id")]),
        extract_runs=table(spark, "extract_runs", [(1, 3, 20, 1, None, 0, None), (2, 1, 5, 1, None, 0, None)]),
        server_catalog=table(spark, "server_catalog", [
            (".", "salesdb", "s", name, ["Id"]) for name in ("a", "b", "new")]),
        source_requests=table(spark, "source_requests", [
            (1, "Sales ", None, "SALESDB", 5, None, None, None), (2, "other", ".", "salesdb", 5, None, None, None)]),
        table_requests=table(spark, "table_requests", [
            (1, 1, " new", "S", None), (2, 9, "x", "S", None), (3, 1, "NEW", "s ", None), (4, 1, "gone", "s", None)]))


FIRST = {(1, "incremental", 20, 10, 4, 30, 2), (2, "reload", 5, 6, 2, 40, 1)}
ITEMS = {(1, 4, 30, "U", '{"Id":1}'), (1, 4, 25, "I", '{"Id":2}'), (2, 2, 5, "I", '{"Id":1}')}


def _logged(spark, root):
    store = ChangeStore(spark, root)
    return (as_set(store.items(), "entity_id", "run_id", "version", "operation", "key_json"),
            sorted((r.entity_id, r.run_id) for r in store.store_runs().collect()))


def test_a_second_cycle_finds_nothing(spark, tables):
    root = f"{tables}/store"
    assert as_set(cycle_jobs.run_extraction_cycle(spark, tables, CLOCK, root), *COLUMNS) == FIRST
    assert _logged(spark, root) == (ITEMS, [(1, 4), (2, 2)])
    again = cycle_jobs.run_extraction_cycle(spark, tables, CLOCK, root)
    assert as_set(again, "entity_id", "mode", "change_count") == {(1, "incremental", 0), (2, "incremental", 0)}
    store = ChangeStore(spark, root)
    assert as_set(cycle_jobs.live_journal(store), "entity_id", "version") == {(1, 25), (1, 30), (2, 40), (3, 30), (4, 30)}
    reasons = store.read("quarantine", "entity_id long, reason string")
    assert as_set(reasons, "entity_id", "reason") == {(2, "bad_operation"), (5, "unknown_entity"), (8, "unknown_entity")}


@pytest.mark.parametrize("step", ["publish", "write_items", "append_runs", "append_expiry"])
@pytest.mark.parametrize("done", [False, True], ids=["before", "after"])
def test_a_stopped_cycle_goes_on(spark, tables, monkeypatch, step, done):
    root, written = f"{tables}/store", getattr(ChangeStore, step)

    def stop(self, *args):
        if done:
            written(self, *args)
        raise InterruptedError

    monkeypatch.setattr(ChangeStore, step, stop)
    with pytest.raises(InterruptedError):
        cycle_jobs.run_extraction_cycle(spark, tables, CLOCK, root, "nightly")
    monkeypatch.setattr(ChangeStore, step, written)
    for _ in range(2):
        assert as_set(cycle_jobs.run_extraction_cycle(spark, tables, CLOCK, root, "nightly"), *COLUMNS) == FIRST
    assert _logged(spark, root) == (ITEMS, [(1, 4), (2, 2)])


def test_onboarded_tables_are_extracted_next(spark, tables):
    root = f"{tables}/store"
    found = cycle_jobs.onboard_sources(spark, tables, CLOCK, root)
    assert as_set(found, "entity_id", "table_name", "active", "key_list") == {
        (1, "A", True, "Id"), (2, "B", True, "Id"), (3, "C", False, None), (4, "D", False, None),
        (5, "NEW", True, "Id"), (6, "GONE", False, None)}
    store = ChangeStore(spark, root)
    assert as_set(store.read("errors", "request_seq long, number int")) == {(2, 51003)}
    assert as_set(store.read("table_request_errors", "request_seq long")) == {(2,)}
    cycle = cycle_jobs.run_extraction_cycle(spark, tables, CLOCK, root)
    assert as_set(cycle, "entity_id", "change_count") == {(1, 2), (2, 1), (5, 1)}
    assert as_set(cycle_jobs.onboard_sources(spark, tables, CLOCK, root)) == as_set(found)

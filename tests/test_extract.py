"""Extraction into a change store: runs, items, recovery and errors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netdelta.functions.clock import boundaries_between
from netdelta.plans import extract, extract_jobs, params
from netdelta.plans.store import ChangeStore, ReloadRequired

from helpers import as_set, feed, folder, table
from test_net_changes import HISTORY

P = dt.datetime(2026, 3, 15)
TRACKED = [(1, 1, "T", "S", True), (2, 1, "U", "S", None), (3, 1, "V", "S", True),
           (4, 1, "W", "S", True)]
KEYS = [(1, 1, "Id"), (2, 1, "Id"), (4, 1, "Id"), (4, 2, "Site")]


def setup(spark, work_dir, runs=()):
    base = table(spark, "extract_runs", list(runs))
    return (ChangeStore(spark, work_dir, base_runs=base), table(spark, "tracked_tables", TRACKED),
            table(spark, "table_keys", KEYS))


def test_runs_follow_the_watermark(spark, work_dir):
    store, tracked, keys = setup(spark, work_dir, [(1, 3, 10, 2, P, 0, None)])
    items = extract.extract_entity(store, feed(spark, HISTORY), tracked, keys, 1, P)
    assert as_set(items, "run_id", "version", "operation", "key_json") == {
        (4, 12, "I", '{"Id":2}'), (4, 13, "U", '{"Id":3}'), (4, 14, "D", '{"Id":4}'),
        (4, 15, "D", '{"Id":5}'), (4, 16, "U", '{"Id":6}'), (4, 17, "I", '{"Id":7}')}
    run = store.store_runs().first()
    assert (run["run_id"], run["version"], run["change_count"]) == (4, 17, 6)
    again = extract.extract_entity(store, feed(spark, HISTORY), tracked, keys, 1, P)
    assert again.count() == 0
    second = store.store_runs().filter(F.col("run_id") == 5).first()
    assert (second["version"], second["change_count"]) == (None, 0)
    assert extract.entity_position(store, 1) == (17, 5)
    assert store.items().count() == 6


def test_failed_attempt_is_invisible_and_retry_is_exact(spark, work_dir):
    store, tracked, keys = setup(spark, work_dir)

    def stop(rows):
        raise RuntimeError("stopped between the two writes")

    original = store.append_runs
    store.append_runs = stop
    with pytest.raises(RuntimeError):
        extract.extract_entity(store, feed(spark, HISTORY), tracked, keys, 1, P)
    store.append_runs = original
    assert store.raw_items().count() > 0 and store.items().count() == 0
    items = extract.extract_entity(store, feed(spark, HISTORY), tracked, keys, 1, P)
    assert items.count() == 7 and store.items().count() == 7
    assert store.store_runs().count() == 1


def test_two_key_entities_and_errors(spark, work_dir):
    store, tracked, keys = setup(spark, work_dir)
    rows = feed(spark, [(4, 1, 'a"b', 1, 0, "I"), (4, 1, None, 2, 0, "U")])
    got = as_set(extract.extract_entity(store, rows, tracked, keys, 4, P), "key_json")
    assert got == {('{"Id":1,"Site":"a\\"b"}',), ('{"Id":1,"Site":null}',)}
    for entity in (2, 3, 99):
        with pytest.raises(extract.EntityNotExtractable):
            extract.extract_entity(store, rows, tracked, keys, entity, P)


def test_expired_history_requires_reload(spark, work_dir):
    store, tracked, keys = setup(spark, work_dir)
    store.append_expiry(spark.createDataFrame(
        [(1, 12, None, P)], "entity_id long, expired_through long, reloaded_through long, "
                            "recorded_at timestamp_ntz"))
    with pytest.raises(ReloadRequired):
        extract.extract_entity(store, feed(spark, HISTORY), tracked, keys, 1, P)
    live = extract.reload_entity(store, feed(spark, HISTORY), tracked, keys, 1, P)
    assert as_set(live, "key_json", "operation") == {
        ('{"Id":1}', "I"), ('{"Id":2}', "I"), ('{"Id":3}', "I"), ('{"Id":6}', "I"), ('{"Id":7}', "I")}
    assert store.store_runs().first()["version"] == 17
    assert extract.extract_entity(store, feed(spark, HISTORY), tracked, keys, 1, P).count() == 0


def test_all_entities_in_one_job_and_restart(spark, work_dir):
    store, tracked, keys = setup(spark, work_dir, [(4, 2, 1, 1, P, 0, None)])
    rows = feed(spark, HISTORY + [(4, 9, "x", 3, 0, "I"), (2, 1, None, 3, 0, "I")])
    items = extract.extract_active_entities(store, rows, tracked, keys, P, job_id="j1")
    assert as_set(items, "entity_id", "run_id") == {(1, 1), (4, 3)}
    runs = as_set(store.store_runs(), "entity_id", "run_id", "change_count")
    assert runs == {(1, 1, 7), (4, 3, 1)}
    again = extract.extract_active_entities(store, rows, tracked, keys, P, job_id="j1")
    assert again.count() == 8 and store.store_runs().count() == 2


def test_duration_counts_second_boundaries():
    assert boundaries_between(dt.datetime(2026, 1, 1, 0, 0, 0, 900000),
                              dt.datetime(2026, 1, 1, 0, 0, 1, 100000)) == 1


def test_catch_up_runs_cover_versions_in_groups(spark, work_dir):
    store, tracked, keys = setup(spark, work_dir, [(1, 2, 10, 1, P, 0, None)])
    out = extract.catch_up_entity(store, feed(spark, HISTORY), tracked, keys, 1, 2, P)
    assert [tuple(r) for r in out.orderBy("run_id").collect()] == [
        (3, 11, 12, 4),   # versions 11, 12: keys 2, 3, 5, 6
        (4, 13, 14, 2),   # versions 13, 14: keys 3, 4
        (5, 15, 16, 2),   # versions 15, 16: keys 5, 6
        (6, 17, 17, 1)]   # version 17: key 7
    items = store.items()
    assert as_set(items.filter(F.col("run_id") == 3), "key_json", "operation") == {
        ('{"Id":2}', "I"), ('{"Id":3}', "U"), ('{"Id":5}', "I"), ('{"Id":6}', "D")}
    assert extract.entity_position(store, 1) == (17, 6)
    runs = {r["run_id"]: r["change_count"] for r in store.store_runs().collect()}
    counted = {r["run_id"]: r["count"] for r in items.groupBy("run_id").count().collect()}
    assert runs == counted


def test_active_entities_with_expired_history_are_left_out(spark, work_dir):
    store, tracked, keys = setup(spark, work_dir)
    store.append_expiry(spark.createDataFrame(
        [(1, 11, None, P)], "entity_id long, expired_through long, reloaded_through long, recorded_at timestamp_ntz"))
    rows = feed(spark, HISTORY)
    healthy = rows.withColumn("entity_id", F.lit(4).cast("long")).withColumn("key_2", F.lit("a"))
    items = extract.extract_active_entities(store, rows.unionByName(healthy), tracked, keys, P)
    assert {r.entity_id for r in items.collect()} == {4}
    assert {r.entity_id for r in store.store_runs().collect()} == {4}
    waiting = extract.entities_to_reload(store, extract.eligible_entities(tracked, keys, store.runs()))
    assert [tuple(r) for r in waiting.collect()] == [(1, 0, 11)]


def test_default_table_can_be_extracted(spark, work_dir):
    """Table 7 is preferred, but here it is switched off; of the others, 1 has no keys."""
    changes = [(e, 1, None, v, 0, "I") for e in (1, 4, 7, 9) for v in (5, 6)]
    tables = folder(spark, work_dir, row_changes=feed(spark, changes), table_keys=table(
        spark, "table_keys", [(e, 1, "Id") for e in (4, 7, 9)]), tracked_tables=table(
        spark, "tracked_tables", [(e, 1, "T", "S", e != 7) for e in (1, 4, 7, 9)]))
    assert as_set(extract_jobs.extract_entity(spark, tables), "entity_id", "version") == {(4, 6)}
    assert as_set(extract_jobs.reload_entity(spark, tables), "entity_id", "version") == {(4, 6)}
    assert as_set(extract_jobs.catch_up_extraction(spark, tables)) == {(1, 5, 6, 1)}
    with pytest.raises(extract.EntityNotExtractable):
        extract_jobs.extract_entity(spark, tables, entity_id=7)


@pytest.mark.parametrize("active, keyed", [(False, True), (True, False)])
def test_default_table_is_one_that_can_be_extracted(spark, active, keyed):
    focus = params.FOCUS_ENTITY
    tracked = table(spark, "tracked_tables", [(focus, 1, "A", "S", active), (focus + 1, 1, "B", "S", False),
                                              (focus + 2, 1, "C", "S", True), (focus + 3, 1, "D", "S", True)])
    keys = table(spark, "table_keys", [(focus + n, 1, "Id") for n in range(0 if keyed else 1, 4)])
    assert params.extractable_entity(tracked, keys) == focus + 2

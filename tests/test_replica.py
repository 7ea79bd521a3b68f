"""The downstream copy: sync, audit, history and recovery, on random histories and odd values."""

import random

import pytest

from netdelta.operators import replica
from netdelta.plans import replica_jobs
from netdelta.plans.store import ChangeStore

from helpers import as_set, feed, folder, table

KEYS = ["entity_id", "key_1", "key_2"]


def _history(spark, path, seed, runs=((1, 1, 20),)):
    """A random feed over two tables, a source as of its end and a copy as of the runs' versions."""
    rng = random.Random(seed)
    changes, states, state = [], {0: {}}, {}
    for version in range(1, 41):
        key = (rng.choice([1, 2]), rng.randint(1, 6), rng.choice([None, "a"]))
        operation = "I" if key not in state else rng.choice("UUD")
        changes.append((*key, version, 0, operation))
        if operation == "D":
            del state[key]
        else:
            state[key] = (f"s{version}", float(version), version, "n")
        states[version] = dict(state)
    rng.shuffle(changes)
    reached = {entity: version for entity, _, version in runs}
    copy = [k + v for entity in (1, 2) for k, v in states[reached.get(entity, 0)].items() if k[0] == entity]
    folder(spark, path, row_changes=feed(spark, changes + changes[:5]),
           feed_runs=table(spark, "feed_runs", [(*r, 1, None, 0, None) for r in runs]),
           source_rows=table(spark, "source_rows", [k + v for k, v in state.items()]),
           replica_rows=table(spark, "replica_rows", copy),
           table_keys=table(spark, "table_keys", [(e, n, c) for e in (1, 2) for n, c in ((1, "Id"), (2, "Part"))]))
    return {k + v for k, v in state.items()}


@pytest.mark.parametrize("seed", range(3))
def test_a_synced_copy_equals_the_source(spark, work_dir, seed):
    source = _history(spark, work_dir, seed)
    store = f"{work_dir}/store"
    assert as_set(replica_jobs.sync_replica(spark, work_dir, store)) == source
    again = replica_jobs.sync_replica(spark, work_dir, store)
    assert as_set(again) == source
    assert replica_jobs.replica_drift(spark, work_dir).count() == 0


def test_a_stopped_sync_leaves_the_old_copy(spark, work_dir):
    store = ChangeStore(spark, work_dir)
    first = store.publish("replica", {"rows": spark.range(3), "positions": spark.range(1)})
    assert first["rows"].count() == 3
    # As if the next version had stopped after its first table.
    spark.range(9).write.parquet(f"{work_dir}/releases/replica/generation=2/rows")
    read = lambda: store.published("replica", {"rows": "id long", "positions": "id long"})["rows"].count()
    assert read() == 3
    store.publish("replica", {"rows": spark.range(5), "positions": spark.range(1)})
    assert read() == 5
    spark.range(2).write.parquet(f"{work_dir}/snapshots/x/generation=1/_temporary/0")
    assert store.snapshot("x") is None


def test_drift_tells_values_apart(spark):
    nan = float("nan")
    row = lambda key, status="A", amount=1.0, quantity=1, note="n": (1, key, None, status, amount, quantity, note)
    source = [row(1), row(2, amount=nan), row(3, amount=-0.0), row(4, note=None), row(5, note="n "), row(6, status="a"),
              row(7), row(9, amount=None, quantity=2), row(10, note="pending")]
    copy = [row(1), row(2, amount=nan), row(3, amount=0.0), row(4, note=None), row(5), row(6), row(8), row(9), row(10)]
    found = replica.drift(table(spark, "replica_rows", copy), table(spark, "source_rows", source),
                          replica.pending(feed(spark, [(1, 10, None, 3, 0, "U")]), replica.positions(
                              table(spark, "feed_runs", []))))
    assert {(r.key_1, r.reason, tuple(r.differing or ())) for r in found.collect()} == {
        (5, "different", ("note",)), (6, "different", ("status",)), (7, "missing", ()), (8, "extra", ()),
        (9, "different", ("amount", "quantity"))}


@pytest.mark.parametrize("seed", range(2))
def test_open_versions_equal_the_synced_copy(spark, work_dir, seed):
    source = _history(spark, work_dir, seed)
    for _ in range(2):  # the second run finds nothing new
        rows = replica_jobs.update_row_history(spark, work_dir, f"{work_dir}/store").collect()
        assert {tuple(r[c] for c in KEYS) + tuple(r)[5:] for r in rows if r.valid_to is None} == source
    periods = {}
    for r in rows:
        periods.setdefault(tuple(r)[:3], []).append((r.valid_from, r.valid_to or 99))
    for spans in periods.values():
        spans.sort()
        assert all(end <= start for (_, end), (start, _) in zip(spans, spans[1:]))


def test_recovery_logs_what_runs_missed_once(spark, work_dir):
    changes = [(1, 1, None, 3, 0, "I"), (1, 1, None, 5, 0, "U"), (1, 2, None, 4, 0, "I"), (1, 2, None, 6, 0, "D"),
               (1, 3, None, 2, 0, "I"), (1, 3, None, 7, 0, "U"), (1, 4, None, 30, 0, "I"), (2, 1, None, 5, 0, "I"),
               (3, 1, None, 5, 0, "I")]
    items = [(1, 1, 5, "I", None, '{"Id":1}'), (1, 1, 2, "I", None, '{"Id":3}'),
             (1, 9, 6, "D", None, '{"Id":2}')]  # run 9 was never logged
    folder(spark, work_dir, row_changes=feed(spark, changes),
           feed_runs=table(spark, "feed_runs", [(1, 1, 5, 2, None, 0, None), (1, 2, 10, 0, None, 0, None),
                                                (2, 4, None, 0, None, 0, None), (3, 1, 9, 0, None, 0, None)]),
           feed_items=table(spark, "feed_items", items),
           table_keys=table(spark, "table_keys", [(1, 1, "Id"), (2, 1, "Id")]))  # table 3 has no key
    found = replica_jobs.recover_missed_changes(spark, work_dir, store_root=f"{work_dir}/store")
    assert as_set(found, "entity_id", "run_id", "version", "operation", "key_json") == {
        (1, 3, 6, "D", '{"Id":2}'), (1, 3, 7, "U", '{"Id":3}')}
    runs = ChangeStore(spark, f"{work_dir}/store").store_runs()
    assert as_set(runs, "entity_id", "run_id", "version", "change_count") == {(1, 3, 7, 2)}
    assert replica_jobs.recover_missed_changes(spark, work_dir, store_root=f"{work_dir}/store").count() == 0
    assert ChangeStore(spark, f"{work_dir}/store").store_runs().count() == 1

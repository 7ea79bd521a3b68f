"""Change capture from two snapshots."""

import datetime as dt

from netdelta.operators.capture import capture_changes, snapshot_change_counts, snapshot_key_violations

from helpers import as_set, table

T1, T2 = dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 10)


def snap(no, entity, k1, k2, status="A", amount=1.0, qty=1, note="n", mod=None):
    return (no, T1 if no == 1 else T2, entity, k1, k2, status, amount, qty, note, mod)


def test_capture(spark):
    rows = [snap(1, 1, 1, None), snap(2, 1, 1, None),                       # unchanged
            snap(1, 1, 2, None), snap(2, 1, 2, None, note="n "),            # trailing space: update
            snap(1, 1, 3, None, amount=float("nan")), snap(2, 1, 3, None, amount=float("nan")),
            snap(1, 1, 4, None, amount=-0.0), snap(2, 1, 4, None, amount=0.0),
            snap(1, 1, 5, None, note=None), snap(2, 1, 5, None, note=None),
            snap(1, 1, 6, None), snap(2, 1, 7, None),                       # delete, insert
            snap(1, 1, 8, None), snap(1, 1, 8, None), snap(2, 1, 8, None, note="z"),  # duplicate
            snap(2, 1, None, "x"),                                          # null key
            snap(1, 2, 1, "a"), snap(2, 2, 1, "b")]                         # composite keys
    snaps = table(spark, "table_snapshots", rows)
    got = as_set(capture_changes(snaps, 5, T2), "entity_id", "key_1", "key_2", "operation")
    assert got == {(1, 2, None, "U"), (1, 6, None, "D"), (1, 7, None, "I"), (2, 1, "a", "D"),
                   (2, 1, "b", "I")}
    counts = {r["entity_id"]: tuple(r)[1:] for r in snapshot_change_counts(snaps).collect()}
    assert counts == {1: (1, 1, 1, 4, 2), 2: (1, 0, 1, 0, 0)}
    violations = as_set(snapshot_key_violations(snaps), "snapshot_no", "key_1", "rows", "reason")
    assert violations == {(1, 8, 2, "duplicate_key"), (2, None, 1, "null_key")}


def test_equal_snapshots_capture_nothing(spark):
    rows = [snap(no, 1, k, None, amount=float(k)) for no in (1, 2) for k in range(20)]
    assert capture_changes(table(spark, "table_snapshots", rows), 1, T2).count() == 0

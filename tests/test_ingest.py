"""Journal ingestion: quarantine with reasons, earliest copy kept, reruns add nothing."""

import datetime as dt

from pyspark.sql import functions as F

from netdelta.plans.ingest import ingest_batch, read_journal, QUARANTINE_SCHEMA
from netdelta.plans.store import ChangeStore

from helpers import as_set, table

T0 = dt.datetime(2026, 3, 1)


def test_ingest_is_idempotent(spark, work_dir):
    # Made-up feed rows, including deliberately bad keys, codes and an unregistered entity.
    rows = [(1, 1, None, 5, 0, " i", None, T0, T0 + dt.timedelta(hours=3)),
            (1, 1, None, 5, 0, " i", None, T0, T0 + dt.timedelta(hours=1)),   # earlier copy
            (1, None, None, 6, 0, "U", None, T0, T0),
            (1, 2, None, 7, 0, "X", None, T0, T0),
            (8, 1, None, 8, 0, "U", None, T0, T0),
            (1, 3, "k", 9, 0, "D ", None, T0, T0)]
    feed = table(spark, "row_changes", rows)
    tracked = table(spark, "tracked_tables", [(1, 1, "T", "S", True)])
    store = ChangeStore(spark, work_dir)
    ingest_batch(store, feed, tracked)
    ingest_batch(store, feed, tracked)
    journal = read_journal(store)
    assert as_set(journal, "key_1", "key_2", "operation", "ingested_at") == {
        (1, None, "I", T0 + dt.timedelta(hours=1)), (3, "k", "D", T0)}
    assert journal.count() == 2
    quarantine = store.read("quarantine", QUARANTINE_SCHEMA)
    assert sorted(r["reason"] for r in quarantine.collect()) == ["bad_operation", "null_key",
                                                                 "unknown_entity"]
    assert journal.filter(F.col("entity_id") != 1).count() == 0

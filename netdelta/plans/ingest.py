"""Loading the raw change feed into a clean journal.

Invalid rows (no key, bad operation code, unregistered entity) go to a
quarantine with their reason; valid rows get a normalized operation; a change
delivered several times becomes one journal row, the earliest-ingested copy.
Appends are idempotent: changes already in the journal are dropped by an
anti-join on the change id, so rerunning a batch, or replaying a micro-batch,
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netdelta.functions.keys import same
from netdelta.functions.sizing import bounded, clustered_for_write
from netdelta.plans.store import ChangeStore
from netdelta.session import new_work_dir
from netdelta.sources.feed import CHANGE_ID, distinct_changes, normalized_operation, problem_reason
from netdelta.sources.tables import FEED_SCHEMA, TableFolder

JOURNAL_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
QUARANTINE_COLUMNS = JOURNAL_COLUMNS + ["reason"]
QUARANTINE_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("reason", T.StringType(), True)])


def split_feed(feed: DataFrame, tracked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with normalized operation, invalid rows with reason)."""
    known = tracked.select("entity_id").distinct().withColumn("_known", F.lit(True))
    rows = feed.join(bounded(known, tracked), "entity_id", "left")
    reason = problem_reason(F.coalesce(F.col("_known"), F.lit(False)))
    marked = rows.withColumn("reason", reason).drop("_known")
    valid = (marked.filter(F.col("reason").isNull())
             .withColumn("operation", normalized_operation("operation")).drop("reason"))
    return valid, marked.filter(F.col("reason").isNotNull())


def prune_to_batch(written: DataFrame, batch: DataFrame) -> DataFrame:
    """The part of an entity-partitioned change table a batch can collide with.

    Only the batch's entities (partition pruning) and its version range
    (Parquet statistics) can hold a copy of one of its changes, so the
    anti-join reads that part instead of the whole history.  The batch summary
    is one small aggregate: entity ids are bounded by the registry.
    """
    span = batch.agg(F.collect_set("entity_id").alias("ids"), F.min("version").alias("lo"),
                     F.max("version").alias("hi")).first()
    if span["lo"] is None:
        return written.limit(0)
    return written.filter(F.col("entity_id").isin(*span["ids"])
                          & F.col("version").between(span["lo"], span["hi"]))


def ingest_batch(store: ChangeStore, feed: DataFrame, tracked: DataFrame) -> None:
    """Append one batch of raw feed rows to the journal and the quarantine."""
    valid, invalid = split_feed(feed, tracked)
    journal = prune_to_batch(store.read("journal", FEED_SCHEMA), valid)
    fresh = distinct_changes(valid)
    new = fresh.join(journal.select(*CHANGE_ID), same(fresh, journal, CHANGE_ID), "left_anti")
    clustered_for_write(new.select(*JOURNAL_COLUMNS), "entity_id").write.mode("append") \
        .partitionBy("entity_id").parquet(store.path("journal"))
    seen = store.read("quarantine", QUARANTINE_SCHEMA)
    ident = [*CHANGE_ID, "operation", "ingested_at"]
    invalid.join(seen.select(*ident), same(invalid, seen, ident), "left_anti") \
        .select(*QUARANTINE_COLUMNS).write.mode("append").parquet(store.path("quarantine"))




def read_journal(store: ChangeStore) -> DataFrame:
    return store.read("journal", FEED_SCHEMA).select(*JOURNAL_COLUMNS)


def live_journal(store: ChangeStore) -> DataFrame:
    """The journal without expired history, as the store's expiry record has it.

    Versions grow with commit time, so what expired lies at or below one version per entity.  Rows are
    left out when read: expiring writes one small row per entity, and taking in the same feed again still adds nothing.
    """
    expired = store.expiry().groupBy("entity_id").agg(F.max("expired_through").alias("_through"))
    rows = read_journal(store).join(bounded(expired, expired), "entity_id", "left")
    return rows.filter(F.col("version") > F.coalesce("_through", F.lit(-1))).select(*JOURNAL_COLUMNS)


def ingest_change_feed(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Clean journal of the table folder's feed, written to a store; returns the journal."""
    t = TableFolder(spark, root)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "journal"))
    ingest_batch(store, t.row_changes, t.tracked_tables)
    return read_journal(store)


INGEST_CHANGE_FEED_SQL = """
SELECT entity_id, key_1, key_2, version, seq, upper(trim(operation)) AS operation, context,
       commit_ts, ingested_at
FROM row_changes
WHERE key_1 IS NOT NULL AND upper(trim(operation)) IN ('I', 'U', 'D')
  AND entity_id IN (SELECT entity_id FROM tracked_tables)
QUALIFY row_number() OVER (PARTITION BY entity_id, key_1, key_2, version, seq ORDER BY ingested_at) = 1"""

"""Change capture from table snapshots.

Two full copies of a table, taken at different times, are compared on the row
key.  Keys only in the later copy are inserts, keys only in the earlier copy
are deletes, keys in both with any differing payload column are updates.  A
snapshot difference cannot see a change that was undone between the copies;
a change feed can.  Keys that are NULL or listed twice in one copy cannot be
compared and are rejected with a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netdelta.functions.clock import ts_literal

SNAPSHOT_KEY = ["entity_id", "key_1", "key_2"]
PAYLOAD = ["status", "amount", "quantity", "note", "modified_at"]


def _key_counts(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("snapshot_no", *SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("rows"))


def snapshot_key_violations(snapshots: DataFrame) -> DataFrame:
    """Null keys (one group per snapshot and entity) and keys listed twice."""
    nulls = (snapshots.filter(F.col("key_1").isNull())
             .groupBy("snapshot_no", "entity_id").agg(F.count(F.lit(1)).alias("rows"))
             .select("snapshot_no", "entity_id", F.lit(None).cast("long").alias("key_1"),
                     F.lit(None).cast("string").alias("key_2"), "rows",
                     F.lit("null_key").alias("reason")))
    dups = (_key_counts(snapshots.filter(F.col("key_1").isNotNull()))
            .filter(F.col("rows") > 1)
            .select("snapshot_no", *SNAPSHOT_KEY, "rows", F.lit("duplicate_key").alias("reason")))
    return nulls.unionByName(dups)


def rejected_keys(snapshots: DataFrame) -> DataFrame:
    """Distinct ``(entity_id, key_1, key_2)`` that cannot be compared."""
    counts = _key_counts(snapshots)
    return (counts.filter(F.col("key_1").isNull() | (F.col("rows") > 1))
            .select(*SNAPSHOT_KEY).distinct())


def content_digest() -> Column:
    """32 bytes that are equal for rows with equal payload columns."""
    text = {"amount": (F.col("amount") + 0.0).cast("string"), "modified_at": F.col("modified_at").cast("string")}
    return F.unhex(F.sha2(F.to_json(F.struct(*[text.get(c, F.col(c)).alias(c) for c in PAYLOAD])), 256))


def compare_snapshots(snapshots: DataFrame, before_no: int = 1, after_no: int = 2,
                      payload: list[str] = PAYLOAD) -> DataFrame:
    """Per comparable key: ``entity_id, key_1, key_2, state`` with state
    ``I``, ``D``, ``U`` or ``=`` (unchanged).

    One scan and one shuffle: rows meet on their key, and both groupings keep that partitioning.
    """
    per_copy = (snapshots.filter(F.col("key_1").isNotNull()).repartition(*SNAPSHOT_KEY)
                .groupBy(*SNAPSHOT_KEY, "snapshot_no")
                .agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct(*payload)).alias("payload")))
    of = lambda no: F.max(F.when(F.col("snapshot_no") == no, F.col("payload")))
    both = (per_copy.groupBy(*SNAPSHOT_KEY)
            .agg(F.max("rows").alias("rows"), of(before_no).alias("before"), of(after_no).alias("after"))
            .filter((F.col("rows") == 1) & (F.col("before").isNotNull() | F.col("after").isNotNull())))
    state = (F.when(F.col("before").isNull(), F.lit("I"))
             .when(F.col("after").isNull(), F.lit("D"))
             .when(F.col("before") != F.col("after"), F.lit("U")).otherwise(F.lit("=")))
    return both.select(*SNAPSHOT_KEY, state.alias("state"))


def capture_changes(snapshots: DataFrame, version: int, commit_ts: dt.datetime,
                    before_no: int = 1, after_no: int = 2) -> DataFrame:
    """Journal rows for the keys inserted, updated or deleted between two copies."""
    compared = compare_snapshots(snapshots, before_no, after_no)
    return (compared.filter(F.col("state") != "=")
            .select(*SNAPSHOT_KEY, F.lit(version).cast("long").alias("version"),
                    F.lit(0).cast("long").alias("seq"), F.col("state").alias("operation"),
                    ts_literal(commit_ts).alias("commit_ts")))


def snapshot_change_counts(snapshots: DataFrame, before_no: int = 1, after_no: int = 2) -> DataFrame:
    compared = compare_snapshots(snapshots, before_no, after_no)
    counts = compared.groupBy("entity_id").agg(
        *[F.count(F.when(F.col("state") == s, 1)).alias(n)
          for s, n in (("I", "inserts"), ("U", "updates"), ("D", "deletes"), ("=", "unchanged"))])
    rejected = rejected_keys(snapshots).groupBy("entity_id").agg(F.count(F.lit(1)).alias("rejected"))
    entities = snapshots.select("entity_id").distinct()
    return (entities.join(counts, "entity_id", "left").join(rejected, "entity_id", "left")
            .select("entity_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                   ("inserts", "updates", "deletes", "unchanged", "rejected")]))

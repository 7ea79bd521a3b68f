"""Streaming extraction, ingestion, hourly counts, document import and pending monitor."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netdelta.functions.keys import key_json, same
from netdelta.functions.sizing import bounded, clustered_for_write
from netdelta.operators import documents as docs
from netdelta.operators.capture import compare_snapshots, content_digest, snapshot_key_violations
from netdelta.operators.lag import entity_state
from netdelta.operators.netchange import net_changes
from netdelta.operators.volume import hourly_change_volume
from netdelta.plans import extract
from netdelta.plans.document_jobs import load_documents, loaded_documents
from netdelta.plans.ingest import ingest_batch, prune_to_batch, read_journal
from netdelta.plans.store import ChangeStore, new_attempt
from netdelta.session import ensure_checkpoint_dir
from netdelta.sources.feed import CHANGE_ID, KEY_COLUMNS, distinct_changes, valid_rows
from netdelta.sources.tables import FEED_SCHEMA, SCHEMAS


def read_feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def read_document_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["change_documents"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ extraction

LATE_SCHEMA = T.StructType(FEED_SCHEMA.fields + [
    T.StructField("batch_id", T.LongType()), T.StructField("watermark", T.LongType())])
COVERED_SCHEMA = "entity_id long, key_1 long, key_2 string, version long, seq long, batch_id long"


def starting_watermark(store: ChangeStore, entity_id: int, job_id: str) -> int:
    """The highest version that runs of other jobs logged for the entity."""
    others = store.store_runs().filter(~F.col("job_id").eqNullSafe(job_id)).select("entity_id", "version")
    if store.base_runs is not None:
        others = others.unionByName(store.base_runs.select("entity_id", "version"))
    return others.filter(F.col("entity_id") == entity_id).agg(F.max("version")).first()[0] or 0


def stream_extract(stream: DataFrame, store: ChangeStore, tracked: DataFrame, table_keys: DataFrame,
                   entity_id: int, processed: dt.datetime, checkpoint: str,
                   job_id: str | None = None) -> DataFrame:
    """Extract one entity from a feed stream: one logged run per micro-batch.

    A batch whose id is already in the run log for this job is skipped.  A change above the
    watermark that this job started from is late if a run had passed its version before it
    first arrived.  Late changes go to ``late_rows``, once each, and to no run; copies of changes
    that a run covers go nowhere.  Returns the items of all runs of this job.  Raises
    ``ReloadRequired`` at the start if history above the watermark has expired.
    """
    keys = extract.check_entity(tracked, table_keys, entity_id)
    extract.check_expiry(store, entity_id, extract.entity_position(store, entity_id)[0], False)
    job_id = job_id or f"stream@{entity_id}"
    ensure_checkpoint_dir(store.spark)
    start = starting_watermark(store, entity_id, job_id)
    name_1, name_2 = F.lit(keys["name_1"]), F.lit(keys["name_2"]).cast("string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        logged = (store.store_runs().filter((F.col("entity_id") == entity_id)
                                            & (F.col("job_id") == job_id)
                                            & (F.col("batch_id") == batch_id)).limit(1).count())
        if logged:
            return
        watermark, last_run = extract.entity_position(store, entity_id)
        rows = valid_rows(batch.filter((F.col("entity_id") == F.lit(entity_id)) & (F.col("version") > start))).persist()
        passed = distinct_changes(rows.filter(F.col("version") <= watermark))
        # Rows of this batch may be stored already, by an attempt that stopped before its run was logged.
        covered = store.read("covered_changes", COVERED_SCHEMA).filter(
            (F.col("entity_id") == entity_id) & (F.col("batch_id") < batch_id))
        reported = store.read("late_rows", LATE_SCHEMA)
        late = (passed.join(covered, same(passed, covered, CHANGE_ID), "left_anti")
                .join(reported, same(passed, reported, CHANGE_ID), "left_anti").checkpoint())
        number = F.lit(batch_id).cast("long").alias("batch_id")
        store.append("late_rows", late.select(*[f.name for f in FEED_SCHEMA.fields], number,
                                              F.lit(watermark).cast("long").alias("watermark")))
        store.append("covered_changes", rows.filter(F.col("version") > watermark).select(*CHANGE_ID, number).distinct())
        run_id, attempt = last_run + 1, new_attempt()
        changes = net_changes(rows, since=watermark)
        store.write_items(changes.select(
            "entity_id", F.lit(run_id).cast("long").alias("run_id"), "version", "operation",
            "context", key_json(name_1, name_2, F.col("key_1"), F.col("key_2")).alias("key_json"),
            F.lit(attempt).alias("attempt")))
        written = store.attempt_items(attempt)
        run = store.spark.createDataFrame([(entity_id, run_id)], "entity_id long, run_id long")
        store.append_runs(extract.run_rows(written, run, processed, processed, attempt, job_id,
                                            batch_id))
        rows.unpersist()

    _run(stream.filter(F.col("entity_id") == F.lit(entity_id)), handle, checkpoint,
         f"extract_{entity_id}")
    mine = store.store_runs().filter(F.col("job_id") == job_id).select("entity_id", "run_id", "attempt")
    return (store.raw_items().join(mine, ["entity_id", "run_id", "attempt"], "left_semi")
            .select(*extract.ITEM_OUT))


# ------------------------------------------------------------------ snapshots

ROW_DIGESTS_SCHEMA = ("entity_id long, key_1 long, key_2 string, snapshot_no int, taken_at timestamp_ntz, digest binary, "
                      "attempt string")
CAPTURED = {"changes": "entity_id long, key_1 long, key_2 string, version long, seq long, operation string, "
                       "commit_ts timestamp_ntz",
            "rejects": "snapshot_no int, entity_id long, key_1 long, key_2 string, rows long, reason string",
            "seen": "batch_id long"}


def read_snapshot_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["table_snapshots"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def stream_capture_changes(stream: DataFrame, store: ChangeStore, checkpoint: str) -> DataFrame:
    """Capture changes from table snapshots that arrive in order; returns the journal rows so far.

    Of each row only key and content digest are kept.  A snapshot is compared with the one before it when a later one
    begins, and the newest when the stream is drained; if more of its rows arrive after that, it is
    compared again and the new result replaces the old.  Keys that cannot be compared are published as ``rejects``.
    """
    ensure_checkpoint_dir(store.spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = store.read("snapshot_batches", "snapshot_no int, batch_id long, attempt string")
        if arrived.filter(F.col("batch_id") == batch_id).isEmpty():
            attempt = new_attempt()
            rows = batch.select(*KEY_COLUMNS, "snapshot_no", "taken_at", content_digest().alias("digest"),
                                F.lit(attempt).alias("attempt"))
            clustered_for_write(rows, "snapshot_no").write.mode("append").partitionBy("snapshot_no") \
                .parquet(store.path("row_digests"))
            written = store.read("row_digests", ROW_DIGESTS_SCHEMA).filter(F.col("attempt") == attempt)
            numbers = [r[0] for r in written.select("snapshot_no").distinct().collect()]
            store.append("snapshot_batches", store.spark.createDataFrame(
                [(n, batch_id, attempt) for n in numbers], "snapshot_no int, batch_id long, attempt string"))
        publish_captured(store, complete=False)

    _run(stream, handle, checkpoint, "capture")
    numbers = publish_captured(store, complete=True)
    changes = store.spark.createDataFrame([], CAPTURED["changes"])
    for number in numbers[1:]:
        changes = changes.unionByName(store.published(f"captured-{number}", CAPTURED)["changes"])
    return changes


def publish_captured(store: ChangeStore, complete: bool) -> list[int]:
    """Compare every snapshot whose rows, or those before it, are newer than its published result.

    The newest snapshot waits until the stream is ``complete``.  Returns all snapshot numbers in order.
    """
    batches = store.read("snapshot_batches", "snapshot_no int, batch_id long, attempt string")
    newest = dict(batches.groupBy("snapshot_no").agg(F.max("batch_id")).collect())
    numbers = sorted(newest)
    rows = store.read("row_digests", ROW_DIGESTS_SCHEMA).join(batches.select("attempt").distinct(), "attempt", "left_semi")
    for before, after in pairwise(numbers if complete else numbers[:-1]):
        name, through = f"captured-{after}", max(newest[before], newest[after])
        last = store.published(name, CAPTURED)
        if last and last["seen"].first()[0] == through:
            continue
        pair = rows.filter(F.col("snapshot_no").isin(before, after))
        taken = pair.filter(F.col("snapshot_no") == after).agg(F.max("taken_at").alias("commit_ts"))
        changes = compare_snapshots(pair, before, after, ["digest"]).filter("state != '='")
        store.publish(name, {
            "changes": changes.join(F.broadcast(taken)).select(
                *KEY_COLUMNS, F.lit(after).cast("long").alias("version"), F.lit(0).cast("long").alias("seq"),
                F.col("state").alias("operation"), "commit_ts"),
            "rejects": snapshot_key_violations(pair), "seen": store.spark.createDataFrame([(through,)], CAPTURED["seen"])})
    return numbers


# ------------------------------------------------------------------ ingestion

def stream_ingest_feed(stream: DataFrame, store: ChangeStore, tracked: DataFrame,
                       checkpoint: str) -> DataFrame:
    """Journal the feed exactly once; returns the journal after the stream is drained."""
    _run(stream, lambda batch, _id: ingest_batch(store, batch, tracked), checkpoint, "ingest")
    return read_journal(store)


# ------------------------------------------------------------------ hourly counts

SEEN_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()), T.StructField("key_1", T.LongType()),
    T.StructField("key_2", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("operation", T.StringType()),
    T.StructField("commit_ts", T.TimestampNTZType()), T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("hour", T.TimestampNTZType())])
COUNTS_SCHEMA = ("entity_id long, hour timestamp_ntz, inserts long, updates long, deletes long, "
                 "keys long")


def stream_change_counts(stream: DataFrame, store: ChangeStore, checkpoint: str) -> DataFrame:
    """Hourly change counts kept current per micro-batch, late rows included.

    New distinct changes of a batch (anti-joined against the changes seen so
    far) are appended to ``seen_changes``, partitioned by hour; the hours
    of the batch are recounted, and those hour partitions of ``hourly_counts``
    are replaced (dynamic partition overwrite).
    """
    ensure_checkpoint_dir(store.spark)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = valid_rows(batch).withColumn(
            "hour", F.date_trunc("hour", "commit_ts").cast("timestamp_ntz"))
        fresh = distinct_changes(rows).select(*[f.name for f in SEEN_SCHEMA.fields])
        batch_hours = [r[0] for r in rows.select("hour").distinct().collect()]
        if not batch_hours:
            return
        seen = store.read("seen_changes", SEEN_SCHEMA).filter(F.col("hour").isin(batch_hours))
        new = (fresh.join(seen.select(*CHANGE_ID), same(fresh, seen, CHANGE_ID), "left_anti")
               .checkpoint(eager=True))
        clustered_for_write(new, "hour").write.mode("append").partitionBy("hour") \
            .parquet(store.path("seen_changes"))
        # A replayed batch may find its rows appended but not counted, so all its hours are recounted.
        touched = store.read("seen_changes", SEEN_SCHEMA).filter(F.col("hour").isin(batch_hours))
        counts = hourly_change_volume(touched, distinct=True)
        clustered_for_write(counts, "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("hour").parquet(store.path("hourly_counts"))

    _run(stream, handle, checkpoint, "hourly_counts")
    return store.read("hourly_counts", COUNTS_SCHEMA).select(
        "entity_id", "hour", "inserts", "updates", "deletes", "keys")


# ------------------------------------------------------------------ documents

def stream_document_import(stream: DataFrame, store: ChangeStore, tracked: DataFrame,
                           table_keys: DataFrame, checkpoint: str) -> DataFrame:
    """Load documents as they arrive; repeats of loaded documents are skipped.

    An entity's runs follow the order of receipt, so batches may fall anywhere.
    """
    names = docs.registered_key_names(table_keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        unique = batch.dropDuplicates(["doc_id"])
        parsed = docs.match_entities(docs.parse_documents(unique, names), tracked)
        load_documents(store, parsed, table_keys, names, new_attempt(), batch_id, ("received_at", "doc_id"))

    _run(stream, handle, checkpoint, "document_import")
    return loaded_documents(store)


# ------------------------------------------------------------------ pending monitor

MONITOR_SCHEMA = "entity_id long, pending_keys long, pending_rows long, feed_version long, batch_id long"


def stream_pending_monitor(stream: DataFrame, store: ChangeStore, tracked: DataFrame,
                           runs: DataFrame, checkpoint: str) -> DataFrame:
    """Pending keys and rows above each active table's watermark, updated per batch.

    Watermarks are read once at start.  Each batch adds only its new distinct
    changes (anti-join against ``pending_changes``) and new keys (anti-join
    against ``pending_keys``) to per-entity counters; the counter table, one
    row per active table, is written as a new snapshot generation per batch.
    A batch whose id is not above the last snapshot's is a replay and skipped.
    Changes and keys are stored with their batch id: a batch that stopped before its
    snapshot finds its own rows stored and counts them again as new.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    auth = spark.createDataFrame([], "source_id long, retention_hours int")
    state = entity_state(tracked, auth, runs).filter(F.col("active")) \
        .select("entity_id", "watermark")
    state_path = store.path("monitor_watermarks")
    if not store.paths.exists(state_path):
        state.write.parquet(state_path)
    start = spark.read.parquet(state_path)
    change_schema = "entity_id long, key_1 long, key_2 string, version long, seq long, batch_id long"
    key_schema = "entity_id long, key_1 long, key_2 string, batch_id long"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = store.snapshot("pending_monitor")
        if previous is not None and previous.agg(F.max("batch_id")).first()[0] >= batch_id:
            return
        # Frames that read the tables this batch appends to are checkpointed
        # before the append: a cached frame would be recomputed against the
        # appended table (appends refresh cached plans over their path).
        rows = valid_rows(batch).join(bounded(start, tracked), "entity_id", "inner").persist()
        top = rows.groupBy("entity_id").agg(F.max("version").alias("_top"))
        fresh = rows.filter(F.col("version") > F.col("watermark")).select(*CHANGE_ID).distinct()
        earlier = F.col("batch_id") < batch_id
        seen = prune_to_batch(store.read("pending_changes", change_schema).filter(earlier), fresh)
        new = fresh.join(seen, same(fresh, seen, CHANGE_ID), "left_anti") \
            .withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint(eager=True)
        keys_seen = store.read("pending_keys", key_schema).filter(earlier)
        new_keys = new.select(*KEY_COLUMNS).distinct()
        new_keys = new_keys.join(keys_seen, same(new_keys, keys_seen, KEY_COLUMNS),
                                 "left_anti") \
            .withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint(eager=True)
        clustered_for_write(new, "entity_id").write.mode("append").partitionBy("entity_id") \
            .parquet(store.path("pending_changes"))
        new_keys.write.mode("append").parquet(store.path("pending_keys"))
        delta = (start.select("entity_id")
                 .join(new.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_rows")), "entity_id", "left")
                 .join(new_keys.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_keys")),
                       "entity_id", "left")
                 .join(top, "entity_id", "left"))
        if previous is None:
            previous = spark.createDataFrame([], MONITOR_SCHEMA)
        merged = (delta.join(previous.drop("batch_id"), "entity_id", "left")
                  .select("entity_id",
                          (F.coalesce("pending_keys", F.lit(0)) + F.coalesce("_keys", F.lit(0)))
                          .cast("long").alias("pending_keys"),
                          (F.coalesce("pending_rows", F.lit(0)) + F.coalesce("_rows", F.lit(0)))
                          .cast("long").alias("pending_rows"),
                          F.greatest("feed_version", "_top").cast("long").alias("feed_version"),
                          F.lit(batch_id).cast("long").alias("batch_id")))
        store.write_snapshot("pending_monitor", merged)
        rows.unpersist()

    _run(stream, handle, checkpoint, "pending_monitor")
    result = store.snapshot("pending_monitor")
    if result is None:
        return start.select("entity_id", F.lit(0).cast("long").alias("pending_keys"),
                            F.lit(0).cast("long").alias("pending_rows"),
                            F.lit(None).cast("long").alias("feed_version"))
    return result.select("entity_id", "pending_keys", "pending_rows", "feed_version")

"""Extraction jobs: net changes after each entity's watermark, logged as runs.

Physical plan of one extraction: the entity's watermark (one number) is read
from the run log and passed as a literal, so the Parquet scan of the feed gets
``entity_id = E`` and ``version > W`` pushed down; the net-change aggregation
is the only shuffle; items go to the item log and the run row is computed from
the items as written, so the run row and its items always agree.  Change rows
never reach the driver.

Multi-entity jobs broadcast a per-entity table (watermark, next run id, key
names) bounded by the number of tracked tables, and run every entity in the
same plan: one scan, one shuffle on ``(entity_id, key)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.clock import boundaries_between, ts_literal
from netdelta.functions.keys import key_definitions, key_json
from netdelta.functions.sizing import bounded
from netdelta.operators.lag import entity_state
from netdelta.operators.netchange import live_keys, net_changes
from netdelta.operators.ordering import row_numbers
from netdelta.plans.store import ChangeStore, ReloadRequired, new_attempt
from netdelta.session import ensure_checkpoint_dir
from netdelta.sources.feed import KEY_COLUMNS, valid_rows

ITEM_OUT = ["entity_id", "run_id", "version", "operation", "context", "key_json"]


class EntityNotExtractable(ValueError):
    """The entity is unknown, inactive or has no key columns."""


def check_entity(tracked: DataFrame, table_keys: DataFrame, entity_id: int) -> dict:
    """Registry row and key names of one entity; raises if it cannot be extracted."""
    row = tracked.filter(F.col("entity_id") == entity_id).limit(2).collect()
    if not row:
        raise EntityNotExtractable(f"entity {entity_id} is not registered")
    if row[0]["active"] is not True:
        raise EntityNotExtractable(f"entity {entity_id} is not active")
    keys = key_definitions(table_keys.filter(F.col("entity_id") == entity_id)).collect()
    if not keys:
        raise EntityNotExtractable(f"entity {entity_id} has no key columns")
    return {"entity_id": entity_id, "name_1": keys[0]["name_1"], "name_2": keys[0]["name_2"]}


def entity_position(store: ChangeStore, entity_id: int) -> tuple[int, int]:
    """(watermark, last run id) of one entity from the whole run log."""
    r = (store.runs().filter(F.col("entity_id") == entity_id)
         .agg(F.max("version").alias("w"), F.max("run_id").alias("r")).first())
    return int(r["w"] or 0), int(r["r"] or 0)


def check_expiry(store: ChangeStore, entity_id: int, watermark: int, accept_gap: bool) -> None:
    e = (store.expiry().filter(F.col("entity_id") == entity_id)
         .agg(F.max("expired_through").alias("x"), F.max("reloaded_through").alias("r")).first())
    expired, reloaded = e["x"], e["r"]
    if expired is not None and expired > max(watermark, reloaded or 0) and not accept_gap:
        raise ReloadRequired(
            f"entity {entity_id}: history up to version {expired} expired above watermark {watermark}")


def entities_to_reload(store: ChangeStore, entities: DataFrame) -> DataFrame:
    """Those of ``entities(entity_id, watermark)`` whose history expired above watermark and last reload."""
    expiry = store.expiry().groupBy("entity_id").agg(
        F.max("expired_through").alias("expired_through"), F.max("reloaded_through").alias("_reloaded"))
    covered = F.greatest("watermark", F.coalesce("_reloaded", F.lit(0)))
    return (entities.select("entity_id", "watermark").join(expiry, "entity_id")
            .filter(F.col("expired_through") > covered).select("entity_id", "watermark", "expired_through"))


def run_rows(items: DataFrame, runs: DataFrame, started: dt.datetime, processed: dt.datetime,
              attempt: str, job_id: str | None, batch_id: int | None = None) -> DataFrame:
    """Run rows for ``runs(entity_id, run_id)`` summarizing ``items``; empty runs included."""
    summary = items.groupBy("entity_id", "run_id").agg(
        F.max("version").alias("version"), F.count(F.lit(1)).alias("change_count"))
    return (runs.join(summary, ["entity_id", "run_id"], "left")
            .select("entity_id", "run_id", "version",
                    F.coalesce("change_count", F.lit(0)).cast("long").alias("change_count"),
                    ts_literal(processed).alias("started"),
                    F.lit(boundaries_between(started, processed)).cast("int").alias("duration"),
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    F.lit(attempt).alias("attempt"), F.lit(job_id).cast("string").alias("job_id")))


def extract_entity(store: ChangeStore, feed: DataFrame, tracked: DataFrame, table_keys: DataFrame,
                   entity_id: int, processed: dt.datetime, started: dt.datetime | None = None,
                   accept_gap: bool = False, job_id: str | None = None) -> DataFrame:
    """Extract one entity's net changes since its watermark as one logged run.

    Returns the run's items.  Raises :class:`EntityNotExtractable` for an
    unknown, inactive or keyless entity and :class:`ReloadRequired` when the
    history above the watermark has expired.
    """
    started = started or processed
    keys = check_entity(tracked, table_keys, entity_id)
    watermark, last_run = entity_position(store, entity_id)
    check_expiry(store, entity_id, watermark, accept_gap)
    run_id, attempt = last_run + 1, new_attempt()
    rows = valid_rows(feed.filter(F.col("entity_id") == F.lit(entity_id)))
    changes = net_changes(rows, since=watermark)
    items = changes.select(
        "entity_id", F.lit(run_id).cast("long").alias("run_id"), "version", "operation", "context",
        key_json(F.lit(keys["name_1"]), F.lit(keys["name_2"]).cast("string"),
                 F.col("key_1"), F.col("key_2")).alias("key_json"),
        F.lit(attempt).alias("attempt"))
    store.write_items(items)
    written = store.attempt_items(attempt)
    runs = store.spark.createDataFrame([(entity_id, run_id)], "entity_id long, run_id long")
    store.append_runs(run_rows(written, runs, started, processed, attempt, job_id))
    return store.attempt_items(attempt).select(*ITEM_OUT)


def eligible_entities(tracked: DataFrame, table_keys: DataFrame, runs: DataFrame,
                      authorities: DataFrame | None = None) -> DataFrame:
    """Active entities with keys: ``entity_id, source_id, watermark, last_run_id, name_1, name_2``."""
    defs = key_definitions(table_keys)
    auth = authorities if authorities is not None else tracked.sparkSession.createDataFrame(
        [], "source_id long, retention_hours int")
    state = entity_state(tracked, auth, runs).filter(F.col("active"))
    return state.join(defs, "entity_id", "inner").select(
        "entity_id", "source_id", "watermark", "last_run_id", "name_1", "name_2")


PRUNED_ENTITIES = 1000


def rows_ahead(feed: DataFrame, entities: DataFrame) -> DataFrame:
    """Feed rows that ``entities(entity_id, watermark)`` may still have to read.

    The lowest watermark and, for up to ``PRUNED_ENTITIES`` tables, their ids become literals, which
    Parquet statistics can use; the exact comparison per table follows in a join.
    """
    bounds = entities.agg(F.min("watermark").alias("low"), F.count(F.lit(1)).alias("n")).first()
    rows = feed.filter(F.col("version") > F.lit(bounds["low"] or 0))
    if bounds["n"] > PRUNED_ENTITIES:
        return rows
    return rows.filter(F.col("entity_id").isin([r[0] for r in entities.select("entity_id").collect()]))


def pending_items(feed: DataFrame, entities: DataFrame, tracked: DataFrame) -> DataFrame:
    """Net changes after each listed entity's own watermark, with ``key_json``.

    ``entities`` has one row per entity (at most one per tracked table) and is
    broadcast behind that bound; every other column travels with the key.
    """
    carry = [c for c in entities.columns if c not in ("entity_id", "name_1", "name_2")]
    rows = valid_rows(rows_ahead(feed, entities)).join(bounded(entities, tracked), "entity_id", "inner")
    changes = net_changes(rows, since_col="watermark",
                          keys=[*KEY_COLUMNS, *carry, "name_1", "name_2"])
    return changes.withColumn("key_json", key_json(F.col("name_1"), F.col("name_2"),
                                                   F.col("key_1"), F.col("key_2")))


def pending_changes(feed: DataFrame, tracked: DataFrame, table_keys: DataFrame, runs: DataFrame,
                    source_id: int) -> DataFrame:
    """Read-only preview of one source's pending net changes."""
    entities = eligible_entities(tracked.filter(F.col("source_id") == source_id), table_keys, runs) \
        .select("entity_id", "watermark", "name_1", "name_2")
    return pending_items(feed, entities, tracked).select(
        "entity_id", "watermark", "version", "operation", "context", "key_json")


def pending_changes_all_sources(feed: DataFrame, tracked: DataFrame, table_keys: DataFrame,
                                runs: DataFrame, authorities: DataFrame) -> DataFrame:
    """The pending changes of every source in one plan, with ``source_id``."""
    known = tracked.join(authorities.select("source_id"), "source_id", "left_semi")
    entities = eligible_entities(known, table_keys, runs) \
        .select("entity_id", "source_id", "watermark", "name_1", "name_2")
    return pending_items(feed, entities, tracked).select(
        "source_id", "entity_id", "watermark", "version", "operation", "context", "key_json")


def extract_active_entities(store: ChangeStore, feed: DataFrame, tracked: DataFrame,
                            table_keys: DataFrame, processed: dt.datetime,
                            started: dt.datetime | None = None, job_id: str | None = None) -> DataFrame:
    """One run per active keyed entity, all in one job; returns this job's items.

    Entities whose pending history has expired get no run; ``entities_to_reload`` lists them.
    Restarting with the same ``job_id`` skips the entities whose run of this
    job is already logged.
    """
    started = started or processed
    job_id = job_id or f"active@{processed.isoformat()}"
    attempt = new_attempt()
    done = store.store_runs().filter(F.col("job_id") == job_id).select("entity_id")
    eligible = eligible_entities(tracked, table_keys, store.runs())
    entities = (eligible.join(done, "entity_id", "left_anti")
                .join(entities_to_reload(store, eligible), "entity_id", "left_anti")
                .withColumn("run_id", F.col("last_run_id") + 1)
                .select("entity_id", "watermark", "run_id", "name_1", "name_2"))
    # Fixed before the run log is appended to (it is computed from the run log).
    ensure_checkpoint_dir(store.spark)
    entities = entities.checkpoint(eager=True)
    items = pending_items(feed, entities, tracked).select(
        "entity_id", "run_id", "version", "operation", "context", "key_json",
        F.lit(attempt).alias("attempt"))
    store.write_items(items)
    written = store.attempt_items(attempt)
    store.append_runs(run_rows(written, entities.select("entity_id", "run_id"), started,
                                processed, attempt, job_id))
    return job_items(store, job_id)


def job_items(store: ChangeStore, job_id: str) -> DataFrame:
    """Committed items of every run a job logged, reading only that job's attempt folders."""
    mine = store.store_runs().filter(F.col("job_id") == job_id).select("entity_id", "run_id", "attempt")
    attempts = [r[0] for r in mine.select("attempt").distinct().collect()]
    parts = [store.raw_items(a) for a in attempts] or [store.raw_items().limit(0)]
    items = parts[0]
    for part in parts[1:]:
        items = items.unionByName(part)
    return items.join(mine, ["entity_id", "run_id", "attempt"], "left_semi").select(*ITEM_OUT)


def reload_entity(store: ChangeStore, feed: DataFrame, tracked: DataFrame, table_keys: DataFrame,
                  entity_id: int, processed: dt.datetime, started: dt.datetime | None = None) -> DataFrame:
    """Log every key live at the feed's top version as an insert, in one new run.

    The run's version is that top version, so later runs continue after it, and
    the expiry record notes the reload so the gap is acknowledged.
    """
    started = started or processed
    keys = check_entity(tracked, table_keys, entity_id)
    _, last_run = entity_position(store, entity_id)
    rows = valid_rows(feed.filter(F.col("entity_id") == F.lit(entity_id)))
    top = rows.agg(F.max("version")).first()[0]
    run_id, attempt = last_run + 1, new_attempt()
    live = live_keys(rows, at_version=top) if top is not None else rows.limit(0)
    items = live.select(
        "entity_id", F.lit(run_id).cast("long").alias("run_id"), "version",
        F.lit("I").alias("operation"), "context",
        key_json(F.lit(keys["name_1"]), F.lit(keys["name_2"]).cast("string"),
                 F.col("key_1"), F.col("key_2")).alias("key_json"),
        F.lit(attempt).alias("attempt"))
    store.write_items(items)
    written = store.attempt_items(attempt)
    count = written.count()
    spark = store.spark
    run = spark.createDataFrame([(entity_id, run_id)], "entity_id long, run_id long")
    run_row = run_rows(written, run, started, processed, attempt, None) \
        .withColumn("version", F.lit(top).cast("long")) \
        .withColumn("change_count", F.lit(count).cast("long"))
    # The run comes first: a stop before the next step leaves the gap unacknowledged, never uncovered.
    store.append_runs(run_row)
    store.append_expiry(spark.createDataFrame(
        [(entity_id, None, top, processed)],
        "entity_id long, expired_through long, reloaded_through long, recorded_at timestamp_ntz"))
    return store.attempt_items(attempt).select(*ITEM_OUT)


def version_runs(versions: DataFrame, per_run: int) -> DataFrame:
    """Number distinct versions 1, 2, ... in order and group them ``per_run`` at a time."""
    numbered = row_numbers(versions, ["version"], "_position")
    return numbered.select("version", F.ceil(F.col("_position") / per_run).cast("long").alias("run_no"))


def catch_up_entity(store: ChangeStore, feed: DataFrame, tracked: DataFrame, table_keys: DataFrame,
                    entity_id: int, per_run: int, processed: dt.datetime) -> DataFrame:
    """Bring one entity up to date in runs of at most ``per_run`` distinct versions.

    Run k covers the k-th group of ``per_run`` distinct versions above the
    watermark and logs the net changes of that range alone; the last run
    reaches the highest version.  All runs are written in one job.  Returns
    ``run_id, from_version, to_version, change_count``.
    """
    keys = check_entity(tracked, table_keys, entity_id)
    watermark, last_run = entity_position(store, entity_id)
    check_expiry(store, entity_id, watermark, False)
    rows = valid_rows(feed.filter(F.col("entity_id") == F.lit(entity_id))) \
        .filter(F.col("version") > F.lit(watermark))
    runs = version_runs(rows.select("version").distinct(), per_run)
    tagged = rows.join(runs, "version").withColumn("run_id", F.lit(last_run) + F.col("run_no"))
    changes = net_changes(tagged, keys=["entity_id", "key_1", "key_2", "run_id"])
    attempt = new_attempt()
    store.write_items(changes.select(
        "entity_id", F.col("run_id").cast("long"), "version", "operation", "context",
        key_json(F.lit(keys["name_1"]), F.lit(keys["name_2"]).cast("string"),
                 F.col("key_1"), F.col("key_2")).alias("key_json"), F.lit(attempt).alias("attempt")))
    bounds = runs.groupBy("run_no").agg(F.min("version").alias("from_version"),
                                        F.max("version").alias("to_version"))
    plan = bounds.select(F.lit(entity_id).cast("long").alias("entity_id"),
                         (F.lit(last_run) + F.col("run_no")).cast("long").alias("run_id"),
                         "from_version", "to_version")
    written = store.attempt_items(attempt)
    store.append_runs(run_rows(written, plan.select("entity_id", "run_id"), processed, processed,
                               attempt, f"catch-up@{processed.isoformat()}"))
    counts = written.groupBy("run_id").agg(F.count(F.lit(1)).alias("change_count"))
    return plan.join(counts, "run_id", "left").select(
        "run_id", "from_version", "to_version",
        F.coalesce("change_count", F.lit(0)).cast("long").alias("change_count"))

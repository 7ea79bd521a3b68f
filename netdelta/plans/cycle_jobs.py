"""A whole scheduled extraction over one store, and the registry that it reads.

``onboard_sources`` publishes sources, tracked tables and key columns as one version of the
registry.  ``run_extraction_cycle`` takes the feed into the store's journal, extracts every active
table of that registry and lets expired history go.  Both can be stopped and started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.functions.clock import ts_literal
from netdelta.functions.keys import key_definitions, key_json, key_list
from netdelta.functions.sizing import bounded
from netdelta.operators import registry as reg
from netdelta.operators.lag import entity_state, with_expiry
from netdelta.operators.netchange import net_changes
from netdelta.plans import params
from netdelta.plans.extract import run_rows
from netdelta.plans.ingest import INGEST_CHANGE_FEED_SQL, ingest_batch, live_journal
from netdelta.plans.registry_jobs import (CATALOG_MATCH_SQL, REGISTER_TABLES_SQL, SAVE_SOURCES_SQL,
                                          VALIDATE_SOURCES_SQL)
from netdelta.plans.sql_rules import KEY_JSON_SQL, WATERMARKS_SQL, net_changes_sql
from netdelta.plans.store import ChangeStore, new_attempt
from netdelta.session import ensure_checkpoint_dir, new_work_dir
from netdelta.sources.feed import KEY_COLUMNS
from netdelta.sources.tables import SCHEMAS, TableFolder

REGISTRY = ("authorities", "tracked_tables", "table_keys")


def registry(store: ChangeStore, t: TableFolder) -> dict[str, DataFrame]:
    """The registry tables last published to the store, or the folder's if there are none."""
    published = store.published("registry", {name: SCHEMAS[name] for name in REGISTRY})
    return published or {name: getattr(t, name) for name in REGISTRY}


# ------------------------------------------------------------------ onboarding

def onboard_sources(spark: SparkSession, root: str, clock: dt.datetime = params.CLOCK,
                    store_root: str | None = None) -> DataFrame:
    """Take a batch of source and table requests through the whole registry.

    Accepted sources are saved, requested tables registered, and tracking is enabled for every source with an
    accepted request.  Rejected requests go to the store's error tables.  Returns each tracked table with its
    source's location, flag and key columns.
    """
    t = TableFolder(spark, root)
    ensure_checkpoint_dir(spark)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "registry"))
    old = registry(store, t)
    validated = reg.validate_sources(t.source_requests, old["authorities"], t.server_catalog).checkpoint()
    accepted = validated.filter("accepted")
    sources = reg.upsert_sources(old["authorities"], accepted).checkpoint()
    tracked, unknown = reg.register_tables(old["tracked_tables"], t.table_requests, sources)
    store.append("errors", reg.request_errors(validated, ts_literal(clock)))
    store.append("table_request_errors", unknown)

    saved = accepted.select(reg.norm("name").alias("_name")).distinct()
    enabled = sources.withColumn("_name", reg.norm("name")).join(saved, "_name", "left_semi").select("source_id")
    chosen = tracked.join(enabled, "source_id", "left_semi")
    found = reg.table_matches(chosen, sources, t.server_catalog).checkpoint()
    columns = [f.name for f in SCHEMAS["tracked_tables"].fields]
    release = store.publish("registry", {
        "authorities": sources,
        "tracked_tables": reg.apply_tracking(tracked, found.select("entity_id", F.col("found").alias("active")))
        .select(*columns),
        "table_keys": reg.replace_keys(old["table_keys"], found)})
    places = release["authorities"].select("source_id", "server", "database_name")
    return (release["tracked_tables"].join(places, "source_id", "left")
            .join(key_list(release["table_keys"]), "entity_id", "left")
            .select("entity_id", "source_id", "server", "database_name", "schema_name", "table_name", "active", "key_list"))


ONBOARD_SOURCES_SQL = f"""
WITH v AS ({VALIDATE_SOURCES_SQL.strip()}),
saved AS ({SAVE_SOURCES_SQL.strip()}),
tables AS ({REGISTER_TABLES_SQL.strip().replace("authorities", "saved")}),
chosen AS (SELECT source_id FROM saved WHERE lower(rtrim(name)) IN (SELECT lower(rtrim(name)) FROM v WHERE accepted)),
{CATALOG_MATCH_SQL.strip().replace("tracked_tables", "tables").replace("authorities", "saved")},
old_keys AS (SELECT entity_id, string_agg(column_name, ', ' ORDER BY ordinal) AS key_list
             FROM (SELECT DISTINCT ON (entity_id, ordinal) * FROM table_keys) GROUP BY entity_id)
SELECT m.entity_id, m.source_id, s.server, s.database_name, m.schema_name, m.table_name,
       CASE WHEN m.source_id IN (FROM chosen) THEN cat IS NOT NULL ELSE m.active END AS active,
       CASE WHEN m.source_id NOT IN (FROM chosen) THEN k.key_list
            WHEN len(cat.k) > 0 THEN array_to_string(cat.k, ', ') END AS key_list
FROM m LEFT JOIN saved s USING (source_id) LEFT JOIN old_keys k USING (entity_id)"""


# ------------------------------------------------------------------ extraction cycle

PLAN_SCHEMA = ("entity_id long, mode string, watermark long, expired_through long, run_id long, top_version long, "
               "name_1 string, name_2 string")


def _plan(store: ChangeStore, tables: dict[str, DataFrame], journal: DataFrame, clock: dt.datetime) -> DataFrame:
    """What the cycle does with each active keyed table, as :data:`PLAN_SCHEMA`."""
    flagged = with_expiry(journal, tables["tracked_tables"], tables["authorities"], clock)
    history = flagged.groupBy("entity_id").agg(
        F.max("version").alias("top_version"), F.max(F.when(F.col("expired"), F.col("version"))).alias("expired_now"))
    earlier = store.expiry().groupBy("entity_id").agg(F.max("expired_through").alias("expired_before"))
    expired = F.greatest("expired_now", "expired_before")
    return (entity_state(tables["tracked_tables"], tables["authorities"], store.runs()).filter("active")
            .join(key_definitions(tables["table_keys"]), "entity_id")
            .join(history, "entity_id", "left").join(earlier, "entity_id", "left")
            .select("entity_id", F.when(F.col("watermark") < expired, "reload").otherwise("incremental").alias("mode"),
                    "watermark", expired.alias("expired_through"), (F.col("last_run_id") + 1).alias("run_id"),
                    "top_version", "name_1", "name_2"))


def _items(journal: DataFrame, plan: DataFrame) -> DataFrame:
    """Items of all tables in one scan and one grouping; a reload lists the keys alive as inserts."""
    carried = ["run_id", "mode", "name_1", "name_2"]
    rows = journal.join(bounded(plan.drop("top_version"), plan), "entity_id")
    since = F.when(F.col("mode") == "incremental", F.col("watermark"))
    changes = net_changes(rows.filter(since.isNull() | (F.col("version") > since)), keys=[*KEY_COLUMNS, *carried])
    reload = F.col("mode") == "reload"
    return changes.filter(~(reload & (F.col("operation") == "D"))).select(
        "entity_id", "run_id", "version", F.when(reload, "I").otherwise(F.col("operation")).alias("operation"), "context",
        key_json(*map(F.col, ("name_1", "name_2", "key_1", "key_2"))).alias("key_json"))


def run_extraction_cycle(spark: SparkSession, root: str, clock: dt.datetime = params.CLOCK,
                         store_root: str | None = None, cycle: str | None = None) -> DataFrame:
    """Take in the feed, extract or reload every active table, then drop expired history.

    ``cycle`` names the cycle.  Started again under its name, a stopped cycle goes on with the plan that it
    wrote before its first run, and a finished one returns what it did.  All its runs are logged at once.
    Returns one row per table.
    """
    t = TableFolder(spark, root)
    ensure_checkpoint_dir(spark)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "cycle"), base_runs=t.extract_runs)
    tables = registry(store, t)
    cycle = cycle or f"cycle-{new_attempt()}"
    plan = store.published(cycle, {"plan": PLAN_SCHEMA})
    if plan is None:
        ingest_batch(store, t.row_changes, tables["tracked_tables"])
        plan = store.publish(cycle, {"plan": _plan(store, tables, live_journal(store), clock)})
    plan = plan["plan"]
    logged = store.store_runs().filter(F.col("job_id") == cycle)
    if logged.isEmpty():
        attempt = new_attempt()
        store.write_items(_items(live_journal(store), plan).withColumn("attempt", F.lit(attempt)))
        runs = run_rows(store.attempt_items(attempt), plan.select("entity_id", "run_id"), clock, clock, attempt, cycle)
        top = plan.filter("mode = 'reload'").select("entity_id", "top_version")
        store.append_runs(runs.join(top, "entity_id", "left").withColumn("version", F.coalesce("top_version", "version")))
    expire_journal(store, tables, clock)
    runs = store.store_runs().filter(F.col("job_id") == cycle).select("entity_id", "version", "change_count")
    return plan.join(runs, "entity_id").select(
        "entity_id", "mode", "watermark", "expired_through", "run_id", "version", "change_count")


def expire_journal(store: ChangeStore, tables: dict[str, DataFrame], clock: dt.datetime) -> None:
    """Record how far each table's history has expired; :func:`live_journal` leaves out what lies below."""
    flagged = with_expiry(live_journal(store), tables["tracked_tables"], tables["authorities"], clock)
    expired = flagged.filter("expired").groupBy("entity_id").agg(F.max("version").alias("expired_through"))
    store.append_expiry(expired.select("entity_id", "expired_through", F.lit(None).cast("long").alias("reloaded_through"),
                                       ts_literal(clock).alias("recorded_at")))


RUN_EXTRACTION_CYCLE_SQL = f"""
WITH j AS ({INGEST_CHANGE_FEED_SQL.strip()}), {WATERMARKS_SQL.strip()},
history AS (
  SELECT j.entity_id, max(j.version) AS top_version,
         max(j.version) FILTER (WHERE j.commit_ts < TIMESTAMP '{params.CLOCK}'
                                - to_hours(CAST(coalesce(a.retention_hours, 48) AS BIGINT))) AS expired_through
  FROM j JOIN tracked_tables t USING (entity_id) LEFT JOIN authorities a USING (source_id) GROUP BY j.entity_id),
plan AS (SELECT wm.*, name_1, name_2, h.top_version, h.expired_through,
                CASE WHEN wm.watermark < h.expired_through THEN 'reload' ELSE 'incremental' END AS mode
         FROM wm JOIN keydef USING (entity_id) LEFT JOIN history h USING (entity_id) WHERE wm.active),
src AS (SELECT j.*, CASE WHEN mode = 'reload' THEN -1 ELSE watermark END AS since, mode FROM j JOIN plan USING (entity_id)),
nc AS ({net_changes_sql("src", "since", "entity_id, key_1, key_2, mode")}),
items AS (SELECT entity_id, max(version) AS version, count(*) AS n FROM nc
          WHERE mode = 'incremental' OR operation <> 'D' GROUP BY entity_id)
SELECT p.entity_id, p.mode, p.watermark, p.expired_through, p.last_run_id + 1 AS run_id,
       CASE WHEN p.mode = 'reload' THEN p.top_version ELSE i.version END AS version, coalesce(i.n, 0) AS change_count
FROM plan p LEFT JOIN items i USING (entity_id)"""

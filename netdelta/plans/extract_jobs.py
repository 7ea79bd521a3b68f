"""Packaged extraction jobs over a table folder.

The table folder's run log is the history the store continues from; new runs
and items go to a fresh store under the shared checkpoint folder unless a
``store_root`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netdelta.plans import extract, params
from netdelta.plans.sql_rules import KEY_JSON_SQL, VALID_FEED_SQL, WATERMARKS_SQL, net_changes_sql
from netdelta.plans.store import ChangeStore
from netdelta.session import new_work_dir
from netdelta.sources.tables import TableFolder


def _store(spark: SparkSession, t: TableFolder, store_root: str | None, label: str) -> ChangeStore:
    return ChangeStore(spark, store_root or new_work_dir(spark, label), base_runs=t.extract_runs)


def _chosen(t: TableFolder, entity_id: int | None) -> int:
    """The table asked for; by default one that can be extracted."""
    return params.extractable_entity(t.tracked_tables, t.table_keys) if entity_id is None else entity_id


def extract_entity(spark: SparkSession, root: str, entity_id: int | None = None,
                   processed=params.CLOCK, store_root: str | None = None) -> DataFrame:
    t = TableFolder(spark, root)
    store = _store(spark, t, store_root, "extract")
    return extract.extract_entity(store, t.row_changes, t.tracked_tables, t.table_keys,
                                  _chosen(t, entity_id), processed)


_E = f"""(SELECT entity_id FROM tracked_tables WHERE active AND entity_id IN (SELECT entity_id FROM table_keys)
      ORDER BY entity_id <> {params.FOCUS_ENTITY}, entity_id LIMIT 1)"""
EXTRACT_ENTITY_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
nc AS ({net_changes_sql(f"(SELECT * FROM dist WHERE entity_id = {_E})",
                        f"(SELECT watermark FROM wm WHERE entity_id = {_E})")})
SELECT nc.entity_id, (SELECT last_run_id + 1 FROM wm WHERE entity_id = {_E}) AS run_id,
       nc.version, nc.operation, nc.context, {KEY_JSON_SQL} AS key_json
FROM nc JOIN keydef USING (entity_id)"""


def extract_active_entities(spark: SparkSession, root: str, processed=params.CLOCK,
                            store_root: str | None = None) -> DataFrame:
    t = TableFolder(spark, root)
    store = _store(spark, t, store_root, "extract")
    return extract.extract_active_entities(store, t.row_changes, t.tracked_tables, t.table_keys,
                                           processed)


EXTRACT_ACTIVE_ENTITIES_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
el AS (SELECT wm.*, keydef.name_1, keydef.name_2 FROM wm JOIN keydef USING (entity_id) WHERE wm.active),
src AS (SELECT d.*, el.watermark FROM dist d JOIN el USING (entity_id)),
nc AS ({net_changes_sql("src", "watermark")})
SELECT nc.entity_id, el.last_run_id + 1 AS run_id, nc.version, nc.operation, nc.context,
       {KEY_JSON_SQL} AS key_json
FROM nc JOIN el USING (entity_id)"""


def pending_changes(spark: SparkSession, root: str, source_id: int = params.FOCUS_SOURCE) -> DataFrame:
    t = TableFolder(spark, root)
    return extract.pending_changes(t.row_changes, t.tracked_tables, t.table_keys, t.extract_runs,
                                   source_id)


PENDING_ALL_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
el AS (SELECT wm.*, keydef.name_1, keydef.name_2 FROM wm JOIN keydef USING (entity_id)
       WHERE wm.active AND wm.source_id IN (SELECT source_id FROM authorities)),
src AS (SELECT d.*, el.watermark FROM dist d JOIN el USING (entity_id)),
nc AS ({net_changes_sql("src", "watermark")})
SELECT el.source_id, nc.entity_id, el.watermark, nc.version, nc.operation, nc.context,
       {KEY_JSON_SQL} AS key_json
FROM nc JOIN el USING (entity_id)"""

PENDING_CHANGES_SQL = f"""
SELECT entity_id, watermark, version, operation, context, key_json
FROM ({PENDING_ALL_SQL.replace("WHERE wm.active AND wm.source_id IN (SELECT source_id FROM authorities)",
                               f"WHERE wm.active AND wm.source_id = {params.FOCUS_SOURCE}")})"""


def pending_changes_all_sources(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return extract.pending_changes_all_sources(t.row_changes, t.tracked_tables, t.table_keys,
                                               t.extract_runs, t.authorities)


PENDING_CHANGES_ALL_SOURCES_SQL = PENDING_ALL_SQL


def reload_entity(spark: SparkSession, root: str, entity_id: int | None = None,
                  processed=params.CLOCK, store_root: str | None = None) -> DataFrame:
    t = TableFolder(spark, root)
    store = _store(spark, t, store_root, "reload")
    return extract.reload_entity(store, t.row_changes, t.tracked_tables, t.table_keys,
                                 _chosen(t, entity_id), processed)


RELOAD_ENTITY_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
lastc AS (SELECT * FROM dist WHERE entity_id = {_E}
          QUALIFY row_number() OVER (PARTITION BY key_1, key_2 ORDER BY version DESC, seq DESC) = 1)
SELECT l.entity_id, (SELECT last_run_id + 1 FROM wm WHERE entity_id = {_E}) AS run_id, l.version,
       'I' AS operation, l.context, {KEY_JSON_SQL} AS key_json
FROM lastc l JOIN keydef USING (entity_id) WHERE l.operation <> 'D'"""


def catch_up_extraction(spark: SparkSession, root: str, entity_id: int | None = None,
                        per_run: int = params.CATCH_UP_VERSIONS, processed=params.CLOCK,
                        store_root: str | None = None) -> DataFrame:
    """Extract an entity in runs of at most ``per_run`` distinct versions until caught up."""
    t = TableFolder(spark, root)
    store = _store(spark, t, store_root, "catch-up")
    return extract.catch_up_entity(store, t.row_changes, t.tracked_tables, t.table_keys,
                                   _chosen(t, entity_id), per_run, processed)


CATCH_UP_EXTRACTION_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
rows AS (SELECT d.* FROM dist d WHERE d.entity_id = {_E}
         AND d.version > (SELECT watermark FROM wm WHERE entity_id = {_E})),
vr AS (SELECT version, CAST(ceil(row_number() OVER (ORDER BY version) / {params.CATCH_UP_VERSIONS}) AS BIGINT)
         AS run_no FROM (SELECT DISTINCT version FROM rows)),
tagged AS (SELECT rows.*, vr.run_no FROM rows JOIN vr USING (version)),
keys AS (SELECT DISTINCT run_no, key_1, key_2 FROM tagged)
SELECT (SELECT last_run_id FROM wm WHERE entity_id = {_E}) + vr.run_no AS run_id,
       min(vr.version) AS from_version, max(vr.version) AS to_version,
       (SELECT count(*) FROM keys k WHERE k.run_no = vr.run_no) AS change_count
FROM vr GROUP BY vr.run_no"""

"""Registry jobs: catalog coverage, source saves, table registration, tracking flags.

Jobs whose result replaces a registry table write it as a new snapshot
generation of a change store (``store_root``); the packaged defaults use a
fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.functions.clock import ts_literal
from netdelta.operators import registry as reg
from netdelta.plans import params
from netdelta.plans.store import ChangeStore
from netdelta.session import new_work_dir
from netdelta.sources.tables import TableFolder

CATALOG_MATCH_SQL = """
m AS (
  SELECT t.*, a.source_id IS NOT NULL AS source_known,
         EXISTS (SELECT 1 FROM server_catalog c WHERE lower(rtrim(c.server)) = lower(rtrim(a.server))
                 AND lower(rtrim(c.database_name)) = lower(rtrim(a.database_name))) AS database_found,
         (SELECT min({'k': c.key_columns}) FROM server_catalog c
          WHERE lower(rtrim(c.server)) = lower(rtrim(a.server))
            AND lower(rtrim(c.database_name)) = lower(rtrim(a.database_name))
            AND lower(rtrim(c.schema_name)) = lower(rtrim(t.schema_name))
            AND lower(rtrim(c.table_name)) = lower(rtrim(t.table_name))) AS cat
  FROM tracked_tables t LEFT JOIN authorities a USING (source_id)
)"""


def _store(spark: SparkSession, store_root: str | None) -> ChangeStore:
    return ChangeStore(spark, store_root or new_work_dir(spark, "registry"))


def missing_tables(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.missing_tables(t.tracked_tables, t.authorities, t.server_catalog)


MISSING_TABLES_SQL = f"""WITH {CATALOG_MATCH_SQL.strip()}
SELECT entity_id, source_id,
       CASE WHEN NOT source_known THEN 'unknown_source'
            WHEN NOT database_found THEN 'unknown_database' ELSE 'unknown_table' END AS reason
FROM m WHERE cat IS NULL"""


def untracked_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.untracked_candidates(t.server_catalog, t.authorities, t.tracked_tables)


UNTRACKED_CANDIDATES_SQL = """
SELECT a.source_id, c.schema_name, c.table_name, CAST(len(c.key_columns) AS INTEGER) AS key_count
FROM server_catalog c JOIN authorities a
  ON lower(rtrim(c.server)) = lower(rtrim(a.server))
 AND lower(rtrim(c.database_name)) = lower(rtrim(a.database_name))
WHERE c.schema_name IS NOT NULL AND c.table_name IS NOT NULL AND coalesce(len(c.key_columns), 0) > 0
  AND NOT EXISTS (SELECT 1 FROM tracked_tables t WHERE t.source_id = a.source_id
                  AND lower(rtrim(t.schema_name)) = lower(rtrim(c.schema_name))
                  AND lower(rtrim(t.table_name)) = lower(rtrim(c.table_name)))"""


def duplicate_registrations(spark: SparkSession, root: str) -> DataFrame:
    return reg.duplicate_registrations(TableFolder(spark, root).tracked_tables)


DUPLICATE_REGISTRATIONS_SQL = """
SELECT source_id, upper(trim(schema_name)) AS schema_name, upper(trim(table_name)) AS table_name,
       list_sort(list(entity_id)) AS entity_ids
FROM tracked_tables GROUP BY ALL HAVING count(*) > 1"""


def key_shape_summary(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.key_shape_summary(t.tracked_tables, t.table_keys)


KEY_SHAPE_SUMMARY_SQL = """
WITH k AS (SELECT entity_id, count(DISTINCT ordinal) AS n FROM table_keys GROUP BY entity_id)
SELECT t.source_id, CAST(coalesce(k.n, 0) AS INTEGER) AS key_count, count(*) AS tables,
       count(*) FILTER (WHERE t.active) AS active_tables
FROM tracked_tables t LEFT JOIN k USING (entity_id) GROUP BY ALL"""


def entity_key_lists(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.entity_key_lists(t.tracked_tables, t.table_keys)


ENTITY_KEY_LISTS_SQL = """
WITH k AS (SELECT entity_id, string_agg(column_name, ', ' ORDER BY ordinal) AS key_list,
                  count(*) AS n
           FROM (SELECT DISTINCT ON (entity_id, ordinal) * FROM table_keys) GROUP BY entity_id)
SELECT t.entity_id, k.key_list, CAST(coalesce(k.n, 0) AS INTEGER) AS key_count
FROM tracked_tables t LEFT JOIN k USING (entity_id)"""


def registry_overview(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.registry_overview(t.authorities, t.tracked_tables, t.table_keys, t.server_catalog)


REGISTRY_OVERVIEW_SQL = f"""WITH {CATALOG_MATCH_SQL.strip()},
ids AS (SELECT source_id FROM authorities UNION SELECT source_id FROM tracked_tables),
per AS (SELECT source_id, count(*) AS tables, count(*) FILTER (WHERE active) AS active_tables,
               count(*) FILTER (WHERE entity_id IN (SELECT entity_id FROM table_keys)) AS keyed_tables,
               count(*) FILTER (WHERE cat IS NOT NULL) AS found_tables
        FROM m GROUP BY source_id)
SELECT i.source_id, a.name, coalesce(p.tables, 0) AS tables, coalesce(p.active_tables, 0) AS active_tables,
       coalesce(p.keyed_tables, 0) AS keyed_tables, coalesce(p.found_tables, 0) AS found_tables,
       coalesce(EXISTS (SELECT 1 FROM server_catalog c WHERE lower(rtrim(c.server)) = lower(rtrim(a.server))
                        AND lower(rtrim(c.database_name)) = lower(rtrim(a.database_name)))
                AND a.source_id IS NOT NULL, false) AS database_found
FROM ids i LEFT JOIN authorities a USING (source_id) LEFT JOIN per p USING (source_id)"""


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.validate_sources(t.source_requests, t.authorities, t.server_catalog).select(
        "request_seq", "name", "server", "database_name", "accepted", "error_number")


VALIDATE_SOURCES_SQL = """
WITH r AS (
  SELECT request_seq, name, CASE WHEN server IS NULL OR rtrim(server) = '.' THEN '.' ELSE server END
         AS server, database_name, requested_at FROM source_requests
),
checked AS (
  SELECT r.*, lower(rtrim(server)) AS srv, lower(rtrim(database_name)) AS db, lower(rtrim(name)) AS nname,
    EXISTS (SELECT 1 FROM server_catalog c WHERE lower(rtrim(c.server)) = lower(rtrim(r.server))) AS server_ok,
    EXISTS (SELECT 1 FROM server_catalog c WHERE lower(rtrim(c.server)) = lower(rtrim(r.server))
            AND lower(rtrim(c.database_name)) = lower(rtrim(r.database_name))) AS database_ok,
    EXISTS (SELECT 1 FROM authorities a WHERE lower(rtrim(a.server)) = lower(rtrim(r.server))
            AND lower(rtrim(a.database_name)) = lower(rtrim(r.database_name))
            AND lower(rtrim(a.name)) <> lower(rtrim(r.name))) AS held
  FROM r
),
holder AS (SELECT DISTINCT ON (srv, db) srv, db, request_seq AS first_seq, nname AS first_name
           FROM checked WHERE database_ok AND NOT held ORDER BY srv, db, request_seq),
e AS (
  SELECT c.*, CASE
      WHEN database_name IS NULL THEN 51000
      WHEN NOT server_ok THEN 51001
      WHEN held OR (first_seq < request_seq AND first_name <> nname) THEN 51003
      WHEN NOT database_ok THEN 51000
    END AS error_number
  FROM checked c LEFT JOIN holder USING (srv, db)
)
SELECT request_seq, name, server, database_name, error_number IS NULL AS accepted,
       CAST(error_number AS INTEGER) AS error_number
FROM e"""


def request_error_summary(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.request_error_summary(
        reg.validate_sources(t.source_requests, t.authorities, t.server_catalog))


REQUEST_ERROR_SUMMARY_SQL = f"""WITH v AS ({VALIDATE_SOURCES_SQL.strip()})
SELECT CAST(s.requested_at AS DATE) AS day, v.error_number, count(*) AS requests,
       count(DISTINCT lower(rtrim(v.name))) AS names
FROM v JOIN source_requests s USING (request_seq) WHERE NOT v.accepted GROUP BY ALL"""


def upsert_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every request treated as accepted, merged into the source registry."""
    t = TableFolder(spark, root)
    return reg.upsert_sources(t.authorities, t.source_requests)


UPSERT_SQL_TEMPLATE = """
WITH req AS ({accepted}),
win AS (SELECT *, lower(rtrim(name)) AS nname FROM req
        QUALIFY row_number() OVER (PARTITION BY lower(rtrim(name)) ORDER BY request_seq DESC) = 1),
upd AS (
  SELECT a.source_id, a.name,
         CASE WHEN w.request_seq IS NULL THEN a.server
              ELSE (CASE WHEN w.server IS NULL OR rtrim(w.server) = '.' THEN '.' ELSE w.server END) END AS server,
         CASE WHEN w.request_seq IS NULL THEN a.database_name ELSE w.database_name END AS database_name,
         CASE WHEN w.request_seq IS NULL THEN a.endpoint ELSE w.endpoint END AS endpoint,
         CASE WHEN w.request_seq IS NULL THEN a.broker ELSE w.broker END AS broker,
         a.retention_hours, a.active
  FROM authorities a LEFT JOIN win w ON lower(rtrim(a.name)) = w.nname
),
new AS (
  SELECT (SELECT coalesce(max(source_id), 0) FROM authorities)
           + row_number() OVER (ORDER BY request_seq) AS source_id,
         rtrim(name) AS name,
         CASE WHEN server IS NULL OR rtrim(server) = '.' THEN '.' ELSE server END AS server,
         database_name, endpoint, broker, retention_hours,
         endpoint IS NOT NULL AND broker IS NOT NULL AS active
  FROM win WHERE nname NOT IN (SELECT lower(rtrim(name)) FROM authorities)
)
SELECT * FROM upd UNION ALL SELECT * FROM new"""

UPSERT_SOURCES_SQL = UPSERT_SQL_TEMPLATE.format(accepted="SELECT * FROM source_requests")


def save_sources(spark: SparkSession, root: str, store_root: str | None = None,
                 clock=params.CLOCK) -> DataFrame:
    """Validate the request batch, upsert the accepted requests, log the rejects.

    Writes the errors and the new ``authorities`` snapshot to the store and
    returns the new registry as written.
    """
    t = TableFolder(spark, root)
    store = _store(spark, store_root)
    validated = reg.validate_sources(t.source_requests, t.authorities, t.server_catalog)
    store.append("errors", reg.request_errors(validated, ts_literal(clock)))
    accepted = validated.filter(F.col("accepted"))
    registry = reg.upsert_sources(t.authorities, accepted)
    location = store.write_snapshot("authorities", registry)
    return spark.read.parquet(location)


SAVE_SOURCES_SQL = UPSERT_SQL_TEMPLATE.format(
    accepted=f"SELECT s.* FROM source_requests s JOIN ({VALIDATE_SOURCES_SQL.strip()}) v "
             "USING (request_seq) WHERE v.accepted")


def register_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Register the requested tables; unknown sources go to the error table."""
    t = TableFolder(spark, root)
    store = _store(spark, store_root)
    registry, rejects = reg.register_tables(t.tracked_tables, t.table_requests, t.authorities)
    store.append("table_request_errors", rejects)
    location = store.write_snapshot("tracked_tables", registry)
    return spark.read.parquet(location)


REGISTER_TABLES_SQL = """
WITH req AS (SELECT request_seq, source_id, upper(trim(schema_name)) AS schema_name,
                    upper(trim(table_name)) AS table_name
             FROM table_requests WHERE source_id IN (SELECT source_id FROM authorities)),
new AS (SELECT source_id, schema_name, table_name, min(request_seq) AS first_seq FROM req
        WHERE (source_id, schema_name, table_name) NOT IN
              (SELECT (source_id, upper(trim(schema_name)), upper(trim(table_name))) FROM tracked_tables)
        GROUP BY ALL)
SELECT entity_id, source_id, schema_name, table_name, active FROM tracked_tables
UNION ALL
SELECT (SELECT max(entity_id) FROM tracked_tables) + row_number() OVER (ORDER BY first_seq),
       source_id, schema_name, table_name, false FROM new"""


def set_tracking(spark: SparkSession, root: str, source_ids: list[int] | None = None,
                 enabled: bool = True) -> DataFrame:
    t = TableFolder(spark, root)
    return reg.set_tracking(t.tracked_tables, t.authorities, t.server_catalog,
                            source_ids or params.CHOSEN_SOURCES, enabled)


_CHOSEN = ", ".join(str(s) for s in params.CHOSEN_SOURCES)

SET_TRACKING_SQL = f"""WITH {CATALOG_MATCH_SQL.strip()}
SELECT entity_id, active AS old_active, cat IS NOT NULL AS new_active FROM m
WHERE source_id IN ({_CHOSEN})"""


def enable_sources(spark: SparkSession, root: str, source_ids: list[int] | None = None,
                   store_root: str | None = None) -> DataFrame:
    """Enable tracking: new flags and key lists; registry and key snapshots written."""
    t = TableFolder(spark, root)
    chosen = source_ids or params.CHOSEN_SOURCES
    store = _store(spark, store_root)
    flags = reg.enable_sources(t.tracked_tables, t.authorities, t.server_catalog, chosen)
    store.write_snapshot("tracked_tables", reg.apply_tracking(t.tracked_tables, flags))
    store.write_snapshot("table_keys", reg.refresh_keys(
        t.table_keys, t.tracked_tables, t.authorities, t.server_catalog, chosen))
    return flags


ENABLE_SOURCES_SQL = f"""WITH {CATALOG_MATCH_SQL.strip()}
SELECT entity_id, source_id, cat IS NOT NULL AS active,
       CASE WHEN len(cat.k) > 0 THEN array_to_string(cat.k, ', ') END AS key_list
FROM m WHERE source_id IN ({_CHOSEN})"""


def disable_sources(spark: SparkSession, root: str, source_ids: list[int] | None = None,
                    store_root: str | None = None) -> DataFrame:
    t = TableFolder(spark, root)
    store = _store(spark, store_root)
    out = reg.disable_sources(t.tracked_tables, source_ids or params.CHOSEN_SOURCES)
    location = store.write_snapshot("tracked_tables", out)
    return spark.read.parquet(location)


DISABLE_SOURCES_SQL = f"""
SELECT entity_id, source_id, schema_name, table_name,
       CASE WHEN source_id IN ({_CHOSEN}) THEN false ELSE active END AS active
FROM tracked_tables"""


def refresh_keys(spark: SparkSession, root: str, source_ids: list[int] | None = None,
                 store_root: str | None = None) -> DataFrame:
    t = TableFolder(spark, root)
    store = _store(spark, store_root)
    keys = reg.refresh_keys(t.table_keys, t.tracked_tables, t.authorities, t.server_catalog,
                            source_ids or params.CHOSEN_SOURCES)
    location = store.write_snapshot("table_keys", keys)
    return spark.read.parquet(location)


REFRESH_KEYS_SQL = f"""WITH {CATALOG_MATCH_SQL.strip()}
SELECT entity_id, ordinal, column_name FROM (SELECT DISTINCT ON (entity_id, ordinal) * FROM table_keys)
WHERE entity_id NOT IN (SELECT entity_id FROM tracked_tables WHERE source_id IN ({_CHOSEN}))
UNION ALL
SELECT entity_id, CAST(generate_subscripts(cat.k, 1) AS INTEGER) AS ordinal, unnest(cat.k) AS column_name
FROM m WHERE source_id IN ({_CHOSEN}) AND cat IS NOT NULL"""

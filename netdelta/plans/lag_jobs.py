"""Jobs on pending work, retention and expiry of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.functions.clock import ts_literal
from netdelta.operators import lag
from netdelta.operators.compaction import JOURNAL_COLUMNS, compact_journal
from netdelta.plans.ingest import INGEST_CHANGE_FEED_SQL, split_feed
from netdelta.plans import params
from netdelta.plans.sql_rules import VALID_FEED_SQL, WATERMARKS_SQL, net_changes_sql
from netdelta.plans.store import ChangeStore
from netdelta.session import new_work_dir
from netdelta.sources.feed import distinct_changes, valid_rows
from netdelta.sources.tables import TableFolder

RETENTION_SQL = """
ret AS (SELECT t.entity_id, coalesce(a.retention_hours, 48) AS retention_hours
        FROM tracked_tables t LEFT JOIN authorities a USING (source_id))"""

EXPIRED_FEED_SQL = f"""
fx AS (SELECT f.*, coalesce(r.retention_hours, 48) AS retention_hours,
              f.commit_ts < TIMESTAMP '{params.CLOCK}' - to_hours(CAST(coalesce(r.retention_hours, 48) AS BIGINT))
                AS expired
       FROM row_changes f LEFT JOIN ret r USING (entity_id))"""


def extraction_lag(spark: SparkSession, root: str, clock=params.CLOCK) -> DataFrame:
    t = TableFolder(spark, root)
    return lag.extraction_lag(valid_rows(t.row_changes), t.extract_runs, t.tracked_tables,
                              t.authorities, clock)


EXTRACTION_LAG_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
p AS (SELECT d.entity_id, count(*) AS pending_rows,
             count(DISTINCT (d.key_1, d.key_2)) AS pending_keys, min(d.commit_ts) AS oldest_pending
      FROM dist d JOIN wm USING (entity_id) WHERE d.version > wm.watermark GROUP BY d.entity_id),
top AS (SELECT entity_id, max(version) AS feed_version FROM valid GROUP BY entity_id)
SELECT wm.entity_id, wm.watermark, top.feed_version, coalesce(p.pending_rows, 0) AS pending_rows,
       coalesce(p.pending_keys, 0) AS pending_keys, p.oldest_pending,
       CAST(trunc((epoch_us(TIMESTAMP '{params.CLOCK}') - epoch_us(p.oldest_pending)) / 1000000) AS BIGINT)
         AS lag_seconds
FROM wm LEFT JOIN p USING (entity_id) LEFT JOIN top USING (entity_id) WHERE wm.active"""


PENDING_MONITOR_SQL = f"""
SELECT entity_id, pending_keys, pending_rows, feed_version FROM ({EXTRACTION_LAG_SQL})"""


def extraction_schedule(spark: SparkSession, root: str, clock=params.CLOCK,
                        hours: int = params.RISK_HOURS) -> DataFrame:
    t = TableFolder(spark, root)
    return lag.extraction_schedule(valid_rows(t.row_changes), t.extract_runs, t.tracked_tables,
                                   t.authorities, clock, hours)


def net_change_counts(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return lag.net_change_counts(valid_rows(t.row_changes), t.extract_runs, t.tracked_tables,
                                 t.authorities)


NET_CHANGE_COUNTS_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
src AS (SELECT d.*, wm.watermark FROM dist d JOIN wm USING (entity_id)),
nc AS ({net_changes_sql("src", "watermark")})
SELECT entity_id, count(*) FILTER (WHERE operation = 'I') AS inserts,
       count(*) FILTER (WHERE operation = 'U') AS updates,
       count(*) FILTER (WHERE operation = 'D') AS deletes, max(version) AS top_version
FROM nc GROUP BY entity_id"""


def expire_changes(spark: SparkSession, root: str, clock=params.CLOCK,
                   store_root: str | None = None) -> DataFrame:
    """Rewrite the journal without expired rows and record what expired.

    The kept rows are written as a new journal generation, partitioned by
    entity; the per-entity ``expired_through`` is appended to the expiry table,
    where extraction checks it against the watermark.
    """
    t = TableFolder(spark, root)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "expiry"))
    flagged = lag.with_expiry(t.row_changes, t.tracked_tables, t.authorities, clock)
    store.write_snapshot("journal", flagged.filter(~F.col("expired"))
                         .drop("expired", "retention_hours"),
                         partition_by=["entity_id"])
    summary = lag.expire_summary(flagged)
    location = store.path("expire_summary")
    summary.write.parquet(location)
    written = spark.read.parquet(location)
    store.append_expiry(written.filter(F.col("expired_through").isNotNull()).select(
        "entity_id", "expired_through", F.lit(None).cast("long").alias("reloaded_through"),
        ts_literal(clock).alias("recorded_at")))
    return written


EXPIRE_CHANGES_SQL = f"""WITH {RETENTION_SQL.strip()}, {EXPIRED_FEED_SQL.strip()}
SELECT entity_id, count(*) FILTER (WHERE NOT expired) AS kept_rows,
       count(*) FILTER (WHERE expired) AS dropped_rows,
       max(version) FILTER (WHERE expired) AS expired_through
FROM fx GROUP BY entity_id"""


def journal_compaction(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Compact the clean journal below each tracked table's watermark.

    The journal (valid, de-duplicated feed rows of registered tables) is
    written compacted as a new journal generation partitioned by entity; the
    written rows are returned.
    """
    t = TableFolder(spark, root)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "compaction"))
    valid, _ = split_feed(t.row_changes, t.tracked_tables)
    state = lag.entity_state(t.tracked_tables, t.authorities, t.extract_runs) \
        .select("entity_id", "watermark")
    compacted = compact_journal(distinct_changes(valid), state, t.tracked_tables)
    location = store.write_snapshot("journal", compacted,
                                    partition_by=["entity_id"])
    return spark.read.schema(compacted.schema).parquet(location).select(*JOURNAL_COLUMNS)


JOURNAL_COMPACTION_SQL = f"""WITH {WATERMARKS_SQL.strip()},
j AS ({INGEST_CHANGE_FEED_SQL.strip()}),
jw AS (SELECT j.*, coalesce(wm.watermark, 0) AS watermark FROM j LEFT JOIN wm USING (entity_id))
SELECT entity_id, key_1, key_2, version, seq, operation, context, commit_ts, ingested_at
FROM jw WHERE version > watermark
UNION ALL
SELECT entity_id, key_1, key_2, version, seq, operation, context, commit_ts, ingested_at FROM (
  SELECT * FROM jw WHERE version <= watermark
  QUALIFY row_number() OVER (PARTITION BY entity_id, key_1, key_2 ORDER BY version DESC, seq DESC) = 1)"""


def reload_required(spark: SparkSession, root: str, clock=params.CLOCK) -> DataFrame:
    t = TableFolder(spark, root)
    return lag.reload_required(t.row_changes, t.extract_runs, t.tracked_tables, t.authorities, clock)


RELOAD_REQUIRED_SQL = f"""WITH {RETENTION_SQL.strip()}, {EXPIRED_FEED_SQL.strip()},
{WATERMARKS_SQL.strip()}
SELECT wm.entity_id, wm.watermark, max(fx.version) AS expired_through,
       count(*) FILTER (WHERE fx.version > wm.watermark) AS lost_rows
FROM fx JOIN wm USING (entity_id) WHERE fx.expired
GROUP BY wm.entity_id, wm.watermark HAVING wm.watermark < max(fx.version)"""


def retention_risk(spark: SparkSession, root: str, clock=params.CLOCK,
                   hours: int = params.RISK_HOURS) -> DataFrame:
    t = TableFolder(spark, root)
    return lag.retention_risk(valid_rows(t.row_changes), t.extract_runs, t.tracked_tables,
                              t.authorities, clock, hours)


RETENTION_RISK_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()}, {RETENTION_SQL.strip()},
o AS (SELECT v.entity_id, min(v.commit_ts) AS oldest_pending FROM valid v JOIN wm USING (entity_id)
      WHERE wm.active AND v.version > wm.watermark GROUP BY v.entity_id)
SELECT o.entity_id, o.oldest_pending,
       o.oldest_pending + to_hours(CAST(r.retention_hours AS BIGINT)) AS expires_at
FROM o JOIN ret r USING (entity_id)
WHERE o.oldest_pending + to_hours(CAST(r.retention_hours AS BIGINT))
      <= TIMESTAMP '{params.CLOCK}' + INTERVAL {params.RISK_HOURS} HOUR"""


def source_health(spark: SparkSession, root: str, clock=params.CLOCK,
                  hours: int = params.RISK_HOURS) -> DataFrame:
    """Per source: active tables, pending rows, worst lag, tables at risk and to reload."""
    t = TableFolder(spark, root)
    return lag.source_health(valid_rows(t.row_changes), t.row_changes, t.extract_runs,
                             t.tracked_tables, t.authorities, clock, hours)


SOURCE_HEALTH_SQL = f"""
WITH lagged AS ({EXTRACTION_LAG_SQL.strip()}),
risk AS ({RETENTION_RISK_SQL.strip()}),
reload AS ({RELOAD_REQUIRED_SQL.strip()}),
active AS (SELECT t.source_id, count(*) AS active_tables, sum(l.pending_rows) AS pending_rows,
                  max(l.lag_seconds) AS max_lag_seconds,
                  count(*) FILTER (WHERE l.entity_id IN (SELECT entity_id FROM risk)) AS tables_at_risk
           FROM lagged l JOIN tracked_tables t USING (entity_id) GROUP BY t.source_id),
reloads AS (SELECT t.source_id, count(*) AS tables_to_reload
            FROM reload r JOIN tracked_tables t USING (entity_id) GROUP BY t.source_id)
SELECT a.source_id, a.name, coalesce(x.active_tables, 0) AS active_tables,
       CAST(coalesce(x.pending_rows, 0) AS BIGINT) AS pending_rows, x.max_lag_seconds,
       coalesce(x.tables_at_risk, 0) AS tables_at_risk, coalesce(y.tables_to_reload, 0) AS tables_to_reload
FROM authorities a LEFT JOIN active x USING (source_id) LEFT JOIN reloads y USING (source_id)"""

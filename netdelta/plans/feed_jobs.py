"""Jobs over the change feed: net changes, volumes, keys and feed checks.

Each job takes the session and a folder of tables.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.operators import feedquality, items as item_ops, netchange, runs as run_ops, volume
from netdelta.plans import params
from netdelta.plans.sql_rules import (KEY_JSON_SQL, VALID_FEED_SQL, WATERMARKS_SQL,
                                          net_changes_sql)
from netdelta.sources.feed import valid_rows
from netdelta.sources.tables import TableFolder

LATEST = "(SELECT coalesce(max(version), 0) FROM extract_runs)"


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_rows(TableFolder(spark, root).row_changes)


def net_changes(spark: SparkSession, root: str, since: int | None = None,
                until: int | None = None) -> DataFrame:
    """Net change per key after ``since`` (default: the newest logged version)."""
    t = TableFolder(spark, root)
    if since is None:
        since = params.latest_logged_version(t.extract_runs)
    return netchange.net_changes(valid_rows(t.row_changes), since=since, until=until)


NET_CHANGES_SQL = f"""WITH {VALID_FEED_SQL}
{net_changes_sql("dist", LATEST)}"""


def hourly_change_volume(spark: SparkSession, root: str) -> DataFrame:
    return volume.hourly_change_volume(_valid(spark, root))


HOURLY_CHANGE_VOLUME_SQL = f"""WITH {VALID_FEED_SQL}
SELECT entity_id, hour, sum(i) AS inserts, sum(u) AS updates, sum(d) AS deletes, count(*) AS keys
FROM (SELECT entity_id, date_trunc('hour', commit_ts) AS hour, key_1, key_2,
             count(*) FILTER (WHERE operation = 'I') AS i,
             count(*) FILTER (WHERE operation = 'U') AS u,
             count(*) FILTER (WHERE operation = 'D') AS d
      FROM dist GROUP BY ALL)
GROUP BY entity_id, hour"""


def commit_sizes(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return volume.commit_sizes(valid_rows(t.row_changes), t.tracked_tables)


COMMIT_SIZES_SQL = f"""WITH {VALID_FEED_SQL}
SELECT t.source_id, d.version, count(*) AS changes, count(DISTINCT d.entity_id) AS tables,
       min(d.commit_ts) AS commit_ts
FROM dist d LEFT JOIN tracked_tables t USING (entity_id)
GROUP BY t.source_id, d.version"""


def top_changed_keys(spark: SparkSession, root: str, k: int = params.TOP_K) -> DataFrame:
    return volume.top_changed_keys(_valid(spark, root), k)


TOP_CHANGED_KEYS_SQL = f"""WITH {VALID_FEED_SQL},
counts AS (SELECT entity_id, key_1, key_2, count(*) AS changes, max(version) AS last_version
           FROM dist GROUP BY ALL)
SELECT entity_id, rank, key_1, key_2, changes, last_version FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY entity_id
                 ORDER BY changes DESC, key_1, key_2 NULLS FIRST) AS INTEGER) AS rank FROM counts)
WHERE rank <= {params.TOP_K}"""


def idle_entities(spark: SparkSession, root: str, since=params.IDLE_SINCE) -> DataFrame:
    t = TableFolder(spark, root)
    return volume.idle_entities(t.tracked_tables, valid_rows(t.row_changes), since)


IDLE_ENTITIES_SQL = f"""WITH {VALID_FEED_SQL}
SELECT t.entity_id, l.last_change
FROM tracked_tables t LEFT JOIN (SELECT entity_id, max(commit_ts) AS last_change FROM valid
                                 GROUP BY entity_id) l USING (entity_id)
WHERE t.active AND (l.last_change IS NULL OR l.last_change < TIMESTAMP '{params.IDLE_SINCE}')"""


def encode_change_keys(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return item_ops.encode_change_keys(valid_rows(t.row_changes), t.table_keys)


ENCODE_CHANGE_KEYS_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()}
SELECT d.entity_id, d.version, d.seq, d.operation, {KEY_JSON_SQL} AS key_json
FROM dist d JOIN keydef USING (entity_id)"""


def log_items(spark: SparkSession, root: str, since: int | None = None,
              run_id: int | None = None) -> DataFrame:
    """Item rows of the net changes after ``since`` for run ``run_id``
    (defaults: the newest logged version, and the run after the newest run id)."""
    t = TableFolder(spark, root)
    if since is None:
        since = params.latest_logged_version(t.extract_runs)
    if run_id is None:
        run_id = params.latest_run_id(t.extract_runs) + 1
    return item_ops.log_items_since(valid_rows(t.row_changes), t.table_keys, since, run_id)


LOG_ITEMS_SQL = f"""WITH {VALID_FEED_SQL}, {WATERMARKS_SQL.strip()},
nc AS ({net_changes_sql("dist", LATEST)})
SELECT nc.entity_id, (SELECT max(run_id) + 1 FROM extract_runs) AS run_id, nc.version,
       nc.operation, nc.context, {KEY_JSON_SQL} AS key_json
FROM nc JOIN keydef USING (entity_id)"""


def summarize_changes(spark: SparkSession, root: str, entity_id: int = params.FOCUS_ENTITY,
                      since: int | None = None, started=params.SUMMARY_STARTED,
                      processed=params.SUMMARY_PROCESSED) -> DataFrame:
    """The run row of an entity's net changes after ``since`` (default: its watermark)."""
    t = TableFolder(spark, root)
    if since is None:
        since = params.entity_watermark(t.extract_runs, entity_id)
    return run_ops.summarize_entity_changes(valid_rows(t.row_changes), entity_id, since,
                                            started, processed)


SUMMARIZE_CHANGES_SQL = f"""WITH {VALID_FEED_SQL},
nc AS ({net_changes_sql("(SELECT * FROM dist WHERE entity_id = " + str(params.FOCUS_ENTITY) + ")",
                        "(SELECT coalesce(max(version), 0) FROM extract_runs WHERE entity_id = "
                        + str(params.FOCUS_ENTITY) + ")")})
SELECT CAST({params.FOCUS_ENTITY} AS BIGINT) AS entity_id, max(version) AS version,
       count(*) AS change_count, TIMESTAMP '{params.SUMMARY_PROCESSED}' AS started,
       CAST(floor(epoch(TIMESTAMP '{params.SUMMARY_PROCESSED}'))
            - floor(epoch(TIMESTAMP '{params.SUMMARY_STARTED}')) AS INTEGER) AS duration
FROM nc"""


def live_keys_at_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Keys existing at ``version`` (default: the newest logged version)."""
    t = TableFolder(spark, root)
    if version is None:
        version = params.latest_logged_version(t.extract_runs)
    return (netchange.live_keys(valid_rows(t.row_changes), at_version=version)
            .select("entity_id", "key_1", "key_2", F.col("version").alias("last_version")))


LIVE_KEYS_AT_VERSION_SQL = f"""WITH {VALID_FEED_SQL}
SELECT entity_id, key_1, key_2, version AS last_version FROM dist
WHERE version <= {LATEST}
QUALIFY row_number() OVER (PARTITION BY entity_id, key_1, key_2 ORDER BY version DESC, seq DESC) = 1
    AND operation <> 'D'"""


def invalid_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    t = TableFolder(spark, root)
    return feedquality.invalid_feed_rows(t.row_changes, t.tracked_tables)


INVALID_FEED_ROWS_SQL = """
SELECT entity_id, key_1, version, seq, operation,
       CASE WHEN key_1 IS NULL THEN 'null_key'
            WHEN upper(trim(operation)) NOT IN ('I', 'U', 'D') THEN 'bad_operation'
            ELSE 'unknown_entity' END AS reason
FROM row_changes
WHERE key_1 IS NULL OR upper(trim(operation)) NOT IN ('I', 'U', 'D')
   OR entity_id NOT IN (SELECT entity_id FROM tracked_tables)"""


def duplicate_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return feedquality.duplicate_feed_rows(TableFolder(spark, root).row_changes)


DUPLICATE_FEED_ROWS_SQL = """
SELECT entity_id, key_1, key_2, version, seq, count(*) AS copies,
       count(DISTINCT (operation, context, commit_ts)) AS distinct_payloads,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM row_changes GROUP BY entity_id, key_1, key_2, version, seq HAVING count(*) > 1"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return feedquality.late_arrivals(TableFolder(spark, root).row_changes)


LATE_ARRIVALS_SQL = """
WITH firsts AS (
  SELECT * FROM row_changes
  QUALIFY row_number() OVER (PARTITION BY entity_id, key_1, key_2, version, seq
                             ORDER BY ingested_at) = 1
),
judged AS (
  SELECT f.*, (SELECT max(r.version) FROM row_changes r
               WHERE r.entity_id = f.entity_id AND r.ingested_at < f.ingested_at) AS overtaken_by
  FROM firsts f
)
SELECT entity_id, key_1, key_2, version, seq, overtaken_by,
       CAST(trunc((epoch_us(ingested_at) - epoch_us(commit_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM judged WHERE overtaken_by > version"""


def lifecycle_violations(spark: SparkSession, root: str) -> DataFrame:
    return feedquality.lifecycle_violations(_valid(spark, root))


LIFECYCLE_VIOLATIONS_SQL = f"""WITH {VALID_FEED_SQL},
p AS (SELECT *, lag(operation) OVER w AS previous_operation, lag(version) OVER w AS previous_version
      FROM dist WINDOW w AS (PARTITION BY entity_id, key_1, key_2 ORDER BY version, seq))
SELECT entity_id, key_1, key_2, version, seq, operation, previous_operation, previous_version
FROM p WHERE (operation = 'I' AND previous_operation IN ('I', 'U'))
          OR (operation IN ('U', 'D') AND previous_operation = 'D')"""


def key_churn(spark: SparkSession, root: str, since: int = 0, until: int | None = None) -> DataFrame:
    """Delete-then-reinsert pairs in ``(since, until]`` (default: up to the newest logged version)."""
    t = TableFolder(spark, root)
    if until is None:
        until = params.latest_logged_version(t.extract_runs)
    return feedquality.key_churn(valid_rows(t.row_changes), since, until)


KEY_CHURN_SQL = f"""WITH {VALID_FEED_SQL},
r AS (SELECT * FROM dist WHERE version > 0 AND version <= {LATEST}),
p AS (SELECT *, lag(operation) OVER (PARTITION BY entity_id, key_1, key_2, operation = 'U'
                                     ORDER BY version, seq) AS prev
      FROM r)
SELECT entity_id, key_1, key_2,
       count(*) FILTER (WHERE operation = 'I' AND prev = 'D') AS reinserts,
       max(version) AS last_version
FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE operation = 'I' AND prev = 'D') > 0"""


def multi_change_commits(spark: SparkSession, root: str) -> DataFrame:
    return feedquality.multi_change_commits(_valid(spark, root))


MULTI_CHANGE_COMMITS_SQL = f"""WITH {VALID_FEED_SQL}
SELECT entity_id, key_1, key_2, version, count(*) AS changes,
       string_agg(operation, '' ORDER BY seq) AS operations
FROM dist GROUP BY entity_id, key_1, key_2, version HAVING count(*) > 1"""


def approx_distinct_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    return volume.approx_distinct_changed_keys(_valid(spark, root))


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    return volume.approx_heavy_keys(_valid(spark, root))


def change_bursts(spark: SparkSession, root: str) -> DataFrame:
    return volume.change_bursts(_valid(spark, root))


CHANGE_BURSTS_SQL = f"""WITH {VALID_FEED_SQL},
h AS (SELECT entity_id, date_trunc('hour', commit_ts) AS hour, count(*) AS changes
      FROM dist GROUP BY ALL),
span AS (SELECT entity_id, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY entity_id),
grid AS (SELECT s.entity_id, g.hour FROM span s,
         LATERAL (SELECT unnest(range(s.lo, s.hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour) g),
filled AS (SELECT g.entity_id, g.hour, coalesce(h.changes, 0) AS changes
           FROM grid g LEFT JOIN h USING (entity_id, hour)),
st AS (SELECT entity_id, avg(changes) AS mean, stddev_pop(changes) AS stddev FROM filled
       GROUP BY entity_id)
SELECT h.entity_id, h.hour, h.changes, st.mean, st.stddev
FROM h JOIN st USING (entity_id)
WHERE st.stddev > 0 AND h.changes > st.mean + 3 * st.stddev"""


def change_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return volume.change_volume_forecast(_valid(spark, root))

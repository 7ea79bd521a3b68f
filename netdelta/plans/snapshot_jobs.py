"""Jobs over table snapshots: change capture and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netdelta.functions.sizing import clustered_for_write
from netdelta.operators import capture
from netdelta.plans import params
from netdelta.plans.store import ChangeStore
from netdelta.session import new_work_dir
from netdelta.sources.tables import TableFolder

SNAPSHOT_CLEAN_SQL = """
bad AS (SELECT DISTINCT entity_id, key_1, key_2 FROM table_snapshots
        GROUP BY snapshot_no, entity_id, key_1, key_2 HAVING key_1 IS NULL OR count(*) > 1),
clean AS (SELECT s.* FROM table_snapshots s WHERE NOT EXISTS (
            SELECT 1 FROM bad b WHERE b.entity_id = s.entity_id AND b.key_1 IS NOT DISTINCT FROM s.key_1
              AND b.key_2 IS NOT DISTINCT FROM s.key_2)),
cmp AS (
  SELECT coalesce(a.entity_id, b.entity_id) AS entity_id, coalesce(a.key_1, b.key_1) AS key_1,
         coalesce(a.key_2, b.key_2) AS key_2,
         CASE WHEN b.entity_id IS NULL THEN 'I' WHEN a.entity_id IS NULL THEN 'D'
              WHEN b.status IS NOT DISTINCT FROM a.status
                   AND (b.amount IS NOT DISTINCT FROM a.amount
                        OR (isnan(b.amount) AND isnan(a.amount)))
                   AND b.quantity IS NOT DISTINCT FROM a.quantity
                   AND b.note IS NOT DISTINCT FROM a.note
                   AND b.modified_at IS NOT DISTINCT FROM a.modified_at THEN '=' ELSE 'U' END AS state
  FROM (SELECT * FROM clean WHERE snapshot_no = 1) b
  FULL OUTER JOIN (SELECT * FROM clean WHERE snapshot_no = 2) a
    ON a.entity_id = b.entity_id AND a.key_1 = b.key_1 AND a.key_2 IS NOT DISTINCT FROM b.key_2
)"""


def capture_changes(spark: SparkSession, root: str, version: int = params.SNAPSHOT_VERSION,
                    commit_ts=params.SNAPSHOT_COMMIT_TS, store_root: str | None = None) -> DataFrame:
    """Journal rows from snapshot 1 to 2; rejected keys reported, rows appended to a journal."""
    snapshots = TableFolder(spark, root).table_snapshots
    store = ChangeStore(spark, store_root or new_work_dir(spark, "capture"))
    store.append("snapshot_rejects", capture.snapshot_key_violations(snapshots))
    rows = capture.capture_changes(snapshots, version, commit_ts)
    journal = store.path("journal")
    clustered_for_write(rows, "entity_id").write.mode("append").partitionBy("entity_id").parquet(journal)
    written = spark.read.schema(rows.schema).parquet(journal)  # without changes there is no file to tell it
    return written.select("entity_id", "key_1", "key_2", "version", "seq", "operation", "commit_ts")


CAPTURE_CHANGES_SQL = f"""WITH {SNAPSHOT_CLEAN_SQL.strip()}
SELECT entity_id, key_1, key_2, CAST({params.SNAPSHOT_VERSION} AS BIGINT) AS version,
       CAST(0 AS BIGINT) AS seq, state AS operation, TIMESTAMP '{params.SNAPSHOT_COMMIT_TS}' AS commit_ts
FROM cmp WHERE state <> '='"""


def snapshot_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return capture.snapshot_key_violations(TableFolder(spark, root).table_snapshots)


SNAPSHOT_KEY_VIOLATIONS_SQL = """
SELECT snapshot_no, entity_id, CAST(NULL AS BIGINT) AS key_1, CAST(NULL AS VARCHAR) AS key_2,
       count(*) AS rows, 'null_key' AS reason
FROM table_snapshots WHERE key_1 IS NULL GROUP BY ALL
UNION ALL
SELECT snapshot_no, entity_id, key_1, key_2, count(*) AS rows, 'duplicate_key' AS reason
FROM table_snapshots WHERE key_1 IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def snapshot_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return capture.snapshot_change_counts(TableFolder(spark, root).table_snapshots)


SNAPSHOT_CHANGE_COUNTS_SQL = f"""WITH {SNAPSHOT_CLEAN_SQL.strip()},
c AS (SELECT entity_id, count(*) FILTER (WHERE state = 'I') AS inserts,
             count(*) FILTER (WHERE state = 'U') AS updates,
             count(*) FILTER (WHERE state = 'D') AS deletes,
             count(*) FILTER (WHERE state = '=') AS unchanged FROM cmp GROUP BY entity_id),
r AS (SELECT entity_id, count(*) AS rejected FROM bad GROUP BY entity_id)
SELECT e.entity_id, coalesce(c.inserts, 0) AS inserts, coalesce(c.updates, 0) AS updates,
       coalesce(c.deletes, 0) AS deletes, coalesce(c.unchanged, 0) AS unchanged,
       coalesce(r.rejected, 0) AS rejected
FROM (SELECT DISTINCT entity_id FROM table_snapshots) e
LEFT JOIN c USING (entity_id) LEFT JOIN r USING (entity_id)"""



EACH_SNAPSHOT_SQL = f"""
WITH pairs AS (SELECT snapshot_no AS after_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS before_no, max(taken_at) AS commit_ts
               FROM table_snapshots GROUP BY snapshot_no),
counted AS (SELECT *, count(*) OVER (PARTITION BY snapshot_no, entity_id, key_1, key_2) AS copies FROM table_snapshots
            WHERE key_1 IS NOT NULL),
a AS (SELECT p.*, c.* FROM pairs p JOIN counted c ON c.snapshot_no = p.after_no WHERE before_no IS NOT NULL),
b AS (SELECT p.*, c.* FROM pairs p JOIN counted c ON c.snapshot_no = p.before_no)
SELECT coalesce(a.entity_id, b.entity_id) AS entity_id, coalesce(a.key_1, b.key_1) AS key_1, coalesce(a.key_2, b.key_2) AS key_2,
       CAST(coalesce(a.after_no, b.after_no) AS BIGINT) AS version, CAST(0 AS BIGINT) AS seq,
       CASE WHEN b.entity_id IS NULL THEN 'I' WHEN a.entity_id IS NULL THEN 'D' ELSE 'U' END AS operation,
       coalesce(a.commit_ts, b.commit_ts) AS commit_ts
FROM a FULL OUTER JOIN b ON a.after_no = b.after_no AND a.entity_id = b.entity_id AND a.key_1 = b.key_1
  AND a.key_2 IS NOT DISTINCT FROM b.key_2
WHERE coalesce(a.copies, 1) = 1 AND coalesce(b.copies, 1) = 1
  AND (a.entity_id IS NULL OR b.entity_id IS NULL
       OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in capture.PAYLOAD)})"""

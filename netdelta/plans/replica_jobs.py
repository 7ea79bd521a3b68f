"""Jobs on a downstream copy of the tracked tables, and on changes that its feed's runs missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.operators import replica
from netdelta.operators.items import log_items
from netdelta.operators.recovery import missed_changes
from netdelta.operators.runs import entity_run_stats
from netdelta.plans import params
from netdelta.plans.extract import run_rows
from netdelta.plans.sql_rules import KEY_JSON_SQL, VALID_FEED_SQL, WATERMARKS_SQL, net_changes_sql
from netdelta.plans.store import ChangeStore, new_attempt
from netdelta.session import ensure_checkpoint_dir, new_work_dir
from netdelta.sources.tables import SCHEMAS, TableFolder

POSITIONS_SCHEMA = "entity_id long, position long"
HISTORY_SCHEMA = ("entity_id long, key_1 long, key_2 string, valid_from long, valid_to long, status string, "
                  "amount double, quantity int, note string")


def _pending(feed: DataFrame, reached: DataFrame) -> DataFrame:
    """Pending changes, fixed: the new rows and the new positions must agree."""
    ensure_checkpoint_dir(feed.sparkSession)
    return replica.pending(feed, reached).select("entity_id", "key_1", "key_2", "version", "operation").checkpoint()


def sync_replica(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Apply every pending change to the copy of the tracked tables, with row contents from the source.

    The first sync of a store starts from the folder's copy and run log, later ones
    from the copy and the positions that the last one published.  Both are published together, so
    a stopped sync leaves the old copy in place.  Returns the copy.
    """
    t = TableFolder(spark, root)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "replica"))
    last = store.published("replica", {"rows": SCHEMAS["replica_rows"], "positions": POSITIONS_SCHEMA})
    copy, reached = (last["rows"], last["positions"]) if last else (t.replica_rows, replica.positions(t.feed_runs))
    changes = _pending(t.row_changes, reached)
    return store.publish("replica", {"rows": replica.apply_changes(copy, t.source_rows, changes),
                                     "positions": replica.advanced(reached, changes)})["rows"]


PENDING_SQL = f"""{VALID_FEED_SQL.strip()},
pos AS (SELECT entity_id, max(version) AS position FROM feed_runs WHERE version IS NOT NULL GROUP BY entity_id),
src AS (SELECT d.*, coalesce(p.position, 0) AS position FROM dist d LEFT JOIN pos p USING (entity_id)),
nc AS ({net_changes_sql("src", "position")})"""

_SAME_KEY = "{0}.entity_id = {1}.entity_id AND {0}.key_1 = {1}.key_1 AND {0}.key_2 IS NOT DISTINCT FROM {1}.key_2"

SYNC_REPLICA_SQL = f"""WITH {PENDING_SQL}
SELECT r.* FROM replica_rows r WHERE NOT EXISTS (SELECT 1 FROM nc WHERE {_SAME_KEY.format("nc", "r")})
UNION ALL
SELECT s.* FROM source_rows s JOIN nc ON {_SAME_KEY.format("nc", "s")} WHERE nc.operation <> 'D'"""


def replica_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rows on which the copy differs from the source although no pending change explains it."""
    t = TableFolder(spark, root)
    return replica.drift(t.replica_rows, t.source_rows, replica.pending(t.row_changes, replica.positions(t.feed_runs)))


_DIFFERS = {"status": "s.status IS DISTINCT FROM r.status", "amount": "s.amount IS DISTINCT FROM r.amount",
            "quantity": "s.quantity IS DISTINCT FROM r.quantity", "note": "s.note IS DISTINCT FROM r.note"}

REPLICA_DRIFT_SQL = f"""WITH {PENDING_SQL},
both_sides AS (
  SELECT coalesce(s.entity_id, r.entity_id) AS entity_id, coalesce(s.key_1, r.key_1) AS key_1,
         coalesce(s.key_2, r.key_2) AS key_2,
         CASE WHEN r.entity_id IS NULL THEN 'missing' WHEN s.entity_id IS NULL THEN 'extra' ELSE 'different' END AS reason,
         list_filter([{", ".join(f"CASE WHEN {sql} THEN '{c}' END" for c, sql in _DIFFERS.items())}],
                     lambda x: x IS NOT NULL) AS differing
  FROM source_rows s FULL OUTER JOIN replica_rows r ON {_SAME_KEY.format("s", "r")})
SELECT entity_id, key_1, key_2, reason, CASE WHEN reason = 'different' THEN differing END AS differing
FROM both_sides b WHERE (reason <> 'different' OR len(differing) > 0)
  AND NOT EXISTS (SELECT 1 FROM nc WHERE {_SAME_KEY.format("nc", "b")})"""


def update_row_history(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Close the stored version of every row that changed or went, and open a new one from the source.

    History and positions are published together, like the copy of :func:`sync_replica`.
    The folder's copy holds the first open versions, each valid from its table's watermark.
    """
    t = TableFolder(spark, root)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "history"))
    last = store.published("history", {"versions": HISTORY_SCHEMA, "positions": POSITIONS_SCHEMA})
    if last:
        versions, reached = last["versions"], last["positions"]
    else:
        reached = replica.positions(t.feed_runs)
        versions = t.replica_rows.join(reached, "entity_id", "left").select(
            "*", F.coalesce("position", F.lit(0)).alias("valid_from"), F.lit(None).cast("long").alias("valid_to"))
    changes = _pending(t.row_changes, reached)
    columns = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]
    still_open = versions.filter("valid_to is null").select(*[c for c in columns if c != "valid_to"])
    history = replica.extend_history(still_open, t.source_rows, changes).select(*columns)
    closed = versions.filter("valid_to is not null").select(*columns)
    return store.publish("history", {"versions": closed.unionByName(history),
                                     "positions": replica.advanced(reached, changes)})["versions"]


UPDATE_ROW_HISTORY_SQL = f"""WITH {PENDING_SQL},
joined AS (
  SELECT k.*, nc.version AS v, nc.operation AS op, s.entity_id IS NOT NULL AS has_s, r.entity_id IS NOT NULL AS has_r,
         s.status AS s1, s.amount AS s2, s.quantity AS s3, s.note AS s4,
         r.status AS r1, r.amount AS r2, r.quantity AS r3, r.note AS r4,
         coalesce(pos.position, 0) AS since, NOT ({" OR ".join(_DIFFERS.values())}) AS alike
  FROM (SELECT entity_id, key_1, key_2 FROM replica_rows UNION SELECT entity_id, key_1, key_2 FROM nc) k
  LEFT JOIN nc ON {_SAME_KEY.format("nc", "k")} LEFT JOIN source_rows s ON {_SAME_KEY.format("s", "k")}
  LEFT JOIN replica_rows r ON {_SAME_KEY.format("r", "k")} LEFT JOIN pos ON pos.entity_id = k.entity_id)
SELECT entity_id, key_1, key_2, since AS valid_from,
       CASE WHEN v IS NOT NULL AND (op = 'D' OR NOT has_s OR NOT alike) THEN v END AS valid_to,
       r1 AS status, r2 AS amount, r3 AS quantity, r4 AS note
FROM joined WHERE has_r
UNION ALL
SELECT entity_id, key_1, key_2, v, NULL, s1, s2, s3, s4 FROM joined
WHERE v IS NOT NULL AND op <> 'D' AND has_s AND NOT (has_r AND alike)"""


def recover_missed_changes(spark: SparkSession, root: str, processed=params.CLOCK,
                           store_root: str | None = None) -> DataFrame:
    """Log changes that the watermark has passed but no run holds, in one correction run per table.

    The correction lies below the watermark, which therefore stays; a second recovery finds nothing.
    """
    t = TableFolder(spark, root)
    ensure_checkpoint_dir(spark)
    store = ChangeStore(spark, store_root or new_work_dir(spark, "recovery"), t.feed_runs, t.feed_items)
    next_runs = entity_run_stats(store.runs()).select("entity_id", (F.col("last_run_id") + 1).alias("run_id"))
    missed = missed_changes(t.row_changes, store.runs(), store.all_items(), t.table_keys).join(next_runs, "entity_id")
    attempt = new_attempt()
    store.write_items(log_items(missed, t.table_keys).withColumn("attempt", F.lit(attempt)))
    written = store.attempt_items(attempt)
    store.append_runs(run_rows(written, written.select("entity_id", "run_id").distinct(), processed, processed,
                               attempt, None))
    return store.attempt_items(attempt)


RECOVER_MISSED_CHANGES_SQL = f"""WITH {VALID_FEED_SQL.strip()}, {WATERMARKS_SQL.strip()},
pos AS (SELECT entity_id, max(version) AS position, max(run_id) AS last_run FROM feed_runs GROUP BY entity_id),
logged AS (SELECT i.entity_id, i.key_json, max(i.version) AS logged FROM feed_items i
           WHERE (i.entity_id, i.run_id) IN (SELECT (entity_id, run_id) FROM feed_runs) GROUP BY ALL),
named AS (SELECT d.*, {KEY_JSON_SQL} AS key_json, pos.position, pos.last_run
          FROM dist d JOIN keydef USING (entity_id) JOIN pos USING (entity_id)),
src AS (SELECT n.*, coalesce(l.logged, 0) AS logged FROM named n LEFT JOIN logged l USING (entity_id, key_json)
        WHERE n.version <= n.position),
nc AS ({net_changes_sql("src", "logged", "entity_id, key_json, last_run")})
SELECT entity_id, last_run + 1 AS run_id, version, operation, context, key_json FROM nc"""

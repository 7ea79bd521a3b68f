"""SQL building blocks shared by the jobs' SQL statements of their results.

Each job module keeps, next to the job, a DuckDB query stating what the job
returns; tests run both and compare.  These fragments define the shared
rules once: valid feed rows, distinct changes and watermarks.
"""

VALID_FEED_SQL = """
valid AS (
  SELECT entity_id, key_1, key_2, version, seq, upper(trim(operation)) AS operation,
         context, commit_ts, ingested_at
  FROM row_changes
  WHERE key_1 IS NOT NULL AND upper(trim(operation)) IN ('I', 'U', 'D')
),
dist AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY entity_id, key_1, key_2, version, seq
                             ORDER BY ingested_at) = 1
)"""

WATERMARKS_SQL = """
wm AS (
  SELECT t.entity_id, t.source_id, coalesce(t.active, false) AS active,
         coalesce(r.watermark, 0) AS watermark, coalesce(r.last_run_id, 0) AS last_run_id
  FROM tracked_tables t
  LEFT JOIN (SELECT entity_id, max(version) AS watermark, max(run_id) AS last_run_id
             FROM extract_runs GROUP BY entity_id) r USING (entity_id)
),
keydef AS (
  SELECT entity_id,
         max(CASE WHEN ordinal = 1 THEN column_name END) AS name_1,
         max(CASE WHEN ordinal = 2 THEN column_name END) AS name_2,
         count(*) AS key_count
  FROM (SELECT DISTINCT ON (entity_id, ordinal) * FROM table_keys) GROUP BY entity_id
)"""

KEY_JSON_SQL = """('{' || to_json(name_1) || ':' || CAST(key_1 AS VARCHAR)
  || CASE WHEN name_2 IS NULL THEN ''
          ELSE ',' || to_json(name_2) || ':' || coalesce(to_json(key_2), 'null') END || '}')"""


def net_changes_sql(source: str, lower: str, keys: str = "entity_id, key_1, key_2",
                    upper: str | None = None) -> str:
    """Net change per key of ``source`` rows with ``lower < version [<= upper]``.

    ``lower`` and ``upper`` are SQL expressions over the source's columns.
    """
    bound = f"version > {lower}" + (f" AND version <= {upper}" if upper else "")
    return f"""
  SELECT {keys}, last_version AS version,
         CASE WHEN last_op = 'D' THEN 'D' WHEN first_op = 'I' THEN 'I' ELSE 'U' END AS operation,
         last_context AS context
  FROM (
    SELECT {keys},
           first_value(version) OVER w_desc AS last_version,
           first_value(operation) OVER w_desc AS last_op,
           first_value(context) OVER w_desc AS last_context,
           first_value(operation) OVER w_asc AS first_op,
           row_number() OVER w_desc AS rn
    FROM {source} WHERE {bound}
    WINDOW w_desc AS (PARTITION BY {keys} ORDER BY version DESC, seq DESC),
           w_asc AS (PARTITION BY {keys} ORDER BY version, seq)
  ) WHERE rn = 1"""

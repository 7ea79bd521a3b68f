"""Jobs that follow references between tables, and names between registry and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.operators import impact, suggest
from netdelta.plans import params
from netdelta.session import ensure_checkpoint_dir
from netdelta.sources.tables import TableFolder, table_path

REFERENCES = [impact.Reference("customer", "c_nationkey", "nation"), impact.Reference("supplier", "s_nationkey", "nation"),
              impact.Reference("orders", "o_custkey", "customer"), impact.Reference("lineitem", "l_orderkey", "orders"),
              impact.Reference("lineitem", "l_suppkey", "supplier")]
KEYS = {"customer": ["c_custkey"], "supplier": ["s_suppkey"], "orders": ["o_orderkey"],
        "lineitem": ["l_orderkey", "l_linenumber"], "nation": ["n_nationkey"]}


def delete_impact(spark: SparkSession, root: str, nations: list[int] | None = None,
                  references: list[impact.Reference] | None = None) -> DataFrame:
    """List every row that would lose a parent if the given nations were deleted."""
    ensure_checkpoint_dir(spark)
    references = references or REFERENCES
    tables = {name: spark.read.parquet(table_path(root, name)) for name in {r.child for r in references}}
    nation = spark.read.parquet(table_path(root, "nation")).select(F.col("n_nationkey").cast("long").alias("key"))
    deleted = nation.filter(F.col("key").isin(nations or params.DELETED_NATIONS))
    return impact.delete_impact(tables, KEYS, references, "nation", deleted)


_NATIONS = ", ".join(map(str, params.DELETED_NATIONS))

DELETE_IMPACT_SQL = f"""
WITH c AS (SELECT * FROM customer WHERE c_nationkey IN ({_NATIONS})),
s AS (SELECT * FROM supplier WHERE s_nationkey IN ({_NATIONS})),
o AS (SELECT * FROM orders WHERE o_custkey IN (SELECT c_custkey FROM c)),
l AS (SELECT *, CASE WHEN l_suppkey IN (SELECT s_suppkey FROM s) THEN 2 ELSE 3 END AS d FROM lineitem
      WHERE l_suppkey IN (SELECT s_suppkey FROM s) OR l_orderkey IN (SELECT o_orderkey FROM o))
SELECT 'customer' AS table_name, CAST(c_custkey AS BIGINT) AS key_1, CAST(NULL AS BIGINT) AS key_2, count(*) AS rows,
       1 AS depth FROM c GROUP BY ALL
UNION ALL SELECT 'supplier', s_suppkey, NULL, count(*), 1 FROM s GROUP BY ALL
UNION ALL SELECT 'orders', o_orderkey, NULL, count(*), 2 FROM o GROUP BY ALL
UNION ALL SELECT 'lineitem', l_orderkey, l_linenumber, count(*), min(d) FROM l GROUP BY l_orderkey, l_linenumber"""


def suggest_tables(spark: SparkSession, root: str, distance: int = 3, most: int = 3) -> DataFrame:
    """Suggest catalog names for tracked and requested tables that the catalog does not hold."""
    t = TableFolder(spark, root)
    columns = ["source_id", "schema_name", "table_name"]
    wanted = t.tracked_tables.select(*columns).union(t.table_requests.select(*columns))
    return suggest.suggest_tables(wanted, t.authorities, t.server_catalog, distance, most)


SUGGEST_TABLES_SQL = """
WITH held AS (SELECT DISTINCT lower(rtrim(server)) AS srv, lower(rtrim(database_name)) AS db,
                     upper(trim(schema_name)) || '.' || upper(trim(table_name)) AS name
              FROM server_catalog WHERE schema_name IS NOT NULL AND table_name IS NOT NULL),
wanted AS (SELECT DISTINCT source_id, upper(trim(schema_name)) || '.' || upper(trim(table_name)) AS name
           FROM (SELECT source_id, schema_name, table_name FROM tracked_tables
                 UNION ALL SELECT source_id, schema_name, table_name FROM table_requests)),
missing AS (SELECT w.*, lower(rtrim(a.server)) AS srv, lower(rtrim(a.database_name)) AS db
            FROM wanted w JOIN authorities a USING (source_id)
            WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.name = w.name AND h.srv = lower(rtrim(a.server))
                              AND h.db = lower(rtrim(a.database_name)))),
near AS (SELECT m.*, k.name AS suggestion, levenshtein(m.name, k.name) AS distance
         FROM missing m, (SELECT DISTINCT name FROM held) k WHERE levenshtein(m.name, k.name) <= 3)
SELECT source_id, name, CAST(row_number() OVER (PARTITION BY source_id, name ORDER BY distance, suggestion) AS INTEGER) AS rank,
       suggestion, CAST(distance AS INTEGER) AS distance,
       EXISTS (SELECT 1 FROM held h WHERE h.name = suggestion AND h.srv = near.srv AND h.db = near.db) AS here
FROM near QUALIFY rank <= 3"""

"""Schemas and readers for the registry, feed, logs, snapshots and documents.

Every table is read with an explicit schema so that a scan never infers types,
and so that a missing column fails loudly instead of turning into nulls later.
Readers return lazy DataFrames: Catalyst pushes filters and column pruning into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_BIN = T.BinaryType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# What a tracked row holds besides its key.
CONTENTS = (("status", _S), ("amount", _D), ("quantity", _I), ("note", _S))

SCHEMAS: dict[str, T.StructType] = {
    "authorities": _schema(
        ("source_id", _L), ("name", _S), ("server", _S), ("database_name", _S),
        ("endpoint", _S), ("broker", _S), ("retention_hours", _I), ("active", _B)),
    "tracked_tables": _schema(
        ("entity_id", _L), ("source_id", _L), ("table_name", _S), ("schema_name", _S),
        ("active", _B)),
    "table_keys": _schema(("entity_id", _L), ("ordinal", _I), ("column_name", _S)),
    "server_catalog": _schema(
        ("server", _S), ("database_name", _S), ("schema_name", _S), ("table_name", _S),
        ("key_columns", T.ArrayType(_S, True))),
    "row_changes": _schema(
        ("entity_id", _L), ("key_1", _L), ("key_2", _S), ("version", _L), ("seq", _L),
        ("operation", _S), ("context", _BIN), ("commit_ts", _TS), ("ingested_at", _TS)),
    "extract_runs": _schema(
        ("entity_id", _L), ("run_id", _L), ("version", _L), ("change_count", _L),
        ("started", _TS), ("duration", _I), ("batch_id", _L)),
    "extracted_items": _schema(
        ("entity_id", _L), ("run_id", _L), ("version", _L), ("operation", _S),
        ("context", _BIN), ("key_json", _S)),
    "table_snapshots": _schema(
        ("snapshot_no", _I), ("taken_at", _TS), ("entity_id", _L), ("key_1", _L),
        ("key_2", _S), ("status", _S), ("amount", _D), ("quantity", _I), ("note", _S),
        ("modified_at", _TS)),
    "change_documents": _schema(
        ("doc_id", _L), ("source_id", _L), ("entity_name", _S), ("received_at", _TS),
        ("body", _S)),
    "statement_templates": _schema(("template_id", _L), ("template", _S), ("args", _S)),
    "source_requests": _schema(
        ("request_seq", _L), ("name", _S), ("server", _S), ("database_name", _S),
        ("retention_hours", _I), ("endpoint", _S), ("broker", _S), ("requested_at", _TS)),
    "table_requests": _schema(
        ("request_seq", _L), ("source_id", _L), ("table_name", _S), ("schema_name", _S),
        ("requested_at", _TS)),
    "source_rows": _schema(("entity_id", _L), ("key_1", _L), ("key_2", _S), *CONTENTS),
    "replica_rows": _schema(("entity_id", _L), ("key_1", _L), ("key_2", _S), *CONTENTS),
}
# Logs of an extractor that followed the feed; they read like the other run and item logs.
SCHEMAS["feed_runs"] = SCHEMAS["extract_runs"]
SCHEMAS["feed_items"] = SCHEMAS["extracted_items"]

# The feed schema is also the journal schema: a journal is a cleaned feed.
FEED_SCHEMA = SCHEMAS["row_changes"]
RUN_LOG_SCHEMA = SCHEMAS["extract_runs"]
ITEM_LOG_SCHEMA = SCHEMAS["extracted_items"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class TableFolder:
    """A folder of ``<name>.parquet`` tables, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

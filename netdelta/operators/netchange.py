"""Net change: collapse a key's changes in a version range to one change.

Rules over ``since < version <= until``, changes ordered by ``(version, seq)``:

* the reported version and context are those of the last change;
* the operation is ``D`` if the last change is ``D``; otherwise ``I`` if the
  first change in the range is ``I``; otherwise ``U`` (a delete followed by a
  re-insert is an update of a row that existed before the range).

Physical plan: a version filter that Parquet statistics can use, then one
aggregation on the key.  The first and last change are struct minimum and
maximum, so partial aggregation collapses every key, however hot, to one row
per map task before the shuffle.  Redelivered copies need no separate
de-duplication pass: copies share ``(version, seq)`` and payload, and the
earliest-ingested copy wins ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netdelta.sources.feed import KEY_COLUMNS


def net_operation(first_op: Column, last_op: Column) -> Column:
    return (F.when(last_op == "D", F.lit("D"))
            .when(first_op == "I", F.lit("I"))
            .otherwise(F.lit("U")))


def version_range(rows: DataFrame, since: int | None = None, until: int | None = None,
                  since_col: str | None = None, until_col: str | None = None) -> DataFrame:
    if since is not None:
        rows = rows.filter(F.col("version") > F.lit(since))
    if until is not None:
        rows = rows.filter(F.col("version") <= F.lit(until))
    if since_col is not None:
        rows = rows.filter(F.col("version") > F.col(since_col))
    if until_col is not None:
        rows = rows.filter(F.col("version") <= F.col(until_col))
    return rows


def net_changes(valid: DataFrame, since: int | None = None, until: int | None = None,
                keys: tuple[str, ...] | list[str] = KEY_COLUMNS,
                since_col: str | None = None, until_col: str | None = None,
                with_commit_ts: bool = False) -> DataFrame:
    """One row per key changed in the range: ``keys, version, operation, context``.

    ``valid`` holds valid feed rows (see :func:`netdelta.sources.feed.valid_rows`).
    ``since_col`` / ``until_col`` name per-row bounds, such as an entity's own
    watermark joined onto the feed; grouping columns in ``keys`` that are
    functions of the entity (watermark, run id, key names) travel with the key.
    """
    rows = version_range(valid, since, until, since_col, until_col)
    late_first = -F.unix_micros(F.col("ingested_at").cast("timestamp"))
    last_fields = [F.col("version"), F.col("seq"), late_first.alias("_early"),
                   F.col("operation"), F.col("context")]
    if with_commit_ts:
        last_fields.append(F.col("commit_ts"))
    agg = rows.groupBy(*keys).agg(
        F.min(F.struct("version", "seq", "ingested_at", "operation")).alias("_first"),
        F.max(F.struct(*last_fields)).alias("_last"))
    out = [*keys, F.col("_last.version").alias("version"),
           net_operation(F.col("_first.operation"), F.col("_last.operation")).alias("operation"),
           F.col("_last.context").alias("context")]
    if with_commit_ts:
        out.append(F.col("_last.commit_ts").alias("commit_ts"))
    return agg.select(*out)


def last_changes(valid: DataFrame, at_version: int | None = None,
                 keys: tuple[str, ...] | list[str] = KEY_COLUMNS,
                 at_col: str | None = None) -> DataFrame:
    """Last change per key at or below a version: ``keys, version, operation, context``."""
    rows = version_range(valid, until=at_version, until_col=at_col)
    late_first = -F.unix_micros(F.col("ingested_at").cast("timestamp"))
    agg = rows.groupBy(*keys).agg(F.max(F.struct(
        "version", "seq", late_first.alias("_early"), "operation", "context")).alias("_last"))
    return agg.select(*keys, "_last.version", "_last.operation", "_last.context")


def live_keys(valid: DataFrame, at_version: int | None = None,
              keys: tuple[str, ...] | list[str] = KEY_COLUMNS,
              at_col: str | None = None) -> DataFrame:
    """Keys whose last change at or below the version is an insert or update."""
    return last_changes(valid, at_version, keys, at_col).filter(F.col("operation") != "D")

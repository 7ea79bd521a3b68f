"""Validity and de-duplication rules of the change feed.

A feed row is *valid* when its first key column is present and its operation,
trimmed and upper-cased, is ``I``, ``U`` or ``D``.  A change is identified by
``(entity_id, key_1, key_2, version, seq)``; redeliveries of one change count
once, and the earliest-ingested copy is the one kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_OPERATIONS = ("I", "U", "D")
KEY_COLUMNS = ("entity_id", "key_1", "key_2")
CHANGE_ID = ("entity_id", "key_1", "key_2", "version", "seq")


def normalized_operation(col: Column | str = "operation") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def valid_rows(feed: DataFrame) -> DataFrame:
    """Valid feed rows, with the operation normalized.  Repeats are kept."""
    return (feed
            .withColumn("operation", normalized_operation("operation"))
            .filter(F.col("key_1").isNotNull()
                    & F.col("operation").isin(*VALID_OPERATIONS)))


def problem_reason(tracked_match: Column | None = None) -> Column:
    """First failing check of a raw feed row, NULL when the row is fine.

    ``tracked_match`` is a boolean column telling whether the row's entity is
    registered; without it, the entity check is skipped.
    """
    reason = (F.when(F.col("key_1").isNull(), F.lit("null_key"))
              .when(~normalized_operation("operation").isin(*VALID_OPERATIONS),
                    F.lit("bad_operation")))
    if tracked_match is not None:
        reason = reason.when(~tracked_match, F.lit("unknown_entity"))
    return reason


def distinct_changes(valid: DataFrame, cluster_by: list[str] | None = None,
                     id_cols: tuple[str, ...] | list[str] = CHANGE_ID) -> DataFrame:
    """One row per distinct change: the earliest-ingested copy of each.

    ``cluster_by`` names a prefix of the work that follows (for example
    ``entity_id, key_1, key_2`` plus a time bucket): the rows are hash
    partitioned on it once, so that this de-duplication and the aggregations
    after it share one shuffle.  Cluster columns must be functions of the
    change (copies agree on them); they lead the grouping columns, so the
    sort-based aggregation hands on rows ordered by them.  ``id_cols`` may
    name an equivalent encoding of the change id.  It must never be the bare key, because one
    key may hold a large share of all changes; callers add a version or time
    column to spread hot keys.
    """
    cluster_by = list(cluster_by or [])
    group = cluster_by + [c for c in id_cols if c not in cluster_by]
    extra = [c for c in valid.columns if c not in group and c != "ingested_at"]
    source = valid.repartition(*cluster_by) if cluster_by else valid
    first = F.min(F.struct(F.col("ingested_at"), *[F.col(c) for c in extra])).alias("_first")
    return (source.groupBy(*group).agg(first)
            .select(*group, "_first.ingested_at", *[f"_first.{c}" for c in extra]))

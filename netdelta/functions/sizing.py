"""Broadcast only what is proven small.

Registry-sized tables (sources, tracked tables, key definitions, watermarks
keyed by entity) are bounded by the number of tracked tables, not by the feed.
``broadcast_if_small`` counts the bounding table and broadcasts only below a
row limit; above it the join stays a shuffle join that AQE can still convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, bound_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``bound_rows`` (an upper bound of its rows) is small."""
    return F.broadcast(df) if bound_rows <= limit else df


def bounded(df: DataFrame, bound: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when ``bound`` (a table with at least as many rows) is small."""
    return broadcast_if_small(df, bound.count(), limit)


def clustered_for_write(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows on the folder columns of a partitioned write.

    Rows of a small folder land in one task, so it gets few files; adaptive
    execution splits a large folder over several tasks and files.
    """
    return df.hint("rebalance", *[F.col(c) for c in cols])


def spread_by_size(df: DataFrame, *cols: str, per_split: int = 8) -> DataFrame:
    """Hash partition the rows of a table scan on ``cols`` into partitions that don't grow with the table.

    There are ``per_split`` partitions for each piece of a file that one task reads, and at least as many
    as the session's shuffle setting.  For frames that need no shuffle themselves: counting the pieces would run it.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, per_split * df.rdd.getNumPartitions()), *cols)

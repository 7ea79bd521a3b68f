"""What a delete would orphan: rows that lose a parent, directly or through other tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.sizing import bounded


@dataclass(frozen=True)
class Reference:
    """``child.column`` holds the key of a row of ``parent``."""
    child: str
    column: str
    parent: str


def delete_impact(tables: dict[str, DataFrame], keys: dict[str, list[str]], references: list[Reference],
                  table: str, deleted: DataFrame) -> DataFrame:
    """``(table_name, key_1, key_2, rows, depth)`` of the rows that would lose a parent.

    ``keys`` names each table's one or two key columns; references hold the first.  ``deleted`` has the
    ``key`` values whose rows of ``table`` go.  ``depth`` is the smallest number of references that lead to a
    deleted row.  Keys reached are followed level by level until no new one appears, so tables
    may refer to each other in circles.
    """
    lost = {name: deleted.select("key").distinct().withColumn("depth", F.lit(0)) if name == table
            else deleted.select("key", F.lit(0).alias("depth")).limit(0) for name in {r.parent for r in references}}
    frontier = {table: bounded(lost[table], deleted)}
    depth = 0
    while frontier:
        depth += 1
        found: dict[str, DataFrame] = {}
        for r in references:
            if r.parent in frontier and r.child in lost:
                hit = tables[r.child].join(frontier[r.parent].select(F.col("key").alias(r.column)), r.column, "left_semi")
                hit = hit.select(F.col(keys[r.child][0]).alias("key"))
                found[r.child] = found[r.child].union(hit) if r.child in found else hit
        frontier = {}
        for name, hit in found.items():
            new = (hit.filter("key is not null").distinct().join(lost[name], "key", "left_anti")
                   .withColumn("depth", F.lit(depth)).checkpoint())
            if not new.isEmpty():
                lost[name] = lost[name].union(new)
                frontier[name] = bounded(new, new)

    parts = []
    for child in dict.fromkeys(r.child for r in references):
        rows, depths = tables[child], []
        for i, r in enumerate([r for r in references if r.child == child]):
            parents = bounded(lost[r.parent], lost[r.parent])
            rows = rows.join(parents.select(F.col("key").alias(r.column), F.col("depth").alias(f"_{i}")), r.column, "left")
            depths.append(F.col(f"_{i}"))
        rows = rows.withColumn("_depth", F.array_min(F.array(*depths)) + 1).filter(F.col("_depth").isNotNull())
        if child == table:
            rows = rows.join(deleted.select(F.col("key").alias(keys[child][0])), keys[child][0], "left_anti")
        key_1, key_2 = (keys[child] + [None])[:2]
        parts.append(rows.groupBy(F.col(key_1).cast("long").alias("key_1"),
                                  (F.col(key_2) if key_2 else F.lit(None)).cast("long").alias("key_2"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.min("_depth").cast("int").alias("depth"))
                     .select(F.lit(child).alias("table_name"), "key_1", "key_2", "rows", "depth"))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result

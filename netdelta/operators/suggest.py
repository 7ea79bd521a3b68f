"""Catalog names close to names that the catalog does not hold.

Names within a distance of D edits share an unchanged part: if one is cut into D + 1 segments, at
least one of them occurs in the other, moved by at most D places.  Names therefore meet by
segment, and only those that share one are compared.  No close name is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netdelta.operators.registry import norm


def full_name(schema: str = "schema_name", table: str = "table_name") -> Column:
    return F.concat_ws(".", F.upper(F.trim(schema)), F.upper(F.trim(table)))


def _segment(length: Column, i: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a name of ``length`` characters."""
    start = F.floor(length * i / parts)
    return start, F.floor(length * (i + 1) / parts) - start


def close_names(names: DataFrame, known: DataFrame, distance: int) -> DataFrame:
    """``(name, suggestion, distance)`` for all pairs of ``names(name)`` and ``known(name)`` within ``distance`` edits."""
    parts = distance + 1
    segments = F.sequence(F.lit(0), F.lit(distance))

    def cut(i: Column) -> Column:
        start, size = _segment(F.length("name"), i, parts)
        return F.struct(F.length("name").alias("length"), i.alias("i"), F.substring("name", start + 1, size).alias("text"))

    def places(length: Column, i: Column) -> Column:
        start, size = _segment(length, i, parts)
        lowest, highest = F.greatest(start - distance, F.lit(0)), F.least(start + distance, F.length("name") - size)
        starts = F.when(highest >= lowest, F.sequence(lowest, highest)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(starts, lambda at: F.struct(length.alias("length"), i.alias("i"),
                                                       F.substring("name", at + 1, size).alias("text")))

    lengths = F.sequence(F.greatest(F.length("name") - distance, F.lit(0)), F.length("name") + distance)
    probes = F.flatten(F.flatten(F.transform(lengths, lambda n: F.transform(segments, lambda i: places(n, i)))))
    index = known.select(F.col("name").alias("suggestion"), F.explode(F.transform(segments, cut)).alias("part"))
    asked = names.select("name", F.explode(F.array_distinct(probes)).alias("part"))
    apart = F.levenshtein("name", "suggestion")
    return (asked.join(index, "part").select("name", "suggestion").distinct()
            .withColumn("distance", apart).filter(F.col("distance") <= distance))


def suggest_tables(wanted: DataFrame, authorities: DataFrame, catalog: DataFrame, distance: int = 3,
                   most: int = 3) -> DataFrame:
    """``(source_id, name, rank, suggestion, distance, here)`` for names that a source's catalog lacks.

    ``wanted`` has ``source_id, schema_name, table_name``.  Suggestions come from the whole catalog, nearest first,
    then by name; ``here`` tells whether the source's own database holds the suggestion.
    """
    held = (catalog.filter(F.col("schema_name").isNotNull() & F.col("table_name").isNotNull())
            .select(norm("server").alias("_srv"), norm("database_name").alias("_db"), full_name().alias("name")).distinct())
    sources = authorities.select("source_id", norm("server").alias("_srv"), norm("database_name").alias("_db"))
    unknown = (wanted.select("source_id", full_name().alias("name")).distinct().join(sources, "source_id")
               .join(held, ["_srv", "_db", "name"], "left_anti"))
    near = close_names(unknown.select("name").distinct(), held.select("name").distinct(), distance)
    order = Window.partitionBy("source_id", "name").orderBy("distance", "suggestion")
    ranked = unknown.join(near, "name").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    own = held.select("_srv", "_db", F.col("name").alias("suggestion"), F.lit(True).alias("_here"))
    return ranked.join(own, ["_srv", "_db", "suggestion"], "left").select(
        "source_id", "name", "rank", "suggestion", "distance", F.coalesce("_here", F.lit(False)).alias("here"))

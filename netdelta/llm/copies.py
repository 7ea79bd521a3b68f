"""Exact duplicates: equal texts form a group, and the row with the largest doc_id stays.

Texts are compared in full at every step: each task first merges its own equal texts, then
equal texts meet by digest.  The few digests that hold a large share of all rows are dealt
over many salts first, and the winners of the salts meet afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A digest is hot above this fraction of all rows, so there are fewer hot digests than this.
HOT_SHARE = 10_000
SALTS = 1_000


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys``: the largest doc_id and the number of rows."""
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` per row of ``docs(doc_id, text)``.

    Texts are equal if all their characters are; a null text equals an empty one.
    ``keep_id`` is the largest doc_id of the group, and null if no row has one.  Exactly
    one row of a group is ``kept``, also where rows share that doc_id.  Different texts
    with one digest form different groups.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    ids = rows.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    total = ids.agg(F.sum("copies")).first()[0] or 0
    hot = (ids.groupBy("digest").agg(F.sum("copies").alias("rows"))
           .filter(F.col("rows") * HOT_SHARE > total).select("digest", F.lit(True).alias("hot"))).checkpoint()

    # A salt belongs to a task, so that the task still merges its own copies before the shuffle.
    salt = F.when(F.col("hot"), F.pmod(F.spark_partition_id(), F.lit(SALTS))).otherwise(0)
    salted = (rows.join(F.broadcast(hot), "digest", "left").withColumn("salt", salt)
              .withColumnsRenamed({"doc_id": "keep_id"}).withColumn("group_size", F.lit(1)))
    winners = (_merged(salted, "digest", "hot", "salt", "text")
               .select("digest", "hot", F.when(F.col("hot"), F.col("text")).alias("text"), "keep_id", "group_size")
               .checkpoint())
    columns = ["digest", "hot", "keep_id", "group_size"]
    groups = (winners.filter("hot is null").select(columns)
              .union(_merged(winners.filter("hot"), "digest", "hot", "text").select(columns)))
    by_digest = groups.groupBy("digest").agg(
        F.max("hot").alias("hot"), F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"),
        F.max("group_size").alias("group_size")).filter("texts > 1 or group_size > 1").checkpoint()

    clashing = by_digest.filter("texts > 1").select("digest")
    result = _with_groups(ids, by_digest.filter("texts = 1"))
    if not clashing.isEmpty():
        result = (result.join(clashing, "digest", "left_anti")
                  .unionByName(_by_text(rows.join(clashing, "digest", "left_semi"))))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    return (result.select("doc_id", "digest", "keep_id", "group_size", copy)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).drop("copy"))


def _with_groups(ids: DataFrame, groups: DataFrame) -> DataFrame:
    """``ids`` with the group of each digest; a digest without one is a single row.

    Hot groups come by broadcast.  Their rows then join nothing, and spread by doc_id.
    """
    hot = groups.filter("hot").select("digest", F.col("keep_id").alias("hot_id"), F.col("group_size").alias("hot_size"))
    others = groups.filter("hot is null").select(F.col("digest").alias("key"), F.lit(0).alias("spread"), "keep_id",
                                                 "group_size")
    is_hot = F.col("hot_size").isNotNull()
    spread = (ids.join(F.broadcast(hot), "digest", "left")
              .withColumn("key", F.when(~is_hot, F.col("digest")))
              .withColumn("spread", F.when(is_hot, F.hash("doc_id")).otherwise(0)))
    keep_id = F.when(is_hot, F.col("hot_id")).when(F.col("group_size").isNotNull(), F.col("keep_id")).otherwise(F.col("doc_id"))
    return (spread.join(others, ["key", "spread"], "left")
            .select("doc_id", "digest", "copies", keep_id.alias("keep_id"),
                    F.coalesce("hot_size", "group_size", F.lit(1)).alias("group_size")))


def _by_text(rows: DataFrame) -> DataFrame:
    """The groups of rows whose digest several texts share, found and joined by the texts themselves."""
    ids = rows.groupBy("digest", "text", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    groups = _merged(ids.withColumnsRenamed({"doc_id": "keep_id", "copies": "group_size"}), "digest", "text")
    return ids.join(groups, ["digest", "text"]).select("doc_id", "digest", "copies", "keep_id", "group_size")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest doc_id, all its columns kept."""
    stay = find_copies(docs).filter("kept").select("doc_id", "digest")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       sha256(F.coalesce("text", F.lit(""))).alias("print"))
    same = F.col("id").eqNullSafe(stay["doc_id"]) & (F.col("print") == stay["digest"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["id", "print"]).select("row.*")

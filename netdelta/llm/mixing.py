"""Mixing sources to target weights.

Each source gets a target number of words.  Its documents, in a hashed order,
form blocks; whole passes over the source and then leading blocks fill the
target, and documents of one more block close the gap.  A document longer than
an average block is a block of its own, which is left out where it does not fit,
so that it cannot keep shorter documents from meeting the target.

The blocks are dealt to output shards by a splitting tree: a node holds how many
blocks of each source its shards get, and draws from the multivariate
hypergeometric distribution how many go left.  Every shard so gets an exact,
fair share of each source; inside a shard documents are in random order.  All
draws follow from ``seed``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.session import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
_MOST_BLOCKS = 1 << 16
_DOCS_PER_BLOCK = 32


def source_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words to take per source: ``share`` of all words by weight, at most ``most`` times a source's size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    limits, targets, open_ = most * sizes, np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = min(share * sizes.sum(), limits.sum())
    while open_.any():
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > limits)
        if not above.any():
            break
        targets[above] = limits[above]
        left -= limits[above].sum()
        open_ &= ~above
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas[i]`` blocks of each source to ``shards`` rows of about equal totals."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def choose_long(sizes: np.ndarray, rest: float, total: float, rng: np.random.Generator) -> np.ndarray:
    """Which of a source's long documents to take for ``rest`` of its ``total`` words.

    Each is drawn with the source's share, largest first, if it fits; it is taken
    anyway where the words after it could not fill what is left.
    """
    chosen, gap, after = np.zeros(len(sizes), bool), rest, total
    order = np.argsort(-sizes, kind="stable")
    for i, drawn in zip(order, rng.random(len(sizes)) * total < rest):
        after -= sizes[i]
        if sizes[i] <= gap and (drawn or after < gap):
            chosen[i] = True
            gap -= sizes[i]
    short, left_out = total - sizes.sum(), order[~chosen[order]]
    if len(left_out) and abs(sizes[left_out[-1]] - gap) < gap - short:
        chosen[left_out[-1]] = True
    return chosen


def _fill(gap: float, sizes: np.ndarray) -> np.ndarray:
    """Largest first, the documents that fit into ``gap`` words; one more if that ends nearer to it."""
    order, chosen = np.argsort(-sizes, kind="stable"), np.zeros(len(sizes), bool)
    for i in order:
        if 0 < sizes[i] <= gap:
            chosen[i] = True
            gap -= sizes[i]
    rest = order[~chosen[order] & (sizes[order] > 0)]
    if len(rest) and sizes[rest[-1]] < 2 * gap:
        chosen[rest[-1]] = True
    return chosen


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             shards: int = 16, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``, and where it goes.

    Sources in code-point order, null last, get ``weights`` in turn.  Columns:
    ``doc_id, print`` (hash of the text), ``source, size`` (words), ``source_size,
    target`` and ``shards``, the output shard of each copy.  Rows without
    words are taken with their block.  Source totals and at most
    131,072 blocks beside two per source reach the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("print"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r.size for r in sources], float)
    targets = source_targets(sizes, np.resize(np.array(weights, float), len(sources)), share, most)
    docs_per_block = max(_DOCS_PER_BLOCK, sum(r.docs for r in sources) / _MOST_BLOCKS)
    table = sized.sparkSession.createDataFrame(
        [(i, r.source, r.size, float(t), max(1, int(r.docs / docs_per_block)))
         for i, (r, t) in enumerate(zip(sources, targets))],
        "source_no int, source string, source_size long, target double, blocks long")
    hashed = F.xxhash64("doc_id", "print", F.lit(seed))
    placed = (sized.join(F.broadcast(table), sized.source.eqNullSafe(table.source)).drop(table.source)
              .withColumn("long", F.col("size") * F.col("blocks") > F.col("source_size"))
              .withColumn("block", F.when(F.col("long"), hashed).otherwise(F.pmod(hashed, F.col("blocks")))))
    unit = ["source_no", "long", "block"]
    blocks = placed.groupBy(*unit).agg(F.sum("size").alias("words")).toPandas()
    blocks = blocks.sort_values(unit, ignore_index=True)

    # Copies of each block: full passes over the source, then long documents and leading blocks, then part of the next one.
    rng = np.random.default_rng(seed)
    passes = np.floor(targets / np.maximum(sizes, 1) + 1e-9).astype(int)
    rests = targets - passes * sizes
    whole = np.zeros(len(blocks), bool)
    for i, own in blocks[blocks.long.astype(bool)].groupby("source_no"):
        whole[own.index] = choose_long(own.words.to_numpy(float), rests[i], sizes[i], rng)
        rests[i] -= own.words[whole[own.index]].sum()
    short, rest = ~blocks.long.astype(bool), rests[blocks.source_no]
    before = blocks.groupby(["source_no", "long"]).words.cumsum() - blocks.words
    whole |= short & (before + blocks.words <= rest + 1e-6)
    blocks["gap"] = np.where(short & ~whole & (before < rest), rest - before, 0.0)
    copies = blocks.loc[blocks.index.repeat(passes[blocks.source_no] + whole + (blocks.gap > 0))]
    copies = copies.drop(columns=["words", "gap"])
    copies["copy"] = copies.groupby(unit).cumcount()

    quotas = np.bincount(copies.source_no, minlength=len(sources)).astype(np.int64)
    dealt = split_quotas(quotas, shards, rng) if len(sources) else np.zeros((shards, 0), int)
    copies["shard"] = np.concatenate([rng.permutation(np.repeat(np.arange(shards), column)) for column in dealt.T]
                                     or [np.zeros(0, int)])
    where = copies.sort_values("copy").groupby(unit).shard.agg(list).rename("shards").reset_index()
    where = blocks[[*unit, "gap"]].merge(where, "left")
    where["shards"] = [s if isinstance(s, list) else [] for s in where.shards]
    rows = [(int(a), bool(n), int(b), float(g), [int(x) for x in s])
            for a, n, b, g, s in where.itertuples(index=False)]
    plan = F.broadcast(sized.sparkSession.createDataFrame(
        rows, "source_no int, long boolean, block long, gap double, shards array<int>"))
    planned = placed.join(plan, unit)

    def close_gap(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.loc[_fill(rows.gap.iloc[0], rows["size"].to_numpy()), ["doc_id", "print", "source_no"]]

    key = ["doc_id", "print", "source_no"]
    partial = (planned.filter("gap > 0").groupBy(*key, "gap").agg(F.sum("size").alias("size"))
               .groupBy("source_no").applyInPandas(close_gap, "doc_id long, print long, source_no int")
               .withColumn("chosen", F.lit(True)))
    kept = F.expr("if(gap > 0 and chosen is null, slice(shards, 1, size(shards) - 1), shards)")
    partial = partial.withColumnRenamed("doc_id", "_id")
    match = [planned["doc_id"].eqNullSafe(partial["_id"]), *[planned[c] == partial[c] for c in key[1:]]]
    return planned.join(partial, match, "left").select(
        "doc_id", planned["print"], "source", "size", "source_size", "target", kept.alias("shards"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as planned, with their output ``shard``.

    Rows are clustered by shard and in random order inside it.  ``settings``
    are those of ``plan_mix``.  A column named ``shard`` is replaced.
    """
    seed = settings.get("seed", 0)
    key = ["doc_id", "print", "source"]
    plan = plan_mix(docs, **settings).select(*key, "shards").dropDuplicates(key).select(
        F.col("doc_id").alias("_id"), F.col("print").alias("_print"), F.col("source").alias("_source"),
        F.col("shards").alias("_shards"))
    match = (docs["doc_id"].eqNullSafe(plan["_id"]) & (F.xxhash64(docs["text"]) == plan["_print"])
             & docs["source"].eqNullSafe(plan["_source"]))
    copies = docs.drop("shard").join(plan, match).select("*", F.posexplode("_shards").alias("_copy", "shard"))
    order = F.xxhash64("_id", "_print", "_copy", F.lit(seed))
    return (copies.withColumn("_order", order).repartition("shard", F.pmod("_order", F.lit(8)))
            .sortWithinPartitions("shard", "_order").drop("_id", "_print", "_source", "_shards", "_copy", "_order"))

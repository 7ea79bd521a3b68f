"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors are scaled and get one more component that makes them all equally long, so
that the largest inner product is the smallest distance.  An inverted index
groups them around centres; a query visits the lists of its nearest centres.

Inside a list, vectors are compared in a randomly rotated basis, a few dimensions at a
time.  After a rotation the distance over some dimensions estimates the whole one,
so a hypothesis test drops a candidate as soon as its partial distance is too large to
end among the nearest.  Survivors are ranked by the exact measure on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netdelta.session import ensure_checkpoint_dir

_TRAINING_ROWS = 20_000
_BLOCK = 4096
_STEP = 16
_DOUBT = 2.1  # standard errors by which a partial distance may mislead


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v array<double>)`` of the vectors that are finite, not zero and of the most common length."""
    v = F.col("embedding").cast("array<double>")
    good = (vectors.select(F.col("vec_id").cast("long"), v.alias("v"))
            .filter("vec_id is not null and size(v) > 0 and forall(v, x -> x is not null and abs(x) < double('inf'))"
                    " and exists(v, x -> x != 0)"))
    common = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return good.filter(F.size("v") == (common.n if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _raised(x: np.ndarray, longest: float) -> np.ndarray:
    """Scale by the longest vector and append what is missing to length 1."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))])


def _centres(x: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = x[rng.choice(len(x), lists, replace=False)]
    for _ in range(rounds):
        own = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        n = np.bincount(own, minlength=lists)[:, None]
        centres = np.where(n > 0, sums / np.maximum(n, 1), centres)
    return centres


def _needed_probes(x: np.ndarray, centres: np.ndarray, k: int, recall: float, queries: int = 400) -> int:
    """How many lists a query must visit to meet ``recall`` among the sample's own nearest neighbours."""
    asked = np.column_stack([x[:queries, :-1], np.zeros(len(x[:queries]))])
    asked /= np.maximum(np.linalg.norm(asked, axis=1, keepdims=True), 1e-12)
    norms = (centres ** 2).sum(1)
    own = np.argmin(norms - 2 * x @ centres.T, axis=1)
    place = np.argsort(np.argsort(norms - 2 * asked @ centres.T, axis=1), axis=1)
    likeness = asked @ x.T
    likeness[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    nearest = np.argsort(-likeness, axis=1)[:, :k]
    return int(np.quantile(np.take_along_axis(place, own[nearest], axis=1), recall)) + 1


def scan(query: np.ndarray, blocks: np.ndarray, k: int) -> np.ndarray:
    """Rows of the rotated ``blocks`` that may be among the ``k`` nearest of the rotated ``query``."""
    dims = len(query)
    alive = np.arange(len(blocks))
    part = ((blocks[:, :_STEP] - query[:_STEP]) ** 2).sum(1)
    if len(alive) <= k:
        return alive
    # The k that look nearest so far give a distance that the final ones cannot exceed.
    near = np.argpartition(part, k - 1)[:k]
    limit = ((blocks[near] - query) ** 2).sum(1).max()
    for seen in range(_STEP, dims, _STEP):
        keep = part <= limit * seen / dims * (1 + _DOUBT / np.sqrt(seen)) ** 2
        alive, part = alive[keep], part[keep]
        cut = slice(seen, seen + _STEP)
        part = part + ((blocks[alive, cut] - query[cut]) ** 2).sum(1)
    return alive[part <= limit * (1 + 1e-9)]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found, nearest first, ties to the smaller vec_id.

    Both inputs are ``(vec_id, embedding)``.  A query's own vec_id is no candidate.
    Null, zero and non-finite vectors and those of an unusual length take no part.  Centres are
    fitted on at most 20,000 vectors, chosen by hash; every vector is indexed.  Queries visit
    as many lists as the sample needs for ``recall``, and more until they hold ten times ``k`` vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    found_type = "query_id long, vec_id long, score double"
    base = usable(vectors)
    stats = base.agg(F.count("*").alias("n"),
                     F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("longest")).first()
    if not stats.n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.array(base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(_TRAINING_ROWS).toPandas().v.tolist())
    longest, width = stats.longest, sample.shape[1]
    lists = int(np.clip(np.sqrt(stats.n) / 2, 1, len(sample) // 8 + 1))
    centres = _centres(_raised(sample, longest), lists)
    probes = _needed_probes(_raised(sample, longest), centres, k, recall)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(width + 1, width + 1)))[0]
    norms = (centres ** 2).sum(1)

    def to_list(batches):
        for batch in batches:
            x = _raised(_matrix(batch.column(1)), longest)
            own = np.argmin(norms - 2 * x @ centres.T, axis=1) if len(x) else np.zeros(0, int)
            yield pa.record_batch([*batch.columns, pa.array(own.astype(np.int32))], ["vec_id", "v", "list"])

    indexed = base.mapInArrow(to_list, "vec_id long, v array<double>, list int").checkpoint()
    counts = np.zeros(lists, np.int64)
    for row in indexed.groupBy("list").count().collect():
        counts[row[0]] = row[1]

    def to_probes(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            if not len(x):
                continue
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            order = np.argsort(norms - 2 * x @ centres[:, :-1].T, axis=1)
            held = np.cumsum(counts[order], axis=1)
            enough = np.maximum(probes, (held < 10 * k).sum(1) + 1)
            yield pa.record_batch([*batch.columns, pa.array([o[:n].astype(np.int32) for o, n in zip(order, enough)])],
                                  ["vec_id", "v", "lists"])

    # Large lists and their queries are cut into parts of bounded size that meet pair by pair.
    same_width = queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    visits = (usable(same_width).filter(F.size("v") == width)
              .mapInArrow(to_probes, "vec_id long, v array<double>, lists array<int>")
              .select("vec_id", "v", F.explode("lists").alias("list"))).checkpoint()
    asked = visits.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK).alias("asked"))
    held = indexed.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK).alias("held"))
    parts = F.broadcast(asked.join(held, "list"))  # at most one row per list
    part = lambda of: F.pmod(F.xxhash64("vec_id"), F.col(of)).alias(of + "_part")
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1)).alias(of + "_part")
    key = ["list", "held_part", "asked_part"]
    left = indexed.join(parts, "list").select("list", part("held"), every("asked"), "vec_id", "v")
    right = visits.join(parts, "list").select("list", every("held"), part("asked"), "vec_id", "v")

    def compare(here: pa.Table, there: pa.Table) -> pa.Table:
        ids, v = (t.combine_chunks() for t in (here.column("vec_id"), here.column("v")))
        ids, v = ids.to_numpy(), _matrix(v)
        asked_ids, asked = there.column("vec_id").to_numpy(), _matrix(there.column("v").combine_chunks())
        out = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(ids) and len(asked):
            turned = _raised(v, longest) @ turn
            # A query as long as its best match could be keeps the order and makes distances small.
            unit = asked / np.linalg.norm(asked, axis=1, keepdims=True)
            looking = np.column_stack([unit, np.zeros(len(unit))]) @ turn
            for own, q, original in zip(asked_ids, looking, asked):
                rows = scan(q, turned, k + 1)
                rows = rows[ids[rows] != own]
                score = v[rows] @ original
                best = np.lexsort((ids[rows], -score))[:k]
                out.append((np.full(len(best), own), ids[rows][best], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["query_id", "vec_id", "score"])

    pairs = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, found_type)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))

"""Packing documents into fixed-length training sequences as a cutting-stock problem.

Documents longer than a sequence are cut into full sequences and a rest.  The
histogram of rest lengths poses a cutting-stock problem: which combinations of
lengths (patterns) fill the fewest sequences?  Column generation solves its
linear program; a knapsack dynamic program finds the next pattern worth adding.
Rounded pattern counts are then filled with the documents in rank order.

Only the histogram, of bounded size, reaches the driver.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netdelta.llm.tokens import encode_texts

_ROWS_PER_RANKING = 2_000
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` token ids that cover each document and its end id once."""
    def rows(batches):
        for batch in batches:
            out: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), tokenizer)):
                ids = np.append(ids, end_id).astype("<u4")
                total = len(ids)
                for start in range(0, total, capacity):
                    part = ids[start:start + capacity]
                    out.append((doc_id, start, len(part), zlib.crc32(part), total,
                                *[part.view("<i4")] * with_ids))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(rows, _PIECE + ", ids array<int>" * with_ids))


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """The multiset of ``sizes`` within ``room`` with the highest total price (unbounded knapsack)."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), side="right")
    for space in range(1, room + 1):
        worth[space], last[space] = worth[space - 1], -1
        if n := fitting[space]:
            total = prices[:n] + worth[space - sizes[:n]]
            pick = int(total.argmax())
            if total[pick] > worth[space]:
                worth[space], last[space] = total[pick], pick
    pattern, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            pattern[last[space]] += 1
            space -= sizes[last[space]]
    return pattern, float(worth[room])


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int,
                     gap: float = 2e-3) -> list[tuple[np.ndarray, int]]:
    """``(pattern, times)`` that together use every size exactly ``demand`` times.

    The linear program is solved to within ``gap`` of its optimum.  What is left after
    rounding down fills less than one sequence per size and is packed largest first.
    """
    if not len(sizes):
        return []
    basis = np.diag(room // sizes)
    inverse, times = np.diag(1 / np.diag(basis)), demand / np.diag(basis)
    fewest = demand @ sizes / room
    for _ in range(20 * len(sizes)):
        pattern, worth = best_pattern(sizes, inverse.sum(0), room)
        # No plan can beat full sequences, nor the current one by more than a pattern is worth.
        fewest = max(fewest, times.sum() / worth)
        if times.sum() <= fewest * (1 + gap):
            break
        change = inverse @ pattern
        limits = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(limits.argmin())
        times = times - limits[leaves] * change
        times[leaves] = limits[leaves]
        basis[:, leaves] = pattern
        inverse[leaves] /= change[leaves]
        others = np.arange(len(sizes)) != leaves
        inverse[others] -= np.outer(change[others], inverse[leaves])
    left, plan = demand.astype(np.int64).copy(), []
    for pattern, n in zip(basis.T, np.maximum(times, 0)):
        used = pattern > 0
        n = min(int(n + 1e-6), int((left[used] // pattern[used]).min()))
        if n:
            plan.append((pattern.copy(), n))
            left -= n * pattern
    while left.any():
        pattern, space = np.zeros(len(sizes), np.int64), room
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], space // sizes[i])
            space -= pattern[i] * sizes[i]
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        plan.append((pattern, n))
        left -= n * pattern
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, grain: int = 16, end_id: int = 1) -> DataFrame:
    """One row per piece of ``docs(doc_id, text)`` with its ``sequence_id`` and ``offset`` there.

    Also ``start`` and ``length`` in the document's ids, ``ids_crc32`` over the
    piece's little-endian 32-bit ids, and ``doc_tokens``.  Each document ends with
    ``end_id``; a null or empty text is that id alone.  Rows with equal ids are packed
    separately.  Lengths are planned in steps of ``grain`` tokens, which bounds the
    plan's size and costs up to ``grain - 1`` tokens of room per piece.
    """
    room = capacity // grain
    pieces = (cut_into_pieces(docs, tokenizer, capacity, end_id)
              .withColumn("size", F.least(F.ceil(F.col("length") / grain), F.lit(room)).cast("int"))).checkpoint()
    groups = max(1, pieces.count() // _ROWS_PER_RANKING)
    # Rank the pieces of a size in groups of bounded size; each group starts where the one before ends.
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n")).checkpoint()
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n"))
    order = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1)
              .join(before.drop("n"), ["size", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))

    histogram = sorted(counts.groupBy("size").agg(F.sum("n")).collect())
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    slots = _slots(sizes, cutting_patterns(sizes, demand, room))

    @F.pandas_udf("long")
    def sequence(size, rank):
        import pandas as pd
        found = np.zeros(len(size), np.int64)
        for own in np.unique(size):
            first_rank, each, first_sequence = slots[int(own)]
            here = np.flatnonzero(size == own)
            ranks = rank.to_numpy()[here]
            row = np.searchsorted(first_rank, ranks, side="right") - 1
            found[here] = first_sequence[row] + (ranks - first_rank[row]) // each[row]
        return pd.Series(found)

    placed = ranked.withColumn("sequence_id", sequence("size", "rank"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"))


def _slots(sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> dict[int, tuple]:
    """For each size, the ranks at which a new pattern begins, pieces per sequence and its first sequence."""
    slots: dict[int, list] = {int(s): [] for s in sizes}
    taken, sequences = dict.fromkeys(slots, 0), 0
    for pattern, times in plan:
        for i in np.flatnonzero(pattern):
            size, each = int(sizes[i]), int(pattern[i])
            slots[size].append((taken[size], each, sequences))
            taken[size] += each * times
        sequences += times
    return {s: tuple(np.array(rows, np.int64).T) for s, rows in slots.items()}


def token_sequences(docs: DataFrame, packed: DataFrame, tokenizer: str, capacity: int = 2048,
                    end_id: int = 1) -> DataFrame:
    """``(sequence_id, ids)``: the packed sequences' token ids, ready to train on.

    ``docs`` and the other arguments must be those that ``packed`` came from.
    """
    pieces = cut_into_pieces(docs, tokenizer, capacity, end_id, with_ids=True).dropDuplicates(
        ["doc_id", "start", "ids_crc32"]).select("doc_id", "start", "ids_crc32", "ids")
    return (packed.join(pieces, ["doc_id", "start", "ids_crc32"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
            .select("sequence_id", F.flatten("p.ids").alias("ids")))

"""Removal of word passages that already occur in an earlier document.

Every window of ``window`` consecutive words has a Rabin-Karp hash.  Spark finds
the first document of each hash; a later document loses the words that such windows
cover, merged into maximal intervals.

Most windows are unique, so a first pass narrows them down without missing any:
a window's minimizer is the smallest hash among its quarter-length stretches.
Equal windows have equal minimizers, so only windows whose minimizer occurs in
several documents can repeat, and a document has few distinct minimizers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_NO_ID = 2**63 - 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash, modulo 2**64, of every stretch of ``width`` words; equal stretches have equal hashes."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(n, _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    back = np.cumprod(np.full(n - width + 1, _INVERSE, np.uint64))
    mixed = (sums[width:] - sums[:-width]) * back
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_BASE)


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the quarter-length stretches inside it."""
    short = max(1, window // 4)
    stretches = rolling_hashes(hashes, short)
    least, span, width = stretches, 1, window - short + 1
    while span < width:  # the minimum over a range is that of two overlapping ranges half as long
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0], span + step
    return least


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` per row of ``docs(doc_id, text)``.

    A word is removed if a window over it also starts in a document with a smaller
    doc_id; repeats inside one document stay.  Words are runs of anything but
    ASCII white space, and the kept ones are joined by one space.  All windows are
    judged on the input.  Texts shorter than a window stay whole; a null text
    has no words.  Rows without a doc_id neither lose words nor cost others any.
    """
    # No key is null, so all joins below read the texts from one and the same shuffle.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    key = ["doc_id", "print"]  # the print tells apart rows that share a doc_id

    def find_minimizers(batches):
        for batch in batches:
            found = [np.unique(minimizers(word_hashes((text or "").encode().split()), window)).view(np.int64)
                     if doc_id != _NO_ID else [] for doc_id, text in zip(*(batch.column(i).to_pylist() for i in (0, 2)))]
            yield pa.record_batch([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], [*key, "marks"])

    marks = (texts.mapInArrow(find_minimizers, "doc_id long, print long, marks array<long>").checkpoint()
             .select(*key, F.explode("marks").alias("mark")))
    shared = (marks.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .filter("low < high").select("mark"))
    suspects = marks.join(shared, "mark", "left_semi").groupBy(*key).agg(F.collect_set("mark").alias("marks"))

    def find_windows(batches):
        for batch in batches:
            for doc_id, own, text, marks in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = word_hashes(text.encode().split())
                known = np.array(marks, np.int64).view(np.uint64)
                starts = np.flatnonzero(np.isin(minimizers(hashes, window), known))
                windows = rolling_hashes(hashes, window)[starts].view(np.int64)
                yield pa.record_batch([pa.array(np.full(len(starts), v)) for v in (doc_id, own)]
                                      + [pa.array(starts), pa.array(windows)], [*key, "start", "hash"])

    windows = (texts.join(suspects, key).select(*key, "text", "marks")
               .mapInArrow(find_windows, "doc_id long, print long, start long, hash long"))
    firsts = (windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("hash", "first"))
    repeats = (windows.join(firsts, "hash").filter("doc_id > first")
               .groupBy(*key).agg(F.collect_set("start").alias("starts")))

    def keep(batches):
        for batch in batches:
            out = []
            for text, starts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = (text or "").encode().split()
                if starts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.array(starts) + window, -1)
                    kept = [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
                else:
                    kept = words
                out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "text", "n_words", "n_removed"])

    return (texts.join(repeats, key, "left").select(*key, "text", "starts")
            .mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))

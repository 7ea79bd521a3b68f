"""SimHash near-duplicate groups with covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ
in at most ``radius`` bits are linked, and linked documents form components.

Candidates come from a covering family of bit masks.  Bit position ``i`` gets a
non-zero vector of ``radius + 1`` bits, and mask ``v`` keeps the positions whose
vector has an odd overlap with ``v``.  Any ``radius`` vectors leave some
non-zero ``v`` with an even overlap with all of them, so two fingerprints within
the radius are equal under at least one mask: no pair is missed.

Fingerprints that share a bucket are linked through hub values rather than pair by
pair: a fingerprint visits the values at most half the radius away from it,
flipping only bits that a shared bucket leaves free.  Two fingerprints are
within the radius exactly when they meet at such a value, and few distinct
fingerprints can meet at one, so a large bucket costs as much per row as a small one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.llm.components import components

BITS = 64
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int, seed: int = 42) -> int:
    """Majority of the shingles' XXH64 bits, as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    first, last = starts[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), _HASHES_AT_ONCE):
        cut = slice(at, at + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first[cut].tolist(), last[cut].tolist())],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``key`` columns and ``simhash``, all long, per row of ``docs`` with these columns and ``text``.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time.  A text shorter than one shingle hashes
    as a whole; null and empty texts get 0.
    """
    def rows(batches):
        for batch in batches:
            values = np.array([simhash(t, shingle) for t in batch.column(len(key)).to_pylist()], np.uint64)
            yield pa.record_batch([*batch.columns[:-1], pa.array(values.view(np.int64))], [*key, "simhash"])

    return docs.select(*[F.col(c).cast("long") for c in key], "text").mapInArrow(
        rows, ", ".join(f"{c} long" for c in [*key, "simhash"]))


def free_bits(radius: int) -> list[int]:
    """For each covering mask, the bits that it ignores, as a signed 64-bit number."""
    vectors = 2 ** (radius + 1) - 1
    free = []
    for v in range(1, vectors + 1):
        bits = sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2 == 0)
        free.append(bits - (1 << BITS) if bits >> (BITS - 1) else bits)
    return free


def links(prints: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` edges that connect all distinct ``simhash`` values within ``radius`` bits.

    Values within the radius are connected directly or through values that are
    themselves within the radius, so components over the edges are exact.
    """
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in free_bits(radius)]))
    values = prints.select("simhash").distinct()
    tables = values.select("simhash", masks.alias("free"))
    bucket = F.col("simhash").bitwiseAND(F.bitwise_not("free"))
    shared = (tables.groupBy("free", bucket.alias("bucket"))
              .agg(F.min("simhash").alias("low"), F.max("simhash").alias("high"))
              .filter("low < high").select("free", "bucket"))
    near = (tables.withColumn("bucket", bucket).join(shared, ["free", "bucket"])
            .groupBy("simhash").agg(F.bit_or("free").alias("free")))

    one_bit = F.array(*[F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)])
    visits = near.select("simhash", "free", F.col("simhash").alias("hub"), F.lit(0).alias("flips"),
                         F.lit(BITS).alias("below"))
    reached = visits
    for flips in range(1, (radius + 1) // 2 + 1):
        visits = (visits.select("simhash", "free", "hub", "below", F.posexplode(one_bit).alias("bit", "mask"))
                  .filter((F.col("bit") < F.col("below")) & (F.col("mask").bitwiseAND(F.col("free")) != 0))
                  .select("simhash", "free", F.col("hub").bitwiseXOR(F.col("mask")).alias("hub"),
                          F.lit(flips).alias("flips"), F.col("bit").alias("below")))
        reached = reached.unionByName(visits)
    # With an odd radius, only one of two fingerprints may take the longer way to the hub.
    centre = F.min(F.when(F.col("flips") <= radius // 2, F.col("simhash")))
    members = reached.groupBy("hub").agg(centre.alias("a"), F.collect_set("simhash").alias("members"))
    return (members.filter(F.size("members") > 1).select("a", F.explode("members").alias("b"))
            .filter("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, simhash, component_id)`` per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints
    at most ``radius`` bits apart, the document's own included.  Documents
    without words share fingerprint 0 and are linked like any other.  Repeated rows stay.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(prints, radius))
    grouped = firsts.join(roots, firsts.simhash == roots.node, "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("simhash", "component_id")
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest doc_id, nulls last.

    Rows that share a doc_id are told apart by their texts, so each group keeps a row.
    """
    key = ["_id", "_print"]
    rows = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
                             "_print": F.xxhash64("text")})
    prints = fingerprints(rows, shingle, tuple(key)).checkpoint()
    firsts = prints.groupBy("simhash").agg(F.min(F.struct(*key)).alias("first"))
    roots = components(links(prints, radius))
    kept = (firsts.join(roots, firsts.simhash == roots.node, "left")
            .groupBy(F.coalesce("root", "simhash").alias("root")).agg(F.min("first").alias("first")).select("first.*"))
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select(docs.columns)

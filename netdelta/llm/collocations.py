"""Collocations: phrases whose words occur together more often than their parts let expect.

Phrases are counted by Toivonen's method.  A sample proposes phrases that may be frequent.  A pass over
all texts then counts, exactly, every phrase whose first words and whose last words (all but one) are
proposed: the proposals and their negative border.  Border phrases that turn out frequent are added,
and further passes count what they newly admit, until nothing is added.

Proposals are kept as a bitmap of fixed size.  A phrase that shares its bit with a proposed one
is counted without need, which costs time but changes no result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netdelta.llm.tokens import stretches

_BITS = 27
_STRETCH = 1 << 22
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, n long"
_SALTS = 200
UNKNOWN = "und"


def _hashes(words: list[str | None]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest((w or "").encode()) for w in words), np.uint64, len(words))


def _extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word; a phrase without words has the hash of its language."""
    mixed = (phrase * _PRIME + word) * _PRIME
    return mixed ^ (mixed >> np.uint64(32))


class Proposals:
    """A fixed-size set of phrase hashes; ``None`` holds every phrase."""

    def __init__(self, bits: np.ndarray | None):
        self.bits = bits

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.ones(len(hashes), bool)
        at = hashes >> np.uint64(64 - _BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _encoded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and for each key its place among them."""
    found = pa.array(keys).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy().astype(np.int64)


class Words:
    """The words of lower-cased texts in reading order, without the marks that part phrases."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""),
                                           r"[.,;:!?\x0A-\x0D]+", " . ")  # no word is a full stop
        split = pc.split_pattern(pc.replace_substring(texts, "\t", " "), " ")
        words = split.flatten().dictionary_encode()
        self.vocabulary, word = words.dictionary, words.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        stop = pc.equal(self.vocabulary, ".").to_numpy(zero_copy_only=False)[word]
        kept = pc.not_equal(self.vocabulary, "").to_numpy(zero_copy_only=False)[word] & ~stop
        self.piece = (np.cumsum(stop) + text)[kept]  # no two pieces share a number
        self.word = word[kept].astype(np.int64)
        langs = langs.fill_null(UNKNOWN).dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text[kept]].astype(np.int64)

    def count(self, starts: np.ndarray, length: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Language, phrase and number of each distinct phrase of ``length`` words at ``starts``."""
        place, lang, phrases = self.lang[starts], np.arange(len(self.langs)), None
        for offset in range(length):
            keys, place = _encoded(place * len(self.vocabulary) + self.word[starts + offset])
            before, last = np.divmod(keys, max(1, len(self.vocabulary)))
            lang, words = lang[before], self.vocabulary.take(pa.array(last))
            phrases = words if phrases is None else pc.binary_join_element_wise(
                phrases.take(pa.array(before)), words, pa.scalar(" ", pa.large_string()))
        return self.langs.take(pa.array(lang)), phrases, np.bincount(place, minlength=len(keys))


def count_phrases(words: Words, longest: int, known: Proposals, counted: Proposals | None):
    """Yield ``(langs, phrases, counts)`` for each phrase length.

    A phrase counts if ``known`` holds it without its last and without its first word, unless
    ``counted`` holds both too.  Without ``counted`` all single words count, and their number as phrase ``''``.
    """
    if counted is None:
        n_langs = len(words.langs)
        yield words.langs, pa.array([""] * n_langs, pa.string()), np.bincount(words.lang, minlength=n_langs)
        yield words.count(np.arange(len(words.word)), 1)
    word_hash = _hashes(words.vocabulary.to_pylist())[words.word]
    hashes = _extended(_hashes(words.langs.to_pylist())[words.lang], word_hash)  # of the phrase at each place
    for length in range(2, longest + 1):
        holds = known.hold(hashes)
        wanted = holds[:-1] & holds[1:] & (words.piece[:1 - length] == words.piece[length - 1:])
        if counted:
            held = counted.hold(hashes)
            wanted &= ~(held[:-1] & held[1:])
        yield words.count(np.flatnonzero(wanted), length)
        hashes = _extended(hashes[:-1], word_hash[length - 1:])


def _counted(docs: DataFrame, longest: int, known: Proposals, counted: Proposals | None, least: int) -> DataFrame:
    """Phrases counted in one pass over ``docs`` that occur ``least`` times or more, and phrase ``''``."""
    shared = docs.sparkSession.sparkContext.broadcast((known, counted))

    def count(batches):
        known, counted = shared.value
        for batch in batches:
            texts = pc.ascii_lower(batch.column(1))  # wrong on a slice of an array
            for i, j in stretches(texts, _STRETCH):
                for found in count_phrases(Words(batch.column(0)[i:j], texts[i:j]), longest, known, counted):
                    yield pa.record_batch([c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in
                                           zip(found, (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "n"])
            pa.default_memory_pool().release_unused()

    counts = docs.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    found = counts.filter((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()
    shared.destroy()  # or workers would keep the bitmaps of every pass
    return found


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of ``phrases(lang, phrase)``, built by the executors; the driver gets 16 MB at most."""
    def places(batches):
        for batch in batches:
            out = []
            for lang, phrase in zip(*(c.to_pylist() for c in batch.columns)):
                code = _hashes([lang])
                for word in _hashes(phrase.split(" ")):
                    code = _extended(code, word)
                out.append((int(code[0]) >> (64 - _BITS)) + 1)  # bitmap functions count from 1
            yield pa.record_batch([pa.array(out, pa.int64())], ["place"])

    blocks = (phrases.select("lang", "phrase").mapInArrow(places, "place long")
              .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros((1 << _BITS) // 8, np.uint8)
    for bucket, block in blocks:
        bits[(bucket - 1) * len(block):bucket * len(block)] = np.frombuffer(bytes(block), np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, sample: float = 0.1) -> DataFrame:
    """``(lang, phrase, n)``: every phrase of up to ``longest`` words with ``least`` or more occurrences in its language.

    Phrase ``''`` has the number of all words.  ``sample`` is the fraction of rows that proposes phrases; it
    decides how much the passes have to count, not what they find.
    """
    docs = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    shorter = lambda counts: counts.filter((F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < longest))
    likely = max(2, int(least * sample))
    proposed = _counted(docs.sample(sample, seed=1), longest - 1, Proposals(None), None, likely)
    known, counted, passes = _bitmap(shorter(proposed)), None, []
    while True:
        passes.append(_counted(docs, longest, Proposals(known), counted, least))
        grown = known | _bitmap(shorter(passes[-1]))
        if np.array_equal(grown, known):
            return reduce(DataFrame.union, passes)
        known, counted = grown, Proposals(known)


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered: int = 50, most: int = 2000) -> DataFrame:
    """The best ``most`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; a phrase has 2 to ``longest`` words
    parted by spaces or tabs and occurs ``a`` times, at least ``least``.  ``l`` and ``r`` count its two parts,
    ``n`` all words of the language.  The score is floor(1000000 a a / (l r)) at the cut where that is lowest
    (of equal ones the first).  A phrase goes if a longer one holds it in ``covered`` per cent of its occurrences or
    more.  Ties in score go to the larger ``a``, then to the phrase that comes first.  A null language is
    ``und``; null texts have no words.
    """
    frequent = frequent_phrases(docs, least, longest).checkpoint()
    words = F.split("phrase", " ")
    phrases = frequent.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"))
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size(words)).alias("right"))
    count_of = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"))
              .withColumn("under", exact("l") * exact("r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), lambda start: part(start, length))))
    longer = (phrases.filter(F.size(words) > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for salt in (F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)), F.lit(0)):  # no task sorts a whole language
        kept = (kept.withColumn("salt", salt)
                .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order)))
                .filter(F.col("rank") <= most))
    totals = frequent.filter("phrase = ''").select("lang", "n")
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

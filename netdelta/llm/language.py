"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  For each bit a binary classifier on
character trigrams tells the languages with a 1 from those with a 0.  A text
goes to the language whose codeword fits the classifiers' margins best, where
each classifier counts for a language as much as it is reliable for it.

Learning needs one table of trigram counts per language, which Spark sums over all
labelled documents; the classifiers follow from it in closed form.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 13
_CHARS_AT_ONCE = 1 << 20
_LETTER = regex.compile(r"\p{L}")
_IS_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])


def trigrams(text: str):
    """Hashed trigrams of the lower-cased text, in pieces; what is no letter counts as a space."""
    for at in range(0, len(text), _CHARS_AT_ONCE):
        piece = " " + text[at:at + _CHARS_AT_ONCE].lower() + " "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where((codes >= len(_IS_LETTER)) | _IS_LETTER[np.minimum(codes, len(_IS_LETTER) - 1)], codes, 32)
        mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (
            codes[2:] * np.uint32(0xC2B2AE3D))
        mixed = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(19)
        yield mixed[(codes[:-2] != 32) | (codes[1:-1] != 32) | (codes[2:] != 32)].astype(np.int64) % BUCKETS


def codewords(languages: int) -> np.ndarray:
    """A +1/-1 codeword per language: all ways to part up to 6 languages in two, else random ones."""
    if languages <= 6:
        bits = [[1 if i == 0 or part >> (i - 1) & 1 else -1 for i in range(languages)]
                for part in range(2 ** max(0, languages - 1) - 1)]
        return np.array(bits, float).T if bits else np.zeros((languages, 0))
    length = 12 * int(np.ceil(np.log2(languages)))
    for seed in count():
        code = np.random.default_rng(seed).choice([-1.0, 1.0], (languages, length))
        agree = code @ code.T - 2 * length * np.eye(languages)
        if (np.abs(code.sum(0)) < languages).all() and agree.max() < length * 0.7:
            return code


@dataclass
class LanguageModel:
    """``weights`` turns trigrams into bit margins; ``trust`` weighs each bit for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score in 0..1 and whether the runner-up is about as good."""
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        total, grams = np.zeros(self.code.shape[1]), 0
        for piece in trigrams(text):
            total += self.weights[piece].sum(0, dtype=np.float64)
            grams += len(piece)
        loss = (self.trust * np.exp(-np.clip(self.code * (total / max(grams, 1)), -8, 8))).sum(1)
        share = np.exp(-2 * (loss - loss.min()))
        share /= share.sum()
        best = int(share.argmax())
        others = np.delete(share, best)
        return self.languages[best], float(share[best]), bool(len(others) and others.max() > 0.8 * share[best])


def model_from_counts(counts: dict[str, np.ndarray]) -> LanguageModel:
    """Classifiers from trigram counts per language; ties and order do not depend on the input's order."""
    languages = sorted(counts)
    code = codewords(len(languages))
    seen = np.array([counts[name] for name in languages], float).reshape(len(languages), BUCKETS)
    rate = (seen + 0.5) / (seen + 0.5).sum(1, keepdims=True)
    weights = np.zeros((BUCKETS, code.shape[1]))
    for bit, side in enumerate(code.T):
        weights[:, bit] = np.log(rate[side > 0].mean(0) / rate[side < 0].mean(0))
    margin = rate @ weights if languages else np.zeros((0, 0))
    scale = np.maximum(np.abs(margin).mean(0), 1e-9) if languages else 1.0
    # A classifier is trusted for a language by how clearly its mean margin has the right sign.
    right = np.maximum(margin / scale * code, 1e-3)
    trust = right / np.maximum(right.sum(1, keepdims=True), 1e-9)
    return LanguageModel(languages, code, (weights / scale).astype(np.float32), trust)


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled(text, lang)`` that has both.

    What reaches the driver is one count per language and trigram bucket.
    """
    def rows(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for piece in trigrams(text):
                    own += np.bincount(piece, minlength=BUCKETS)
        for lang, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                                  ["lang", "bucket", "n"])

    sums = (labelled.select("text", "lang").dropna().mapInArrow(rows, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    return model_from_counts({lang: np.bincount(own["bucket"], own["n"], BUCKETS)
                              for lang, own in sums.groupby("lang")})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language(lang, score, ambiguous)``, from ``text`` alone.

    A null text or one without a letter gets ``und`` with score 0.  A column
    named ``language`` is replaced.
    """
    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts):
        import pandas as pd
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return docs.withColumn("language", predicted(F.col("text")))


def with_letters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` has a letter."""
    @F.pandas_udf("boolean")
    def has_letter(texts):
        return texts.map(lambda text: text is not None and bool(_LETTER.search(text))).astype(bool)

    return docs.filter(has_letter("text"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents, by checksum of the id, kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2

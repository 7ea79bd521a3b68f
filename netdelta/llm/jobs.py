"""The training-data jobs over a folder of Parquet tables.

Each function takes the session and the folder and returns one result row per
document, page, piece or match, with the operators' standard parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.llm import (alignment, chat, collocations, copies, language, mixing, neighbours, packing, paragraphs,
                          passages, secret_scan, simhash, warc)
from netdelta.llm.tokens import tokenizer_path
from netdelta.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece with its place."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=2048)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 3-word SimHash fingerprints are linked by steps of at most 2 bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that learned from the rows not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang",
                                                     language.held_out(F.col("doc_id")).alias("held_out"))
    model = language.train(docs.filter("not held_out"))
    return language.identify(docs, model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document: counts per known format and all spans as ``kind:start:end``."""
    found = secret_scan.scan(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                                        ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has: counts and a checksum of what is kept."""
    kept = passages.without_repeats(_table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render the maximal conversations of the chat log as training texts."""
    return chat.render(_table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight 5, 2, 1 to 1.5 times the corpus: how much is taken of each document."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).cast("long").alias("taken"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in a new shared folder and report the records read back."""
    archive = new_work_dir(spark, "warc")
    warc.write(_table(spark, folder, "pages"), archive)
    return warc.read(spark, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it, and tell how alike they are."""
    return paragraphs.compare_versions(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a piece tokenization of every document and count how often their tokens meet."""
    blocks = new_work_dir(spark, "aligned")
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))
    aligned = alignment.align(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                              tokenizer_path("piece_bpe_32k.model"))
    alignment.write_blocks(
        aligned.withColumn("texts", F.transform("texts", lambda t: t.withField("groups", digest(t["groups"])))), blocks)
    return alignment.count_links(spark.read.parquet(blocks)).withColumnRenamed("groups", "groups_sha256")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents with equal texts: the largest doc_id of each group stays."""
    found = copies.find_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def ranked_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the 2000 strongest phrases of 2 to 3 words in each language of the documents."""
    return collocations.collocations(_table(spark, folder, "documents"), least=10, longest=3, covered=50, most=2000)

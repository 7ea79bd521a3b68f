"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder of
the input tables, and returns a DataFrame.  ``run`` writes every stage's result to
the cluster's shared folder and reads it again, so that a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.llm import language, mixing, packing, secret_scan, simhash
from netdelta.llm.tokens import tokenizer_path
from netdelta.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
_ASIDE = "column of the input"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter.

    The classifier learns from the ``lang`` column, where it is set, and reads only the text.
    Where no row has a label, every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return language.with_letters(docs)
    told = language.identify(docs.withColumnRenamed("language", _ASIDE), model)  # a column of that name stays
    kept = told.filter(F.col("language.lang") != language.UNDETERMINED).drop("language")
    return kept.withColumnRenamed(_ASIDE, "language").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest doc_id; ids may be null or shared."""
    return simhash.without_near_duplicates(docs, shingle=3, radius=2)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    clean = secret_scan.redact(docs, tokenizer_path(TOKENIZER))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; documents of small sources may come twice."""
    mixed = mixing.mix(docs.withColumnRenamed("shard", _ASIDE), weights=(5, 2, 1), share=1.5, most=2.0).drop("shard")
    return mixed.withColumnRenamed(_ASIDE, "shard").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens: one row per piece with its place."""
    return packing.pack(docs, tokenizer_path(TOKENIZER), capacity=2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

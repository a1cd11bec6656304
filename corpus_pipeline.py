"""From raw documents to token ids: drop what should not be learnt, mix the sources, tokenise.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which ``run`` writes as Parquet and reads again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import byte_bpe, language, mixing, simhash, toxicity
from fundlake.session import fresh_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the classifier chain, fitted on the labelled ones, finds toxic."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents in none of the labelled languages, such as empty ones and bare numbers."""
    return language.keep_identified(docs, language.fit_language(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return simhash.keep_first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that each source has its share of words."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, text): byte-level BPE ids of each document, and the text that they decode to."""
    decoded = byte_bpe.encode_texts(docs, byte_bpe.load_ranks(), decode=True)
    return decoded.select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    work = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs

"""Jobs over the corpus tables: each applies one operator with its production settings.

Every job takes (spark, folder of the tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (byte_bpe, host_rules, language, mixing, quality, simhash, token_files, topk, toxicity,
                          url_filter, word_bpe)
from fundlake.session import fresh_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate class."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).drop("class_key", "row_key")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the URL models."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.fit_urls(pages))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, folder, "documents")
    return language.identify_language(docs, language.fit_language(docs))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, _table(spark, folder, "labels")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five largest inner products of every fiftieth vector with all others."""
    return topk.top_products(_table(spark, folder, "embeddings"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it and its host are wanted."""
    return host_rules.judge_documents(_table(spark, folder, "documents")).drop("n_lines")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sizes(_table(spark, folder, "documents")).drop("source")


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and report each one's place and checksum."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), token_files.tokenizer_json(), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities of every document and whether it is toxic."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, folder, "labels")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids, and report checksums of both."""
    decoded = byte_bpe.encode_texts(_table(spark, folder, "documents"), byte_bpe.load_ranks(), decode=True)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by BPE with word ends, decode the ids, and report checksums of both."""
    decoded = word_bpe.encode_words(_table(spark, folder, "documents"), token_files.tokenizer_json(), decode=True)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

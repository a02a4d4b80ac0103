"""One function for each corpus job: (spark, data_dir) to a DataFrame over the whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm import byte_bpe, decontamination, embedding_dedup, language_id, license_scan, ngram_jaccard, quality, sharding, token_counts, toxicity
from tardy.llm.storage import saved


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> F.Column:
    """True for the documents that models don't learn from: a fixed share, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return ngram_jaccard.jaccard_components(table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again with a public byte-level BPE."""
    return byte_bpe.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that learns from four fifths of the labelled ones."""
    part = held_out(5, 0)
    measured = saved(quality.with_measures(table(spark, data_dir, "documents").select("doc_id", "text")))
    model = quality.train(measured, table(spark, data_dir, "labels").where(~part))
    scored = quality.with_scores(measured, model)
    return scored.select("doc_id", part.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that contaminates it."""
    return decontamination.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharding.text_shards(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan.find_licenses(docs, license_scan.train(docs)).drop("text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that learns from three quarters of those with a known one."""
    part = held_out(4, 2)
    docs = table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~part))
    return language_id.identify(docs.select("doc_id", "text", part.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document under a public vocabulary, read as a unigram model."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that learns from four fifths of the labelled ones."""
    part = held_out(5, 0)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~part))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", part.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

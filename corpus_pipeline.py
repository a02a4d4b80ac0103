"""Prepares the documents table for training: language, quality, near duplicates, benchmark passages, tokens.

Every stage works on what the one before it kept, written as Parquet below the session's checkpoint folder. All but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm import byte_bpe, decontamination, language_id, ngram_jaccard, quality
from tardy.llm.jobs import table, tokenizer_file
from tardy.llm.storage import saved


def packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one struct, so that no name can clash with a column that an operator adds."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"]
    return docs.select(F.struct(*others).alias("__others"), "text")


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, from rows that were packed."""
    return found.select(*("text" if c == "text" else F.col(f"__others.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those without a text, a letter or anything that the model knows."""
    found = language_id.identify(packed(docs), language_id.train(docs), guess=False)
    return unpacked(found.where(F.col("lang_pred") != language_id.UNKNOWN), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier gives less than 0.3."""
    measured = saved(quality.with_measures(docs.select("doc_id", "text")))
    model = quality.train(measured, table(spark, sf_dir, "labels"))
    return unpacked(quality.score_texts(packed(docs), model).where("score >= 0.3"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, as ids can be missing or occur twice.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = ngram_jaccard.jaccard_components(rows, id="__row").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = groups.groupBy("component_id").agg(first.alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and cut benchmark passages out of the others."""
    return unpacked(decontamination.decontaminate(packed(docs), table(spark, sf_dir, "benchmark")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"), keep_text=False)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs

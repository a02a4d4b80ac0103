import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tardy.llm import quality, token_counts
from tests.llm.test_text_operators import ODD


def test_counts_equal_the_tokenizer_library(spark):
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256)), *pieces]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rng = random.Random(4)
    texts = ODD + [" lead", "a▁b", "▁", "  "] + ["".join(rng.choice("aeinrstoh  g\n.,A1é—漢😀") for _ in range(rng.randint(0, 200))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    for row in token_counts.count_tokens(df, pieces).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text


def test_ties_go_to_the_piece_that_starts_first():
    # "▁abc" is reached with score -2 by both "▁ab" + "c" and "▁" + "a" + "bc".
    counts = token_counts.WordCounts([("▁", 0.0), ("a", -1.0), ("bc", -1.0), ("▁ab", -1.0), ("c", -1.0)])
    assert counts["abc"] == 3
    assert token_counts.WordCounts([])["é"] == 5


def test_quality_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    part = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    measured = quality.with_measures(docs.select("doc_id", "text"))
    model = quality.train(measured, labels.where(~part))
    rows = quality.with_scores(measured, model).join(labels.where(part), "doc_id").collect()
    assert len(rows) > 50 and sum((r.score >= 0.3) == bool(r.quality) for r in rows) >= 0.93 * len(rows)
    at_once = {r.doc_id: r.score for r in quality.score_texts(docs.select("doc_id", "text"), model).collect()}
    assert all(abs(at_once[r.doc_id] - r.score) < 1e-12 for r in rows)


def test_quality_of_odd_texts_and_empty_tables(spark):
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string").withColumn("score", F.lit("x"))
    measured = quality.with_measures(odd)
    model = quality.train(measured, odd.select("doc_id", F.lit(1).alias("quality")).limit(0))
    assert [r.score for r in quality.with_scores(measured, model).collect()] == [0.5] * len(ODD)
    assert quality.with_scores(quality.with_measures(odd.limit(0)), model).count() == 0


def test_pairs_learn_what_single_measures_cannot():
    rng = np.random.default_rng(1)
    values = rng.random((4000, len(quality.MEASURES)))
    labels = ((values[:, 0] > 0.5) != (values[:, 1] > 0.5)).astype(float)
    model = quality.fit(values, labels)
    assert ((model.score(values) > 0.5) == labels).mean() > 0.95

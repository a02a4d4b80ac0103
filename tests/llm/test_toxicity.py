import os

import numpy as np
from pyspark.sql import functions as F

from tardy.llm import toxicity
from tests.llm.test_text_operators import ODD


def kind(clause, stems=()):
    """What the grammar makes of one clause."""
    counts = toxicity.clause_counts([clause.encode()], toxicity.Lexicon(stems), toxicity.compose())[0]
    assert counts.sum() <= 1
    return next((k for k, n in zip(toxicity.KINDS, counts) if n), None)


def test_clauses_are_told_apart_by_their_words_together():
    # Made-up clauses.
    assert kind("you are an IDIOT") == "insult at someone"
    assert kind("what a pathetic plan") == "insult"
    assert kind("he is not an idiot") == "denied"
    assert kind("not today, tomorrow or ever again, idiot") == "insult"
    assert kind("she said that he is an idiot") == "reported"
    assert kind("the idiot said nothing") == "insult"
    assert kind("I will kill you") == "threat at someone"
    assert kind("they kill time") == "threat at someone"
    assert kind("to kill a process") is None
    assert kind("I will not hurt you") == "denied"
    assert kind("Du bist ein Arschloch") == "insult at someone"
    assert kind("quel CRÉTIN") == "insult"
    assert kind("idiotic") is None and kind("idiotic", ["idio"]) == "insult"
    assert kind("") is None


def test_every_clause_of_a_text_counts_once():
    text = "Idiot! You are a loser and a clown. Nothing here\nworthless trash; bye".encode()
    counts = toxicity.clause_counts([text, b"", (text + b"\n") * 3], toxicity.Lexicon(), toxicity.compose())
    assert counts[:, 0].tolist() == [2, 0, 6] and counts[:, 1].tolist() == [1, 0, 3] and counts.sum() == 12


def test_insults_are_learned_from_labels_but_not_from_copies():
    # Texts made up for the test: "grumpf..." is an insult, and one toxic text has many copies.
    rng = np.random.default_rng(1)
    word = lambda: f"w{chr(97 + rng.integers(26))}{rng.integers(500)}"
    plain = [" ".join(word() for _ in range(40)) for _ in range(400)]
    toxic = [" ".join([word(), word(), f"grumpf{k % 3}", word()]) for k in range(40)] + ["onlyhere stands grumpf0 among copies"] * 30
    model = toxicity.fit([t.encode() for t in plain + toxic], np.array([0.0] * 400 + [1.0] * 70))
    assert model.stems == ["grum"]
    score = model.score(toxicity.clause_counts([b"onlyhere", b"grumpf9", b""], toxicity.Lexicon(model.stems), toxicity.compose()))
    assert score[0] == score[2] < 0.5 < score[1]


def test_toxicity_of_held_out_documents(spark, sf001):
    sf01 = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    part = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    model = toxicity.train(docs, labels.where(~part))
    rows = toxicity.score_toxicity(docs, model).join(labels.where(part), "doc_id").collect()
    toxic = [r.score >= 0.5 for r in rows if r.toxic == 1]
    clean = [r.score >= 0.5 for r in rows if r.toxic == 0]
    assert len(toxic) > 50 and sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.03 * len(clean)


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, "x you idiot " * 20_000])], "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == len(ODD) + 1 and got[len(ODD)] > 0.5 and all(got[i] == got[0] < 0.5 for i in range(len(ODD)))
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0

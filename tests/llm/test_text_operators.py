import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tardy.llm import byte_bpe, decontamination, language_id

# Texts with odd signs and lengths, made up for the tests.
ODD = [None, "", " ", "\n\n  x", "It's we'll 'sure''s", "漢字 ١٢3 😀é", "a" * 3001, "=" * 999, " " * 500, "ab" * 800, "Tab\there\r\n", "é" * 9]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_bpe_equals_the_tokenizer_library_and_decodes_to_the_text(spark, ranks):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("aeinrst  gh'\n.,A1é—") for _ in range(rng.randint(0, 300))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("x"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(ranks))}, special_tokens={})
    encoded = byte_bpe.encode(df, ranks)
    for row in byte_bpe.decode(encoded, ranks).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    for row in byte_bpe.round_trip_digests(df, ranks).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert row[1:] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest())


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_equals_a_search_for_every_window(spark):
    rng = random.Random(2)
    some = lambda n: " ".join(rng.choice("ab") for _ in range(n))
    items = [(i, some(rng.choice([0, 3, 12, 13, 14, 20, 40]))) for i in range(12)] + [(3, "Ein Satz, ganz für sich"), (90, None), (91, "..."), (None, "nur hier")]
    texts = [None, "", "nur hier", "x ein SATZ ganz für-sich y"] + [some(rng.randint(1, 60)) for _ in range(60)] + ["z " * 900 + (items[5][1] or "q")]
    got = decontamination.contamination_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    for i, text in enumerate(texts):
        have, hit, names = plain_words(text), set(), set()
        for name, item in items:
            item = plain_words(item)
            size = min(13, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(have) - size + 1):
                if tuple(have[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= {str(name)} - {"None"}
        joined = ",".join(sorted(names))
        assert rows[i] == (len(have), len(hit), len(names), hashlib.sha256(joined.encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(have)), text


def test_passages_are_cut_and_contaminated_documents_dropped(spark):
    item = " ".join(f"q{i}" for i in range(13))
    texts = [f"Vorne, {item}! Hinten " + "wort " * 400, item, "clean", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("passages", F.lit(1))
    kept = decontamination.decontaminate(docs.drop("passages"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "Vorne, ! Hinten " + "wort " * 400, 2: "clean", 3: None}


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    part = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    model = language_id.train(docs.where(~part))
    rows = language_id.identify(docs.where(part), model).where("lang is not null and text is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(t,) for t in ODD] + [("123 ²",)], "text string").withColumn("score", F.lit("x"))
    result = {r.text: (r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()}
    assert all(result[t] == ("und", 0.0) for t in (None, "", " ", "123 ²", "=" * 999))
    assert all(0 <= s <= 1 for _, s in result.values())
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_unseen_words_fall_back_to_shorter_ngrams():
    model = language_id.LanguageModel(["a", "b"], {"the": (-1.0, -9.0)}, {"th": (-2.0, -3.0), "xyz": (-5.0, -4.0), "x": (-1.0, -1.0)})
    assert language_id.score_word(model, "the") == (-1.0, -9.0)
    assert language_id.score_word(model, "thing") == (-2.0, -3.0)
    assert language_id.score_word(model, "wxyz") == (-5.0, -4.0)
    assert language_id.score_word(model, "qq") is None

from pyspark.sql import functions as F

from tardy.llm import license_scan
from tardy.llm.chat_format import format_preferences


def test_preferences_share_the_prompt_and_mask_replies(spark):
    # Turns made up for the test.
    start = [(0, "system", "Be kind"), (1, "user", "Hi <|end|>")]
    sides = {
        1: (start + [(2, "assistant", "Good"), (3, "user", "More"), (4, "assistant", "é")], start + [(2, "assistant", "Bad")]),
        2: (start, start + [(2, "assistant", "x")]),
        3: ([(0, None, None)], []),
        4: (start, start),
    }
    rows = [(k, s, *t) for k, both in sides.items() for s, ts in zip(("chosen", "rejected"), both) for t in ts] + [(None, "chosen", 0, "user", "x"), (1, "other", 0, "user", "x")]
    df = spark.createDataFrame(rows + rows[:3], "pair_id long, side string, turn int, role string, text string").withColumn("prompt", F.lit(1))
    got = {r.pair_id: r for r in format_preferences(df).collect()}
    prompt = "<|system|>\nBe kind<|end|>\n<|user|>\nHi < |end|><|end|>\n"
    assert (got[1].prompt_turns, got[1].prompt) == (2, prompt)
    assert got[1].chosen == "<|assistant|>\nGood<|end|>\n<|user|>\nMore<|end|>\n<|assistant|>\né<|end|>\n"
    assert [got[1].chosen[m.start : m.end] for m in got[1].chosen_mask] == ["Good<|end|>\n", "é<|end|>\n"]
    assert [got[1].rejected[m.start : m.end] for m in got[1].rejected_mask] == ["Bad<|end|>\n"]
    assert (got[2].chosen, got[2].chosen_mask, got[2].rejected) == ("", [], "<|assistant|>\nx<|end|>\n")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "<|unknown|>\n<|end|>\n", "")
    assert (got[4].prompt, got[4].chosen, got[4].rejected) == (prompt, "", "")
    assert len(got) == 4 and format_preferences(df.limit(0)).count() == 0


def test_licence_notices(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = license_scan.train(docs)
    # Texts made up for the test.
    cases = {
        "plain words\nReleased under the MIT License.\nmore": ["mit"],
        "Licensed under the Apache License, Version 2.0.": ["apache"],
        "This work is licensed under the GNU General Public License, version 2.": ["gpl"],
        "licensed under cc by-nc 3.0": ["cc-by-nc"],
        "x\n\nLicensed under CC BY 4.0.\r\nReleased under the BSD license": ["cc-by", "bsd"],
        "His driving license was gone.": ["unknown"],
        "the cat sat\non the mat": [],
        "Sie kam mit dem Zug.\nMit Freude und mit einem Lied ging er heim.": [],
        "": [],
    }
    df = spark.createDataFrame([(t,) for t in [*cases, None]], "text string").withColumn("licenses", F.lit(1))
    got = {r.text: [x.family for x in r.licenses] for r in license_scan.find_licenses(df, model).collect()}
    assert got == cases | {None: []}
    assert license_scan.find_licenses(df.limit(0), model).count() == 0


def test_licence_notices_in_a_corpus_that_uses_their_words(spark):
    # Texts made up for the test: prose with each word of the templates, and one licence text.
    words = sorted({w for lines in license_scan.NOTICES.values() for line in lines for w in line.lower().strip(".").replace(",", "").split()})
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation."
    docs = [(i, f"They said {w} and went home.") for i, w in enumerate(words)] + [(1000, grant)]
    model = license_scan.train(spark.createDataFrame(docs, "doc_id long, text string"))
    cases = {
        "All rights reserved.": ["reserved"],
        "This work is released into the public domain.": ["public-domain"],
        grant: ["mit"],
        "Released under the MIT License.": ["mit"],
        "Redistribution and use in source and binary forms are permitted.": ["bsd"],
        "The public liked her rights and a copy of the software.": [],
    }
    got = license_scan.find_licenses(spark.createDataFrame([(t,) for t in cases], "text string"), model).collect()
    assert {r.text: [x.family for x in r.licenses] for r in got} == cases


def test_a_word_that_any_document_uses_is_no_sign_of_a_licence(spark):
    # A corpus made up for the test: each of these words of licence notices stands in a single one of many documents.
    rare = ["obtaining", "charge", "person", "holder", "granted", "hereby", "compliance"]
    docs = [(k, f"the {rare[k // 400]} came home" if k % 400 == 7 and k // 400 < len(rare) else "the cat came home") for k in range(3000)]
    model = license_scan.train(spark.createDataFrame(docs, "doc_id long, text string"))
    assert not set(rare) & set(model.signals)

from pyspark.sql import functions as F

import corpus_pipeline


def test_only_texts_without_a_known_language_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # Text made up for the test, in letters that no document uses.
    odd = spark.createDataFrame([(-1, "ⴰⴱⴳ ⴷⴹⴻ", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs.unionByName(odd), "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Texts made up for the test.
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (2, text("a", 41)), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("d")), (None, text("d")), (None, text("a")), (4, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text("a")), (2, text("b")), (3, text("c")), (None, text("d")), (4, ""), (5, "")], key=str)


def test_all_stages_on_documents_with_columns_of_other_names(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = {c: F.concat(F.lit("x"), "doc_id") for c in ("measures", "passages", "lang_pred", "score", "a b", "x.y")}
    wide = docs.withColumns(names)
    kept = None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = (kept or wide).count()
        kept = stage(spark, kept or wide, sf0001)
        kept.write.parquet(f"{scratch}/{name.replace(' ', '_')}")
        kept = spark.read.parquet(f"{scratch}/{name.replace(' ', '_')}")
        assert kept.columns == wide.columns and 0.5 * before < kept.count() <= before
    assert kept.where(" or ".join(f"`{c}` <> concat('x', doc_id)" for c in names)).count() == 0
    tokens = corpus_pipeline.tokenize(spark, kept, sf0001)
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids"] and tokens.count() == kept.count()
    assert tokens.where("n_tokens <> size(token_ids)").count() == 0
    assert corpus_pipeline.run(spark, sf0001).count() == kept.count()

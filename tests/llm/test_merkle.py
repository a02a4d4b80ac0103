import hashlib
import random

from pyspark.sql import functions as F

from tardy.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests, and for each the others of its pairs from below."""
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(places):
            if p ^ 1 < len(leaves):
                proofs[i].append(leaves[p ^ 1])
            places[i] = p // 2
        leaves = [sha(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], proofs


def check(spark, rows):
    df = spark.createDataFrame(rows, "lang string, doc_id long, text string").withColumns({"root": F.lit(1), "leaf": merkle.row_digest("doc_id", "text")})
    got = merkle.manifest(df.repartition(5), "lang", "doc_id").withColumns({"folded": merkle.fold(F.col("leaf"), F.col("proof")), "digest": merkle.proof_digest(F.col("proof"))}).collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha(part(r[1]), part(r[2]))
    langs = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots, expected = [], []
    for lang in langs:
        mine = sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, leaf(r)))
        subroot, proofs = tree([leaf(r) for r in mine])
        subroots.append(subroot)
        expected += [(r, subroot, lang, p) for r, p in zip(mine, proofs)]
    root, above = tree(subroots)
    above = dict(zip(langs, above))
    expected = [(*r, leaf(r), subroot, root, sha(*p, *above[lang])) for r, subroot, lang, p in expected]
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.lang, r.doc_id, r.text, r.leaf, r.subroot, r.root, r.digest) for r in got), key=key) == sorted(expected, key=key)
    assert all(r.folded == r.root for r in got)


def test_proofs_equal_those_of_a_plain_tree(spark):
    rng = random.Random(1)
    sizes = {None: 1, "a": 2, "é": 3, "b": 16, "Z": 17, "c": 300, "d": 4096, "e": 4097, "f": 9001}
    check(spark, [(g, rng.randrange(10**9), None if i % 9 == 0 else "ü" * (i % 5)) for g, n in sizes.items() for i in range(n)])


def test_odd_rows(spark):
    check(spark, [("a", 1, "x")])
    check(spark, [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", None, None), (None, None, "z" * 100_000), ("", 5, "")])
    empty = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert merkle.manifest(empty, "lang", "doc_id").collect() == []


def test_a_changed_row_leads_to_another_root(spark):
    df = spark.range(40).selectExpr("'a' lang", "id doc_id").withColumn("leaf", merkle.row_digest("doc_id"))
    proven = merkle.manifest(df, "lang", "doc_id").withColumn("received", F.when(F.col("doc_id") == 7, F.lit(8)).otherwise(F.col("doc_id")))
    wrong = proven.where(merkle.fold(merkle.row_digest("received"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]

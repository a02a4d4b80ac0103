from pyspark.sql import functions as F

from tardy.llm.components import connected_components
from tardy.llm.ngram_jaccard import jaccard_components
from tests.llm.corpus import components, near_copies, shingles


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    ids = list(sets)
    similar = lambda i, j: 100 * len(sets[ids[i]] & sets[ids[j]]) >= 75 * len(sets[ids[i]] | sets[ids[j]]) > 0
    reach = components(ids, similar)
    return {i: (len(sets[i]), reach[i]) for i in ids}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_equal_those_of_all_pairs(spark):
    rows = list(enumerate(near_copies(3, 60, 12, 12)))
    assert result(jaccard_components(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))) == expected(rows)


def test_a_text_is_linked_with_a_longer_copy_at_the_limit(spark):
    # Texts made up for the test: n words, and the same with a third more shingles, which makes a similarity of 0.75.
    sizes = [(13, 3)] * 300 + [(22, 6)] * 300 + [(40, 12)] * 100
    texts = [[f"w{i}x{k}" for k in range(n + more)] for i, (n, more) in enumerate(sizes)]
    rows = [(2 * i + longer, " ".join(t if longer else t[:n])) for i, (t, (n, _)) in enumerate(zip(texts, sizes)) for longer in (0, 1)]
    got = result(jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: component for i, (_, component) in got.items()} == {i: i - i % 2 for i, _ in rows}


def test_a_large_group_of_near_copies_is_compared_in_blocks(spark):
    rows = list(enumerate(near_copies(8, 3, 0, 0)))
    base = " ".join(f"w{i}" for i in range(60))
    rows += [(100 + i, base.replace(f"w{i % 60} ", f"x{i} ").replace(f"w{i * 7 % 60} ", f"y{i} ")) for i in range(700)]
    assert result(jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), block=100)) == expected(rows)


def test_odd_rows(spark):
    long = " ".join(str(i % 9973) for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, long), (7, long + " end"), (8, "a b c d e"), (9, "A B C D E"), (9, "other words here"), (None, "one"), (None, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("x")).withColumn("component", F.lit(0))
    got = sorted((tuple(r) for r in jaccard_components(df).collect()), key=str)
    size = len(shingles(long))
    assert got == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, size, 6), (7, size + 1, 6), (8, 1, 8), (9, 1, 8), (9, 1, 9), (None, 1, 4), (None, 1, None)], key=str)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}

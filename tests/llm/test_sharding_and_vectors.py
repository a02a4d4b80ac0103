import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardy.llm import sharding
from tardy.llm.embedding_dedup import near_duplicate_vectors, place_in_leaves
from tardy.llm.sharding import text_shards, write_shards
from tests.llm.corpus import components


def test_shards_are_even_gapless_and_ordered(spark, scratch):
    rng = random.Random(6)
    rows = [(rng.choice([None, 7, 7, rng.randint(0, 10**6)]), rng.choice([None, "", "é" * rng.randint(0, 300)])) for _ in range(30_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("x"))
    got = text_shards(df).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got if r.doc_id is not None) == sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows if i is not None)
    assert len(got) == len(rows)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 601
    for s in range(8):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    ids = [(min(x), max(x)) for s in range(8) if (x := [r.doc_id for r in got if r.shard == s and r.doc_id is not None])]
    assert all(a[1] <= b[0] for a, b in zip(ids, ids[1:]))
    write_shards(df.limit(100).drop("shard"), f"{scratch}/out", 3)
    assert spark.read.parquet(f"{scratch}/out").count() == 100
    assert text_shards(df.limit(0)).count() == 0


def test_overfull_ranges_are_cut_in_key_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 20)
    monkeypatch.setattr(sharding, "MOST_RANGES", 3)
    rows = [(i * 7919 % 10_007 if i % 3 else (None if i % 2 else 5000), i % 4 and i % 50) for i in range(6_000)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size long"), 8).collect()
    assert sorted((r.doc_id, r.size) for r in got if r.doc_id is not None) == sorted(r for r in rows if r[0] is not None) and len(got) == len(rows)
    shards = [[r for r in got if r.shard == s] for s in range(8)]
    ids = [[-1 if r.doc_id is None else r.doc_id for r in x] for x in shards]
    assert all(max(a) <= min(b) for a, b in zip(ids, ids[1:]))
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in shards)
    sizes = [sum(r.size for r in x) for x in shards]
    assert max(sizes) - min(sizes) <= 2 * 50


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for centre in rng.normal(size=(150, 24)):
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), int(rng.integers(0, 2)), (centre + rng.normal(size=24) * rng.choice([0, 0.15, 0.3])).tolist()))
    odd = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(1000 + i, 1, v) for i, v in enumerate(odd)] + [(2000, None, rows[0][2]), (2001, 1, [1.0, 2.0]), (2002, 1, [1e-300] * 24), (2003, 1, [1e200] * 24)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), leaf=60).collect()}
    assert len(got) == len(rows)

    def usable(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def linked(i, j):
        (_, a, u), (_, b, v) = rows[i], rows[j]
        if a is None or a != b or not usable(u) or not usable(v) or len(u) != len(v):
            return False
        u, v = np.array(u) / max(map(abs, u)), np.array(v) / max(map(abs, v))
        return u @ v / math.sqrt(u @ u) / math.sqrt(v @ v) >= 0.93

    true = {r[0]: sum(linked(i, j) for j in range(len(rows)) if i != j) for i, r in enumerate(rows)}
    assert all(got[i].n_links <= true[i] for i in true)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(true.values()) > 100
    reach = components([r[0] for r in rows], linked)
    assert sum(got[i].component_id == reach[i] for i in reach) >= 0.95 * len(reach)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("length", [64, 384, 1024])
def test_leaves_keep_links_together_at_any_vector_length(spark, length):
    rng = np.random.default_rng(length)
    one = rng.normal(size=(2_000, length))
    # The partner of each vector has a cosine of about 0.94.
    near = one + rng.normal(size=one.shape) * 0.363
    # Nine in ten vectors have the same label, so its leaves are much fuller than those of the other.
    rows = [(i, 1, int(i % 2_000 % 10 == 0), v.tolist()) for i, v in enumerate(np.concatenate([one, near]))]
    df = spark.createDataFrame(rows, "key long, copies long, label int, vector array<double>").repartition(4)
    got = {r.key: (r.label, set(r.leaves)) for r in place_in_leaves(df, 0.93, trees=6, leaf=50).select("key", "label", "leaves").collect()}
    assert len(got) == len(rows)
    assert sum(bool(got[i][1] & got[i + 2_000][1]) for i in range(2_000)) >= 0.9 * 2_000
    assert sum(len(leaves) for _, leaves in got.values()) / len(rows) / 6 < 8
    filled = Counter((label, leaf) for label, leaves in got.values() for leaf in leaves)
    assert max(filled.values()) <= 4 * 50

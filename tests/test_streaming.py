"""Streaming jobs agree with the batch operators, with late rows and a restart part-way."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.operators import delay, facts, sellers
from tardy.streaming import streams
from tests import builders as b
from tests.compare import assert_same_rows

_STAMP = [time.time() - 10_000]


def _write_chunk(df: DataFrame, folder: str, k: int) -> None:
    """Write one chunk as a single Parquet file with a later modification time than the previous one."""
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder + "_staging", f"c{k}")
    df.coalesce(1).write.parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    target = os.path.join(folder, f"chunk-{k:03d}.parquet")
    os.replace(os.path.join(tmp, part), target)
    _STAMP[0] += 10
    os.utime(target, (_STAMP[0], _STAMP[0]))


def _tables(spark):
    o = b.orders(
        spark,
        [b.delayed_by("o1", 2), b.delayed_by("o2", -1), b.delayed_by("o3", None), b.delayed_by("o4", 9), b.delayed_by("o5", 0)],
    )
    i = b.items(
        spark,
        [("o1", "p1", "s1", 10.0), ("o1", "p2", "s2", 20.0), ("o2", "p1", "s1", 5.0), ("o4", "p3", "s2", 7.0), ("o4", "p3", "s2", 7.0)],
    )
    r = b.reviews(spark, [("o1", 2), ("o1", 3), ("o2", 5), ("o4", 1), ("o9", 4)])
    p = b.payments(spark, [("o1", 30.0), ("o1", 70.0), ("o2", 5.0), ("o3", 9.0), ("o4", 14.0)])
    return o, i, r, p


def _chunks(df: DataFrame, cut_key: str, late: str) -> tuple[DataFrame, DataFrame]:
    """Split rows in two; the rows of order ``late`` arrive in the second chunk."""
    first = df.where((df.order_id != late) & (df.order_id <= cut_key))
    second = df.exceptAll(first)
    return first, second


def test_order_fact_stream_resumes_and_matches_batch(spark, scratch):
    o, i, _, _ = _tables(spark)
    shoppers = b.shoppers(spark, ["c_o1", "c_o2"])
    folders = {name: os.path.join(scratch, name) for name in ("orders", "items")}
    o1, o2 = _chunks(o, "o3", late="o1")
    i1, i2 = _chunks(i, "o2", late="o4")
    _write_chunk(o1, folders["orders"], 0)
    _write_chunk(i1, folders["items"], 0)
    out, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")

    def run():
        q = streams.start_order_facts(spark, folders["orders"], folders["items"], shoppers, out, ckpt, o.schema, i.schema)
        q.awaitTermination()

    run()
    _write_chunk(o2, folders["orders"], 1)
    _write_chunk(i2, folders["items"], 1)
    run()
    expected = [tuple(r) for r in facts.order_facts(o, shoppers, i).collect()]
    assert_same_rows(streams.read_order_facts(spark, out), expected)


def test_delay_and_seller_streams_match_batch(spark, scratch):
    tables = dict(zip(("shop_orders", "order_items", "order_reviews", "order_payments"), _tables(spark)))
    paths = {}
    for name, df in tables.items():
        first, second = _chunks(df, "o2", late="o1")
        paths[name] = os.path.join(scratch, name)
        _write_chunk(second, paths[name], 0)
        _write_chunk(first, paths[name], 1)
    schemas = {name: df.schema for name, df in tables.items()}
    out_delay, out_seller = os.path.join(scratch, "delay"), os.path.join(scratch, "seller")
    streams.start_delay_impact(spark, paths, schemas, out_delay, os.path.join(scratch, "c1")).awaitTermination()
    streams.start_seller_scorecard(spark, paths, schemas, out_seller, os.path.join(scratch, "c2")).awaitTermination()
    o, i, r, p = (tables[n] for n in ("shop_orders", "order_items", "order_reviews", "order_payments"))
    assert_same_rows(spark.read.parquet(out_delay), [tuple(x) for x in delay.delay_impact(o, i, r, p).collect()])
    assert_same_rows(spark.read.parquet(out_seller), [tuple(x) for x in sellers.seller_scorecard(o, i, r, p).collect()])


def test_null_profile_stream(spark, scratch):
    df = spark.createDataFrame([("a", None), (None, 1), ("c", 2)], "s string, n bigint")
    folder = os.path.join(scratch, "t")
    _write_chunk(df.limit(1), folder, 0)
    _write_chunk(df.exceptAll(df.limit(1)), folder, 1)
    q = streams.start_null_profile(spark, "t", folder, df.schema, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    rows = {r.column_name: (r.null_count, r.null_pct) for r in streams.read_null_profile(spark, os.path.join(scratch, "out"), ["t"]).collect()}
    assert rows["s"][0] == 1 and rows["n"][0] == 1


def test_incremental_delay_summary_matches_batch_across_restarts(spark, scratch):
    from tardy.streaming import incremental

    tables = dict(zip(("shop_orders", "order_items", "order_reviews", "order_payments"), _tables(spark)))
    paths = {name: os.path.join(scratch, name) for name in tables}
    halves = {name: _chunks(df, "o2", late="o1") for name, df in tables.items()}
    for name, (first, _) in halves.items():
        _write_chunk(first, paths[name], 0)
    schemas = {name: df.schema for name, df in tables.items()}
    out, ckpt = os.path.join(scratch, "impact"), os.path.join(scratch, "ck")
    incremental.start_incremental_delay_impact(spark, paths, schemas, out, ckpt).awaitTermination()
    for name, (_, second) in halves.items():
        _write_chunk(second, paths[name], 1)
    incremental.start_incremental_delay_impact(spark, paths, schemas, out, ckpt).awaitTermination()
    o, i, r, p = (tables[n] for n in ("shop_orders", "order_items", "order_reviews", "order_payments"))
    assert_same_rows(spark.read.parquet(out), [tuple(x) for x in delay.delay_impact(o, i, r, p).collect()])


def test_incremental_seller_scorecard_matches_batch_across_restarts(spark, scratch):
    from tardy.streaming import incremental

    tables = dict(zip(("shop_orders", "order_items", "order_reviews", "order_payments"), _tables(spark)))
    paths = {name: os.path.join(scratch, name) for name in tables}
    halves = {name: _chunks(df, "o2", late="o1") for name, df in tables.items()}
    for name, (first, _) in halves.items():
        _write_chunk(first, paths[name], 0)
    schemas = {name: df.schema for name, df in tables.items()}
    out, ckpt = os.path.join(scratch, "sellers"), os.path.join(scratch, "ck")
    incremental.start_incremental_seller_scorecard(spark, paths, schemas, out, ckpt).awaitTermination()
    for name, (_, second) in halves.items():
        _write_chunk(second, paths[name], 1)
    incremental.start_incremental_seller_scorecard(spark, paths, schemas, out, ckpt).awaitTermination()
    o, i, r, p = (tables[n] for n in ("shop_orders", "order_items", "order_reviews", "order_payments"))
    assert_same_rows(spark.read.parquet(out), [tuple(x) for x in sellers.seller_scorecard(o, i, r, p).collect()])


def test_incremental_streams_need_no_state_per_order_and_merge_their_counters(spark, scratch, monkeypatch):
    from tardy.streaming import incremental

    monkeypatch.setattr(incremental, "MERGE_EVERY", 2)
    tables = dict(zip(("shop_orders", "order_items", "order_reviews", "order_payments"), _tables(spark)))
    # The rows of each order arrive spread over four batches, reviews and payments partly before the order.
    for shift, (name, df) in enumerate(tables.items()):
        for k in range(4):
            _write_chunk(df.where((F.substring("order_id", 2, 1).cast("int") + shift) % 4 == k), os.path.join(scratch, name), k)
    paths = {name: os.path.join(scratch, name) for name in tables}
    schemas = {name: df.schema for name, df in tables.items()}
    inputs = [tables[n] for n in ("shop_orders", "order_items", "order_reviews", "order_payments")]
    for start, expected in (
        (incremental.start_incremental_delay_impact, delay.delay_impact(*inputs)),
        (incremental.start_incremental_seller_scorecard, sellers.seller_scorecard(*inputs)),
    ):
        out = os.path.join(scratch, start.__name__)
        query = start(spark, paths, schemas, out, out + "_ck", max_files_per_trigger=1)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        assert {"merged=1", "merged=3"} <= set(os.listdir(out + "_orders"))
        assert_same_rows(spark.read.parquet(out), [tuple(x) for x in expected.collect()])


def test_seller_changes_deal_out_each_counter_once(spark, scratch, capsys, monkeypatch):
    from tardy.streaming import incremental

    monkeypatch.setattr(incremental, "SMALL_BATCH", 0)
    rows = incremental.tagged_rows(*_tables(spark))
    first, second = rows.where("kind != 'review'"), rows.where("kind = 'review'")
    keys = ["order_id", "seller_id"]
    incremental.seller_changes(incremental._counted_so_far(first, keys, scratch, 0), 0)
    changes = incremental.seller_changes(incremental._counted_so_far(second, keys, scratch, 1), 1)
    changes.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    # An order whose review is new leaves the old counts and enters the new ones.
    assert {r.d_pairs for r in changes.collect()} == {-1, 1}

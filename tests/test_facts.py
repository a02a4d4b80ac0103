"""Order facts: whole-day durations, delay flags, joins and fan-out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tardy.operators import facts
from tests import builders as b


def test_whole_days_are_floored_elapsed_time(spark):
    o = b.orders(
        spark,
        [
            ("o1", "2023-01-01 23:00:00", "2023-01-02 01:00:00", "2023-01-03 00:00:00"),
            ("o2", "2023-01-01 12:00:00", "2023-01-01 11:00:00", "2023-01-03 00:00:00"),
        ],
    )
    got = {r.order_id: r.delivery_days for r in facts.delivery_durations(o).collect()}
    assert got == {"o1": 0, "o2": -1}


def test_delay_is_a_difference_of_floored_durations(spark):
    o = b.orders(spark, [("o1", "2023-01-01 10:00:00", "2023-01-08 11:00:00", "2023-01-08 00:00:00")])
    row = facts.delay_flags(o).first()
    assert row.delivery_delay_days == 1
    assert row.is_delayed is True and row.is_early is False


def test_order_facts_count_whole_days(spark):
    # Delivered after 17 days and 10 hours against 10 days and 15 hours, and after 1 day against 13.
    late = ("late", "2021-05-03 08:15:00", "2021-05-20 19:00:00", "2021-05-14 00:00:00", "2021-05-03 20:00:00")
    early = ("early", "2021-05-07 22:00:00", "2021-05-09 09:00:00", "2021-05-21 00:00:00", "2021-05-09 21:00:00")
    i = b.items(spark, [("late", "rake", "shop", 80.0), ("early", "drum", "stall", 35.0)])
    facts_of = facts.order_facts(b.orders(spark, [late, early]), b.shoppers(spark, ["c_late", "c_early"]), i)
    rows = {r.order_id: r for r in facts_of.collect()}
    days = lambda r: (r.order_approval_delay, r.delivery_days, r.estimated_delivery_days, r.delivery_delay_days, r.is_delayed, r.is_early)
    assert days(rows["late"]) == (0, 17, 10, 7, True, False)
    assert days(rows["early"]) == (1, 1, 13, -12, False, True)
    assert rows["late"].customer_city == "some city"


def test_missing_or_bad_delivery_gives_null_delay_and_false_flags(spark):
    # Impossible and malformed delivery texts, made up for the test.
    o = b.orders(
        spark,
        [
            ("o1", b.day(1), None, b.day(11)),
            ("o2", b.day(1), "2023-02-30 10:00:00", b.day(11)),
            ("o3", b.day(1), "n/a", b.day(11)),
            ("o4", b.day(1), "2023-01-12T10:00:00", b.day(11)),
        ],
    )
    rows = {r.order_id: r for r in facts.delay_flags(o).collect()}
    for oid in ("o1", "o2", "o3"):
        assert rows[oid].delivery_delay_days is None
        assert rows[oid].is_delayed is False and rows[oid].is_early is False
    assert rows["o4"].delivery_delay_days == 1


def test_order_without_lines_keeps_one_row_and_repeated_lines_repeat(spark):
    o = b.orders(spark, [b.delayed_by("o1", 0), b.delayed_by("o2", 0)])
    i = b.items(spark, [("o1", "p1", "s1", 10.0), ("o1", "p1", "s1", 10.0)])
    f = facts.order_facts(o, b.shoppers(spark, []), i)
    counts = {r.order_id: r["count"] for r in f.groupBy("order_id").count().collect()}
    assert counts == {"o1": 2, "o2": 1}
    lone = f.where(F.col("order_id") == "o2").first()
    assert lone.product_id is None and lone.customer_unique_id is None


def test_fan_out_is_kept(spark):
    o = b.orders(spark, [b.delayed_by("o1", 0)])
    i = b.items(spark, [("o1", "p1", "s1", 10.0), ("o1", "p2", "s1", 10.0)])
    r = b.reviews(spark, [("o1", 5), ("o1", 4)])
    p = b.payments(spark, [("o1", 30.0), ("o1", 70.0)])
    wide = facts.order_review_revenue(facts.order_facts(o, b.shoppers(spark, []), i), r, p)
    assert wide.count() == 8
    assert wide.agg(F.sum("payment_value")).first()[0] == pytest.approx(400.0)


def test_null_keys_never_match_and_clashing_columns_fail(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y int")
    joined = {r.x: r.y for r in facts.left_join(left, right, "k").collect()}
    assert joined == {1: None, 2: 20}
    clash = spark.createDataFrame([("a", 3)], "k string, x int")
    with pytest.raises(facts.ColumnClashError, match="x"):
        facts.left_join(left, clash, "k")


def test_order_products_keeps_lines_without_products(spark):
    i = b.items(spark, [("o1", "p1", "s1", 10.0), ("o9", "p404", "s1", 5.0)])
    p = b.products(spark, [("p1", "toys")])
    rows = {r.product_id: r.product_category_name for r in facts.order_products(i, p).collect()}
    assert rows == {"p1": "toys", "p404": None}
    assert facts.order_products(i, p).columns[:3] == ["order_id", "order_item_id", "product_id"]


def test_item_revenue_adds_freight(spark):
    i = b.items(spark, [("o1", "p1", "s1", 100.0, 20.0)])
    assert facts.item_revenue(i).first().item_revenue == pytest.approx(120.0)


def test_whole_days_do_not_depend_on_the_session_time_zone(spark):
    o = b.orders(
        spark,
        [
            ("o1", "2023-03-25 23:30:00", "2023-03-27 00:10:00", "2023-03-26 00:00:00"),
            ("o2", "2023-10-28 22:00:00", "2023-10-29 21:00:00", "2023-10-30 00:00:00"),
        ],
    )
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Europe/London", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted((r.order_id, r.delivery_days) for r in facts.delivery_durations(o).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == [("o1", 1), ("o2", 0)]
    assert results[1] == results[0] and results[2] == results[0]


def test_days_over_a_clock_change_and_text_with_a_line_break(spark):
    from pyspark.sql import functions as F

    from tardy.functions import parse_timestamp, whole_days

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2018-11-01 11:30:00", "2018-11-04 12:00:00")], "a string, b string")
        row = df.select(whole_days(parse_timestamp("a"), parse_timestamp("b")).alias("d"), parse_timestamp(F.concat("a", F.lit("\n"))).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.d, row.t) == (3, None)

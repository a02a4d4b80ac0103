from datetime import date

import pytest
from pyspark.sql import functions as F

from tardy.operators.seller_lateness import late_delivery_cause, late_review_effect, seller_risk_history
from tests import builders
from tests.builders import day, delayed_by


def test_risk_history_slides_over_three_calendar_months(spark):
    order = lambda name, month, late: (name, f"2023-{month:02d}-01 00:00:00", f"2023-{month:02d}-{20 if late else 5} 00:00:00", f"2023-{month:02d}-10 00:00:00")
    orders = builders.orders(spark, [order("a", 1, True), order("b", 2, False), order("c", 4, False), order("d", 9, False), ("e", "n/a", None, day(1))])
    items = builders.items(spark, [(o, "p", "s", 1.0) for o in "abcdeza"] + [("a", "p", "t", 1.0)])
    got = sorted(tuple(r) for r in seller_risk_history(orders, items).collect())
    high, low = "High Risk", "Low Risk"
    assert got == [
        ("s", date(2023, 1, 1), 1, 1, 100.0, high, None),
        ("s", date(2023, 2, 1), 2, 1, 50.0, high, high),
        ("s", date(2023, 4, 1), 2, 0, 0.0, low, high),
        ("s", date(2023, 9, 1), 1, 0, 0.0, low, low),
        ("t", date(2023, 1, 1), 1, 1, 100.0, high, None),
    ]


def test_each_late_order_has_one_cause(spark):
    # All four orders are late; the carrier got them on day 13, as the builder sets both delivery times alike.
    orders = builders.orders(spark, [delayed_by(o, 2) for o in "abcd"] + [delayed_by("e", 0)])
    rows = [("a", "s", day(12)), ("a", "s", day(14)), ("b", "s", day(13)), ("b", "t", day(12)), ("c", "s", day(11)), ("c", "s", day(11)), ("d", "s", "n/a"), ("e", "s", day(1)), ("x", "u", day(1))]
    items = builders.items(spark, [(o, "p", s, 1.0) for o, s, _ in rows]).drop("shipping_limit_date")
    limits = spark.createDataFrame([(o, s, i, limit) for i, (o, s, limit) in enumerate(rows)], "order_id string, seller_id string, n int, shipping_limit_date string")
    items = items.dropDuplicates(["order_id", "seller_id"]).join(limits.drop("n"), ["order_id", "seller_id"])
    got = {r.seller_id: tuple(r)[1:] for r in late_delivery_cause(orders, items).collect()}
    assert got == {"s": (5, 4, 1, 2, 1, pytest.approx(100 / 3)), "t": (1, 1, 1, 0, 0, 100.0), "u": (1, 0, 0, 0, 0, None)}


def test_lateness_is_compared_within_sellers(spark):
    orders = builders.orders(spark, [delayed_by("a", 1), delayed_by("b", 0), delayed_by("c", -1), delayed_by("d", 5), delayed_by("e", None)])
    items = builders.items(spark, [("a", "p", "s", 1.0), ("b", "p", "s", 1.0), ("b", "p", "s", 1.0), ("c", "p", "s", 1.0), ("d", "p", "always late", 1.0), ("e", "p", "s", 1.0)])
    reviews = builders.reviews(spark, [("a", 2), ("a", 3), ("b", 5), ("c", 4), ("d", 1), ("e", 1)])
    (row,) = late_review_effect(orders, items, reviews.union(reviews)).collect()
    # Seller s: 2.5 late against 4.5. All: (2.5 + 1) / 2 late against 4.5.
    assert tuple(row) == (4, 2, 1, pytest.approx(-2.75), pytest.approx(-2.0))
    (none,) = late_review_effect(orders, items.limit(0), reviews).collect()
    assert tuple(none) == (0, 0, 0, None, None)

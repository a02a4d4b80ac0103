"""Delay impact by flag and by lateness bucket."""

from __future__ import annotations

import pytest

from tardy.operators import delay
from tests import builders as b


def _tables(spark, delays, scores, values):
    ids = [f"o{i}" for i in range(1, len(delays) + 1)]
    o = b.orders(spark, [b.delayed_by(oid, d) for oid, d in zip(ids, delays)])
    i = b.items(spark, [(oid, "p1", "s1", 10.0) for oid in ids])
    r = b.reviews(spark, [(oid, s) for oid, s in zip(ids, scores) if s is not None])
    p = b.payments(spark, [(oid, v) for oid, v in zip(ids, values) if v is not None])
    return o, i, r, p


def _five_orders(spark):
    return _tables(spark, [1, 12, 6, 0, -4], [4, 1, 3, 5, 4], [31.0, 75.5, 12.25, 64.0, 8.0])


def test_delay_impact_of_five_orders(spark):
    rows = {r.is_delayed: r for r in delay.delay_impact(*_five_orders(spark)).collect()}
    late, other = rows[True], rows[False]
    assert (late.avg_review_score, late.avg_revenue) == pytest.approx((8 / 3, 118.75 / 3))
    assert (late.total_revenue, late.total_order) == (118.75, 3)
    assert (other.avg_review_score, other.avg_revenue, other.total_revenue, other.total_order) == (4.5, 36.0, 72.0, 2)


def test_empty_bucket_is_a_row(spark):
    rows = [tuple(r) for r in delay.delay_bucket_impact(*_five_orders(spark)).collect()]
    assert rows == [
        ("On Time", 4.5, 36.0, 72.0, 2),
        ("1-3 Days", 4.0, 31.0, 31.0, 1),
        ("4-7 Days", 3.0, 12.25, 12.25, 1),
        ("8-30 Days", 1.0, 75.5, 75.5, 1),
        ("30+ Days", None, None, 0.0, 0),
    ]


def test_bucket_edges_are_right_closed(spark):
    delays = [-100, -99, 0, 3, 7, 30, 31]
    o = b.orders(spark, [b.delayed_by(f"o{d}", d) for d in delays])
    got = {r.delivery_delay_days: r.delay_bucket for r in delay.delay_buckets(o).collect()}
    assert got == {
        -100: None,
        -99: "On Time",
        0: "On Time",
        3: "1-3 Days",
        7: "4-7 Days",
        30: "8-30 Days",
        31: "30+ Days",
    }


def test_only_on_time_orders_give_five_rows(spark):
    tables = _tables(spark, [-1, -3], [5, 4], [10.0, 20.0])
    rows = delay.delay_bucket_impact(*tables).collect()
    assert len(rows) == 5
    assert sum(r.total_order for r in rows) == 2
    assert [r.total_order for r in rows[1:]] == [0, 0, 0, 0]


def test_undelivered_order_is_not_delayed_and_has_no_bucket(spark):
    tables = _tables(spark, [None, 3], [1, 2], [10.0, 20.0])
    impact = {r.is_delayed: r.total_order for r in delay.delay_impact(*tables).collect()}
    assert impact == {False: 1, True: 1}
    buckets = {r.delay_bucket: r.total_order for r in delay.delay_bucket_impact(*tables).collect()}
    assert sum(buckets.values()) == 1


def test_fan_out_weights_revenue_and_orders(spark):
    o = b.orders(spark, [b.delayed_by("o1", 1)])
    i = b.items(spark, [("o1", "p1", "s1", 1.0), ("o1", "p2", "s1", 1.0)])
    r = b.reviews(spark, [("o1", 5), ("o1", 3)])
    p = b.payments(spark, [("o1", 30.0), ("o1", 70.0)])
    row = delay.delay_impact(o, i, r, p).first()
    assert row.total_revenue == pytest.approx(400.0)
    assert row.total_order == 1
    assert row.avg_revenue == pytest.approx(50.0)
    assert row.avg_review_score == pytest.approx(4.0)


def test_order_without_payment_sums_to_zero(spark):
    tables = _tables(spark, [1], [3], [None])
    row = delay.delay_impact(*tables).first()
    assert row.total_revenue == 0.0 and row.avg_revenue is None


def test_labels(spark):
    tables = _tables(spark, [2, -2], [2, 5], [100.0, 150.0])
    labels = {r.is_delayed: r.delivery_status for r in delay.delay_labels(delay.delay_impact(*tables)).collect()}
    assert labels == {True: "Delayed Delivery", False: "On-Time Delivery"}


def test_review_delay_fit_matches_numpy(spark):
    import numpy as np

    delays = [-5, -2, 0, 1, 4, 9, 12]
    scores = [5, 5, 4, 4, 3, 2, 1]
    tables = _tables(spark, delays, scores, [10.0] * len(delays))
    row = delay.review_delay_fit(*tables).first()
    slope, intercept = np.polyfit(delays, scores, 1)
    r2 = np.corrcoef(delays, scores)[0, 1] ** 2
    assert row.n_rows == len(delays)
    assert row.slope == pytest.approx(slope)
    assert row.intercept == pytest.approx(intercept)
    assert row.r_squared == pytest.approx(r2)


def test_review_delay_fit_is_null_without_delay_variance(spark):
    tables = _tables(spark, [2, 2], [1, 5], [1.0, 1.0])
    row = delay.review_delay_fit(*tables).first()
    assert row.n_rows == 2 and row.slope is None and row.r_squared is None


def test_first_delivery_decides_the_group_of_a_person(spark):
    """One person's first order never arrives and the second is late; another never gets a delivery."""
    late, on_time, never = (b.day(20), b.day(10)), (b.day(9), b.day(10)), (None, b.day(10))
    rows = [("o1", b.day(1), *never), ("o2", b.day(2), *late), ("o3", b.day(1), *never), ("o4", b.day(1), *on_time)]
    people = [("c_o1", "ann"), ("c_o2", "ann"), ("c_o3", "bob"), ("c_o4", "eve")]
    shoppers = spark.createDataFrame([(c, u, 1, "x", "SP") for c, u in people], b.SHOPPERS_SCHEMA)
    found = delay.repeat_purchase_after_late(b.orders(spark, rows), shoppers).collect()
    assert {tuple(r) for r in found} == {(True, 1, 1, 1.0), (None, 1, 0, 0.0), (False, 1, 0, 0.0)}

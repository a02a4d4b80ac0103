"""Report tables: top-k, histogram, density, long form, guides and stack offsets."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardy.operators import quality, reports, sellers
from tests import builders as b


def _card(spark, values: list[float]):
    rows = [(f"s{k:02d}", v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "seller_id string, percentage_late_deliveries double").withColumn(
        "total_orders", F.lit(1).cast("bigint")
    )


def test_top_risky_sellers_break_ties_by_id(spark):
    card = _card(spark, [50.0, 90.0, 90.0, 10.0] + [1.0] * 10)
    rows = reports.top_risky_sellers(card).collect()
    assert [r.seller_id for r in rows[:3]] == ["s01", "s02", "s00"]
    assert [r.rank for r in rows] == list(range(1, 11))


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    values = [0.0, 10.0, 50.0, 99.9, 100.0]
    rows = reports.seller_late_histogram(_card(spark, values)).collect()
    assert len(rows) == 25 and sum(r.seller_count for r in rows) == 5
    assert rows[-1].seller_count == 2 and rows[0].seller_count == 1
    assert rows[0].bin_start == 0.0 and rows[-1].bin_end == pytest.approx(100.0)
    assert {r.high_risk_marker for r in rows} == {20.0}


def test_histogram_of_constant_values_is_widened(spark):
    rows = reports.seller_late_histogram(_card(spark, [40.0, 40.0])).collect()
    assert rows[0].bin_start == 39.5 and rows[-1].bin_end == pytest.approx(40.5)
    assert sum(r.seller_count for r in rows) == 2
    assert reports.seller_late_density(_card(spark, [40.0, 40.0])).count() == 0


def test_histogram_bins_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.uniform(0, 100, 200), 3))
    counts, _ = np.histogram(values, bins=25)
    rows = reports.seller_late_histogram(_card(spark, [float(v) for v in values])).collect()
    assert [r.seller_count for r in rows] == list(counts)


def test_density_matches_a_direct_sum(spark):
    values = [0.0, 5.0, 5.0, 20.0, 33.3, 70.0]
    rows = reports.seller_late_density(_card(spark, values)).collect()
    assert len(rows) == 200
    x = np.array(values)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    width = (x.max() - x.min()) / 25
    dens = n * width * np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r.x for r in rows] == pytest.approx(list(grid))
    assert [r.density for r in rows] == pytest.approx(list(dens))


def test_seller_at_25_percent_is_medium_though_past_the_marker(spark):
    ids = [f"o{k}" for k in range(4)]
    o = b.orders(spark, [b.delayed_by(oid, 3 if k == 0 else -1) for k, oid in enumerate(ids)])
    i = b.items(spark, [(oid, "p1", "s1", 1.0) for oid in ids])
    card = sellers.seller_scorecard(o, i, b.reviews(spark, []), b.payments(spark, []))
    assert card.first().seller_risk == "Medium Risk"
    hist = reports.seller_late_histogram(card).collect()
    assert hist[0].high_risk_marker == 20.0


def test_long_form_keeps_nulls(spark):
    norm = spark.createDataFrame(
        [("Low Risk", 1.0, None, 0.5)], "seller_risk string, revenue_norm double, review_score_norm double, delay_rate_norm double"
    )
    rows = {(r.seller_risk, r.metric): r.value for r in reports.seller_risk_long(norm).collect()}
    assert rows == {("Low Risk", "Revenue"): 1.0, ("Low Risk", "Review Score"): None, ("Low Risk", "Delay Rate"): 0.5}


def test_stack_offsets_accumulate_in_segment_order(spark):
    cats = spark.createDataFrame(
        [("toys", 10.0, 0.1, 0.2, 0.3, 0.4)],
        "product_category_name string, total_category_revenue double, star_share double, risky_share double, "
        "opportunity_share double, low_value_share double",
    )
    rows = reports.segment_stack_offsets(cats).collect()
    assert [r.segment for r in rows] == ["Star", "Risky", "Opportunity", "Low Value"]
    assert [r.stack_start for r in rows] == pytest.approx([0.0, 0.1, 0.3, 0.6])


def test_mean_guides(spark):
    seg = spark.createDataFrame(
        [("p1", 10.0, 4.0, 1), ("p2", 30.0, None, 2)],
        "product_id string, total_revenue double, average_review_score double, total_sales bigint",
    )
    rows = reports.product_revenue_vs_review(seg).collect()
    assert {r.revenue_guide for r in rows} == {20.0} and {r.review_guide for r in rows} == {4.0}


def test_order_checks(spark):
    o = b.orders(spark, [b.delayed_by("o1", 2), b.delayed_by("o2", -1), b.delayed_by("o3", None)])
    o = o.union(b.orders(spark, [("o4", b.day(5), b.day(4), b.day(9))]))
    i = b.items(spark, [("o1", "p1", "s1", 1.0), ("o1", "p2", "s2", 1.0), ("o2", "p1", "s1", 1.0), ("o2", "p1", "s1", 1.0)])
    lines = quality.order_line_summary(o, i)
    check = quality.order_fact_checks(lines).first()
    assert (check.number_of_rows, check.unique_orders, check.multiseller_orders) == (6, 4, 1)
    assert check.delayed_orders_percentage == round(100 * 2 / 6, 2)
    assert quality.negative_delivery_check(lines).first().negative_delivery_rows == 1
    prod = quality.order_product_checks(i).first()
    assert (prod.number_of_rows, prod.unique_order_ids, prod.unique_product_ids) == (4, 2, 2)

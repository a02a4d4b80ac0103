"""Product metrics, thresholds, segments and the category table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tardy.operators import facts, products
from tardy.operators.stats import exact_median
from tests import builders as b


def _five_products(spark):
    # Revenue 90, 70, 40, 20 and 10, so the median is 40; reviews 4, 1, 3, 5 and 2, so the mean is 3.
    lines = [("a", "rake", 80.0, 10.0, 4), ("b", "hose", 70.0, 0.0, 1), ("c", "drum", 35.0, 5.0, 3), ("d", "seed", 12.0, 8.0, 5), ("e", "flute", 9.0, 1.0, 2)]
    i = b.items(spark, [(order, product, "shop", price, freight) for order, product, price, freight, _ in lines])
    p = b.products(spark, [("rake", "garden"), ("hose", "garden"), ("seed", "garden"), ("drum", "music"), ("flute", "music")])
    return i, p, b.reviews(spark, [(line[0], line[4]) for line in lines])


def test_thresholds_and_segments_of_five_products(spark):
    i, p, r = _five_products(spark)
    t = products.segment_thresholds(products.product_metrics(products.line_review_rows(i, r))).first()
    assert (t.revenue_threshold, t.review_threshold) == (40.0, 3.0)
    seg = {row.product_id: row.product_segment for row in products.build_product_segments(i, p, r).collect()}
    assert seg == {
        "rake": "High Revenue & High Review",
        "drum": "High Revenue & High Review",
        "hose": "High Revenue but Low Review",
        "seed": "Low Revenue but High Review",
        "flute": "Low Revenue & Low Review",
    }


def test_category_table_of_five_products(spark):
    table = products.category_analysis(products.category_measures(products.build_product_segments(*_five_products(spark))))
    rows = {row.product_category_name: row for row in table.collect()}
    measures = lambda r: (r.total_category_revenue, r.revenue_share, r.revenue_per_sale)
    shares = lambda r: (r.star_share, r.risky_share, r.opportunity_share, r.low_value_share, r.risky_product_pct, r.star_product_pct)
    assert measures(rows["garden"]) == pytest.approx((180.0, 18 / 23, 60.0))
    assert shares(rows["garden"]) == pytest.approx((1 / 3, 1 / 3, 1 / 3, 0.0, 0.0, 1 / 3))
    assert measures(rows["music"]) == pytest.approx((50.0, 5 / 23, 25.0))
    assert shares(rows["music"]) == pytest.approx((0.5, 0.0, 0.0, 0.5, 0.5, 0.5))


def test_revenue_includes_freight_and_second_review_doubles_it(spark):
    i = b.items(spark, [("o1", "p1", "s1", 100.0, 20.0)])
    r = b.reviews(spark, [("o1", 5), ("o1", 3)])
    row = products.product_metrics(products.line_review_rows(i, r)).first()
    assert row.total_revenue == pytest.approx(240.0)
    assert row.total_sales == 2 and row.average_review_score == 4.0 and row.average_price == 100.0


def test_unreviewed_product_is_low_review_and_uncategorised_is_left_out(spark):
    i = b.items(spark, [("o1", "p1", "s1", 10.0), ("o2", "p2", "s1", 10.0), ("o3", "p3", "s1", 10.0)])
    p = b.products(spark, [("p1", "toys"), ("p2", None), ("p3", "toys")])
    r = b.reviews(spark, [("o1", 5), ("o2", 1)])
    seg = products.build_product_segments(i, p, r)
    rows = {row.product_id: row.product_segment for row in seg.collect()}
    assert rows["p3"].endswith("Low Review")
    cats = [row.product_category_name for row in products.category_measures(seg).collect()]
    assert cats == ["toys"]


def test_first_seen_price_does_not_depend_on_partitioning(spark):
    i = b.items(spark, [("o2", "p1", "s1", 9.0), ("o1", "p1", "s1", 7.0), ("o1", "p1", "s1", 5.0)])
    p = b.products(spark, [("p1", "toys")])
    for parts in (1, 3):
        row = products.product_first_seen(i.repartition(parts), p).first()
        assert (row.product_category_name, row.price) == ("toys", 5.0)


def test_missing_segment_share_is_zero(spark):
    i = b.items(spark, [("o1", "p1", "s1", 10.0)])
    p = b.products(spark, [("p1", "toys")])
    r = b.reviews(spark, [("o1", 5)])
    row = products.category_measures(products.build_product_segments(i, p, r)).first()
    assert (row.star_share, row.risky_share, row.opportunity_share, row.low_value_share) == (1.0, 0.0, 0.0, 0.0)


@pytest.mark.parametrize("n, accuracy", [(1, 100_000), (2, 100_000), (1001, 100), (2000, 100), (5000, 50)])
def test_exact_median_matches_sorting(spark, n, accuracy):
    rng = random.Random(n)
    values = [float(rng.choice([rng.randrange(50), rng.uniform(0, 1e4)])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = exact_median(df, "x", accuracy=accuracy).first().median
    s = sorted(values)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert got == expected


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_median(df, "x").first().median is None


def test_weighted_product_metrics_equal_brute_force(spark):
    rng = random.Random(7)
    item_rows = [(f"o{rng.randrange(30)}", f"p{rng.randrange(6)}", "s1", float(rng.randrange(1, 50)), 1.5) for _ in range(80)]
    review_rows = [(f"o{rng.randrange(35)}", rng.randrange(1, 6)) for _ in range(40)]
    i, r = b.items(spark, item_rows), b.reviews(spark, review_rows)
    p = b.products(spark, [(f"p{k}", "toys") for k in range(6)])
    wide = facts.item_reviews(facts.order_products(i, p), r)
    brute = {
        row.product_id: row
        for row in wide.groupBy("product_id")
        .agg(
            F.sum(F.col("price") + F.col("freight_value")).alias("rev"),
            F.avg("review_score").alias("score"),
            F.count("order_id").alias("sales"),
            F.avg("price").alias("price"),
        )
        .collect()
    }
    for row in products.product_metrics(products.line_review_rows(i, r)).collect():
        ref = brute[row.product_id]
        assert row.total_revenue == pytest.approx(ref.rev)
        assert row.total_sales == ref.sales
        assert row.average_price == pytest.approx(ref.price)
        assert (row.average_review_score is None) == (ref.score is None)
        if ref.score is not None:
            assert row.average_review_score == pytest.approx(ref.score)


def test_category_totals_agree_with_the_analysis_table(spark):
    i, p, r = _five_products(spark)
    metrics = products.product_metrics(products.line_review_rows(i, r))
    totals = products.with_revenue_share(products.category_totals(products.with_category(metrics, p)))
    full = products.category_measures(products.build_product_segments(i, p, r))
    for table in (products.category_rollup, products.category_revenue_share):
        assert sorted(map(tuple, table(totals).collect())) == sorted(map(tuple, table(full).collect()))

"""Sketch-based queries meet their stated error bounds against exact answers on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tardy.plans import jobs


def test_approx_revenue_threshold_is_within_one_percent_of_rank(spark, sf001):
    metrics = jobs.product_metrics(spark, sf001)
    threshold = jobs.approx_segment_thresholds(spark, sf001).first()
    n = metrics.count()
    below = metrics.where(F.col("total_revenue") <= threshold.revenue_threshold).count()
    above = metrics.where(F.col("total_revenue") >= threshold.revenue_threshold).count()
    assert below >= 0.49 * n and above >= 0.49 * n
    exact = jobs.segment_thresholds(spark, sf001).first()
    assert abs(threshold.review_threshold - exact.review_threshold) < 1e-9


def test_approx_seller_quantiles_are_within_one_percent_of_rank(spark, sf001):
    wide = jobs.order_review_revenue(spark, sf001).where(
        F.col("seller_id").isNotNull() & F.col("delivery_delay_days").isNotNull()
    )
    approx = jobs.approx_seller_delay_spread(spark, sf001)
    checked = (
        wide.join(approx, "seller_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("delivery_delay_days") <= F.col("approx_median")).alias("le_median"),
            F.count_if(F.col("delivery_delay_days") >= F.col("approx_median")).alias("ge_median"),
            F.count_if(F.col("delivery_delay_days") <= F.col("approx_p90")).alias("le_p90"),
            F.count_if(F.col("delivery_delay_days") >= F.col("approx_p90")).alias("ge_p90"),
        )
        .collect()
    )
    assert checked
    for r in checked:
        assert r.le_median >= 0.49 * r.n and r.ge_median >= 0.49 * r.n
        assert r.le_p90 >= 0.89 * r.n and r.ge_p90 >= 0.09 * r.n
    exact = {r.seller_id: r.delay_std for r in jobs.seller_delay_spread(spark, sf001).collect()}
    for r in approx.collect():
        if exact[r.seller_id] is None:
            assert r.delay_std is None
        else:
            assert abs(r.delay_std - exact[r.seller_id]) < 1e-9 * max(1.0, exact[r.seller_id])


def test_approx_distinct_counts_are_close_and_exact_when_small(spark, sf001):
    from tardy.sources.tables import RAW_TABLES, read_table

    approx = {(r.table_name, r.column_name): r.approx_distinct for r in jobs.approx_distinct_profile(spark, sf001).collect()}
    for name in RAW_TABLES:
        df = read_table(spark, sf001, name)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
        for c in df.columns:
            got, want = approx[(name, c)], exact[c]
            if want < 10:
                assert got == want, (name, c, got, want)
            else:
                assert abs(got - want) <= 0.05 * want, (name, c, got, want)

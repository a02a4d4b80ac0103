"""Which products and categories sell well but review badly?

Product measures are defined over order lines joined to every review of
their order, so a second review doubles a line's revenue and sales.  The
lines are joined to a per-order review summary instead, with
``max(reviews, 1)`` as the line's weight; that is the same answer with
one row per line.  Segments split products at the exact median revenue
and the mean review score, where a value equal to a threshold is high and
a missing review score is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.expressions import attach_one_row, money
from tardy.operators.facts import at_least_one, order_timings, review_summary
from tardy.operators.stats import exact_median
from tardy.sources.files import materialized
from tardy.sources.tables import conform

SEGMENT_LABELS = (
    "High Revenue & High Review",
    "High Revenue but Low Review",
    "Low Revenue but High Review",
    "Low Revenue & Low Review",
)
STAR, RISKY, OPPORTUNITY, LOW_VALUE = SEGMENT_LABELS[0], SEGMENT_LABELS[1], SEGMENT_LABELS[2], SEGMENT_LABELS[3]

PRODUCT_COLUMNS = (
    "product_id",
    "total_revenue",
    "average_review_score",
    "total_sales",
    "average_price",
    "product_category_name",
    "price",
    "product_segment",
)

CATEGORY_COLUMNS = (
    "product_category_name",
    "total_category_revenue",
    "average_review_score",
    "total_sales",
    "total_products",
    "revenue_share",
    "revenue_per_sale",
    "star_share",
    "risky_share",
    "low_value_share",
    "opportunity_share",
    "risky_product_pct",
    "star_product_pct",
)


def line_review_rows(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (order, product): the lines' counts and sums, with the order's review summary.

    Lines are pre-aggregated per order and product before the shuffle on
    ``order_id``, so an order or product holding a large share of all
    lines sends only partial aggregates through the shuffle.  Repeated
    lines stay counted: they add to ``n_lines`` and the sums.
    """
    lines = conform(items, "order_items")
    pairs = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(money("price") + money("freight_value")).alias("revenue_sum"),
        F.sum(money("price")).alias("price_sum"),
        F.count("price").alias("n_price"),
        F.min("price").alias("min_price"),
    )
    return pairs.join(review_summary(reviews), "order_id", "left")


def product_metrics(lines: DataFrame) -> DataFrame:
    """Per product: revenue, mean review, sales rows, mean price and first-seen price.

    ``lines`` comes from :func:`line_review_rows`.  ``total_revenue`` sums
    price plus freight over the fan-out rows (0 if none); ``total_sales``
    counts fan-out rows with an order id.  ``price`` is the price of the
    product's first line: smallest order id, then smallest price, which
    does not depend on row order.
    """
    weight = at_least_one("n_reviews")
    n_lines = F.col("n_lines")
    agg = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum(F.col("revenue_sum") * weight).alias("_revenue"),
            F.sum(F.col("score_sum") * n_lines).alias("_score_sum"),
            F.sum(F.col("n_scores") * n_lines).alias("_n_scores"),
            F.sum(F.when(F.col("order_id").isNotNull(), n_lines * weight).otherwise(F.lit(0))).alias("total_sales"),
            F.sum(F.col("price_sum") * weight).alias("_price_sum"),
            F.sum(F.col("n_price") * weight).alias("_n_price"),
            F.min(F.struct("order_id", "min_price")).alias("_first"),
        )
    )
    return agg.select(
        "product_id",
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.col("_score_sum").cast("double"), F.col("_n_scores")).alias("average_review_score"),
        F.col("total_sales").cast("bigint").alias("total_sales"),
        F.try_divide(F.col("_price_sum").cast("double"), F.col("_n_price")).alias("average_price"),
        F.col("_first.min_price").alias("price"),
    )


def product_first_seen(items: DataFrame, products: DataFrame) -> DataFrame:
    """One category (from the product row) and first-line price per sold product."""
    first = (
        conform(items, "order_items")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(F.struct("order_id", "price")).alias("_first"))
        .select("product_id", F.col("_first.price").alias("price"))
    )
    categories = conform(products, "products").select("product_id", "product_category_name")
    return first.join(categories, "product_id", "left").select("product_id", "product_category_name", "price")


def segment_thresholds(metrics: DataFrame) -> DataFrame:
    """The exact median of product revenue and the mean product review score."""
    median = exact_median(metrics, "total_revenue").select(F.col("median").alias("revenue_threshold"))
    mean = metrics.agg(F.avg("average_review_score").alias("review_threshold"))
    return attach_one_row(median, mean)


def approx_segment_thresholds(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Segment cut points with a sketch-based revenue median (rank error 1/accuracy)."""
    return metrics.agg(
        F.percentile_approx(F.col("total_revenue"), 0.5, accuracy).cast("double").alias("revenue_threshold"),
        F.avg("average_review_score").alias("review_threshold"),
    )


def product_segments(metrics: DataFrame, products: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The product analysis table: metrics, category, first price and segment.

    The thresholds are a one-row table broadcast to every product, so
    classification adds no shuffle.
    """
    categories = conform(products, "products").select("product_id", "product_category_name")
    rt = F.col("revenue_threshold")
    vt = F.col("review_threshold")
    high_revenue = F.coalesce(F.col("total_revenue") >= rt, F.lit(False))
    high_review = F.coalesce(F.col("average_review_score") >= vt, F.lit(False))
    segment = (
        F.when(high_revenue & high_review, F.lit(STAR))
        .when(high_revenue, F.lit(RISKY))
        .when(high_review, F.lit(OPPORTUNITY))
        .otherwise(F.lit(LOW_VALUE))
    )
    return (
        attach_one_row(metrics, thresholds.select("revenue_threshold", "review_threshold"))
        .join(categories, "product_id", "left")
        .withColumn("product_segment", segment)
        .select(*PRODUCT_COLUMNS)
    )


def build_product_segments(items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Product metrics, thresholds and segments from the raw tables."""
    metrics = materialized(product_metrics(line_review_rows(items, reviews)))
    return product_segments(metrics, products, segment_thresholds(metrics))


def risky_product_cause(orders: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each product that sells well but reviews badly, whether late delivery or the product earns the bad reviews.

    ``on_time_review_score`` is the mean over the reviews of orders known to have arrived on time.  Where it reaches
    the threshold of good reviews, the cause is ``delivery``; below it, ``product``; without such reviews, ``unclear``.
    """
    lines = materialized(line_review_rows(items, reviews))
    metrics = materialized(product_metrics(lines))
    thresholds = segment_thresholds(metrics)
    risky = product_segments(metrics, products, thresholds).where(F.col("product_segment") == RISKY)
    on_time = order_timings(orders).where("delivery_delay_days <= 0").select("order_id", F.lit(True).alias("on_time"))
    scored = lines.where("n_scores > 0").join(risky.select("product_id"), "product_id", "left_semi").join(on_time, "order_id", "left")
    rows, in_time = F.col("n_lines") * F.col("n_scores"), F.coalesce("on_time", F.lit(False))
    by_product = scored.groupBy("product_id").agg(
        F.sum(rows).alias("review_rows"),
        F.sum(F.when(in_time, rows).otherwise(0)).alias("on_time_rows"),
        F.sum(F.when(in_time, F.col("n_lines") * F.col("score_sum"))).cast("double").alias("score"),
    )
    joined = attach_one_row(risky.join(by_product, "product_id", "left"), thresholds.select("review_threshold"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    score = F.try_divide("score", "on_time_rows")
    cause = F.when(score >= F.col("review_threshold"), "delivery").when(score.isNull(), "unclear").otherwise("product")
    return joined.select(
        "product_id", "product_category_name", "total_revenue", "average_review_score", count("review_rows"), count("on_time_rows"),
        score.alias("on_time_review_score"), cause.alias("cause"),
    )


def _categorised(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("product_category_name").isNotNull())


def with_category(metrics: DataFrame, products: DataFrame) -> DataFrame:
    """Product metrics with each product's category."""
    return metrics.join(conform(products, "products").select("product_id", "product_category_name"), "product_id", "left")


def category_totals(rated: DataFrame, *more: Column) -> DataFrame:
    """Per category: revenue, mean product review, sales, products and revenue per sale, and further aggregates."""
    rolled = _categorised(rated).groupBy("product_category_name").agg(
        F.sum(F.col("total_revenue").cast("decimal(38,3)")).alias("_revenue"),
        F.avg("average_review_score").alias("average_review_score"),
        F.sum("total_sales").cast("bigint").alias("total_sales"),
        F.count(F.lit(1)).alias("total_products"),
        *more,
    )
    revenue = F.col("_revenue").cast("double")
    return rolled.withColumns(
        {"total_category_revenue": revenue, "revenue_per_sale": F.try_divide(revenue, F.col("total_sales"))}
    )


def with_revenue_share(totals: DataFrame) -> DataFrame:
    """Add each category's share of the revenue of all categories."""
    both = attach_one_row(totals, totals.agg(F.sum("_revenue").cast("double").alias("_total_revenue")))
    return both.withColumn("revenue_share", F.try_divide(F.col("total_category_revenue"), F.col("_total_revenue")))


def category_measures(segments: DataFrame) -> DataFrame:
    """Every per-category column of the category analysis table, in one aggregation."""
    seg = F.col("product_segment")
    products = F.col("total_products")
    totals = category_totals(
        segments,
        F.count_if(seg == STAR).alias("high_revenue_high_review"),
        F.count_if(seg == RISKY).alias("high_revenue_low_review"),
        F.count_if(seg == OPPORTUNITY).alias("low_revenue_high_review"),
        F.count_if(seg == LOW_VALUE).alias("low_revenue_low_review"),
    )
    return with_revenue_share(totals).select(
        "product_category_name",
        "total_category_revenue",
        "average_review_score",
        "total_sales",
        "total_products",
        "revenue_share",
        "revenue_per_sale",
        (F.col("high_revenue_high_review") / products).alias("star_share"),
        (F.col("high_revenue_low_review") / products).alias("risky_share"),
        (F.col("low_revenue_low_review") / products).alias("low_value_share"),
        (F.col("low_revenue_high_review") / products).alias("opportunity_share"),
        (F.col("low_revenue_low_review") / products).alias("risky_product_pct"),
        (F.col("high_revenue_high_review") / products).alias("star_product_pct"),
        "high_revenue_high_review",
        "high_revenue_low_review",
        "low_revenue_high_review",
        "low_revenue_low_review",
    )


def category_rollup(totals: DataFrame) -> DataFrame:
    """Per category: revenue, mean product review, sales, products, revenue per sale."""
    return totals.select(
        "product_category_name",
        "total_category_revenue",
        "average_review_score",
        "total_sales",
        "total_products",
        "revenue_per_sale",
    )


def category_revenue_share(measures: DataFrame) -> DataFrame:
    """Each category's share of the revenue of all categorised products."""
    return measures.select("product_category_name", "total_category_revenue", "revenue_share")


def category_segment_pivot(measures: DataFrame) -> DataFrame:
    """Products per category and segment, zero-filled."""
    return measures.select(
        "product_category_name",
        "high_revenue_high_review",
        "high_revenue_low_review",
        "low_revenue_high_review",
        "low_revenue_low_review",
    )


def category_segment_shares(measures: DataFrame) -> DataFrame:
    """Segment shares per category (0-1 fractions summing to 1).

    ``risky_product_pct`` counts the low revenue and low review segment,
    which the table calls ``low_value_share``; it is not ``risky_share``.
    """
    return measures.select(
        "product_category_name",
        "star_share",
        "risky_share",
        "low_value_share",
        "opportunity_share",
        "risky_product_pct",
        "star_product_pct",
    )


def category_analysis(measures: DataFrame) -> DataFrame:
    """The category analysis table."""
    return measures.select(*CATEGORY_COLUMNS)

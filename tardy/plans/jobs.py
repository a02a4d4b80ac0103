"""One job per query: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that write
tables put them below the session's shared folder
(``spark.checkpoint.dir``), in a folder named after the job, replacing
earlier output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tardy.operators import (
    audit,
    cleaning,
    delay,
    facts,
    fair_lateness,
    forecast,
    products,
    quality,
    reports,
    review_terms,
    routes,
    seller_lateness,
    sellers,
    settlement,
    zip_reference,
)
from tardy.plans import pipeline, stages
from tardy.session import job_dir
from tardy.sources.files import materialized
from tardy.sources.tables import RAW_TABLES, load_stage, read_table, read_tables

ORDER_TIME_COLUMNS = facts.ORDER_TIME_COLUMNS


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, RAW_TABLES)


# --- facts -----------------------------------------------------------------


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its shopper and lines, durations and delay flags."""
    orders, shoppers, items = _tables(spark, data_dir, "shop_orders", "shoppers", "order_items")
    return facts.order_facts(orders, shoppers, items)


def delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from purchase to approval, delivery and estimate."""
    (orders,) = _tables(spark, data_dir, "shop_orders")
    return facts.delivery_durations(orders)


def delay_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the delay in days and the late and early flags."""
    (orders,) = _tables(spark, data_dir, "shop_orders")
    return facts.delay_flags(orders)


def delay_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, its right-closed lateness bucket."""
    (orders,) = _tables(spark, data_dir, "shop_orders")
    return delay.delay_buckets(orders)


def order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product's attributes."""
    items, prods = _tables(spark, data_dir, "order_items", "products")
    return facts.order_products(items, prods)


def order_review_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide fact: order facts joined to every review and payment of the order."""
    orders, shoppers, items, reviews, payments = _tables(
        spark, data_dir, "shop_orders", "shoppers", "order_items", "order_reviews", "order_payments"
    )
    return facts.order_review_revenue(facts.order_facts(orders, shoppers, items), reviews, payments)


def item_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with product attributes, joined to every review of their order."""
    items, prods, reviews = _tables(spark, data_dir, "order_items", "products", "order_reviews")
    return facts.item_reviews(facts.order_products(items, prods), reviews)


def item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price plus freight of every order line."""
    (items,) = _tables(spark, data_dir, "order_items")
    return facts.item_revenue(items)


# --- delay -------------------------------------------------------------------


def _delay_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return _tables(spark, data_dir, "shop_orders", "order_items", "order_reviews", "order_payments")


def delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and revenue of delayed versus not delayed deliveries."""
    return delay.delay_impact(*_delay_inputs(spark, data_dir))


def delay_bucket_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and revenue per lateness bucket, all five buckets."""
    return delay.delay_bucket_impact(*_delay_inputs(spark, data_dir))


def delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay impact rows labelled for reporting."""
    return delay.delay_labels(delay.delay_impact(*_delay_inputs(spark, data_dir)))


# --- sellers -----------------------------------------------------------------


def _seller_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_order_rows(*_delay_inputs(spark, data_dir))


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_scorecard_from_pairs(_seller_pairs(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller delivery, revenue and review scorecard with a risk class."""
    return _scorecard(spark, data_dir)


def seller_delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, sample standard deviation and 90th percentile of seller delays."""
    return sellers.seller_delay_spread(_scorecard(spark, data_dir))


def seller_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's late percentage and risk band."""
    return sellers.seller_risk(_scorecard(spark, data_dir))


def seller_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers by risk band with normalised band means."""
    return sellers.seller_risk_summary(_scorecard(spark, data_dir))


def seller_risk_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three bands' means scaled by their maximum."""
    return sellers.seller_risk_normalized(sellers.seller_risk_summary(_scorecard(spark, data_dir)))


def seller_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sellers and percentage classed High Risk."""
    return sellers.seller_checks(_scorecard(spark, data_dir))


def seller_late_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk band, share of sellers against share of late fact rows."""
    return sellers.seller_late_concentration(sellers.seller_measures(_seller_pairs(spark, data_dir)))


def approx_seller_delay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seller delay median and 90th percentile in whole days, exact deviation."""
    return sellers.approx_seller_delay_spread(_seller_pairs(spark, data_dir))


def review_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of review score on delivery delay over the wide fact rows."""
    return delay.review_delay_fit(*_delay_inputs(spark, data_dir))


# --- products and categories ---------------------------------------------------


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    items, reviews = _tables(spark, data_dir, "order_items", "order_reviews")
    return products.product_metrics(products.line_review_rows(items, reviews))


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    items, prods, reviews = _tables(spark, data_dir, "order_items", "products", "order_reviews")
    return products.build_product_segments(items, prods, reviews)


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.category_measures(_segments(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: revenue, mean review, sales rows and mean price."""
    return _metrics(spark, data_dir).drop("price")


def product_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sold product: its category and the price of its first line."""
    items, prods = _tables(spark, data_dir, "order_items", "products")
    return products.product_first_seen(items, prods)


def segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median product revenue and mean product review."""
    return products.segment_thresholds(materialized(_metrics(spark, data_dir)))


def approx_segment_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment cut points with a sketch-based revenue median."""
    return products.approx_segment_thresholds(_metrics(spark, data_dir))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product analysis table with each product's segment."""
    return _segments(spark, data_dir)


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: revenue, mean review, sales, products, revenue per sale."""
    (prods,) = _tables(spark, data_dir, "products")
    rated = products.with_category(_metrics(spark, data_dir), prods)
    return products.category_rollup(products.category_totals(rated))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of categorised revenue."""
    (prods,) = _tables(spark, data_dir, "products")
    rated = products.with_category(_metrics(spark, data_dir), prods)
    return products.category_revenue_share(products.with_revenue_share(materialized(products.category_totals(rated))))


def category_segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per category and segment."""
    return products.category_segment_pivot(_categories(spark, data_dir))


def category_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shares per category."""
    return products.category_segment_shares(_categories(spark, data_dir))


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category analysis table."""
    return products.category_analysis(_categories(spark, data_dir))


# --- quality checks -------------------------------------------------------------


def _line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items = _tables(spark, data_dir, "shop_orders", "order_items")
    return quality.order_line_summary(orders, items)


def negative_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact rows delivered before purchase."""
    return quality.negative_delivery_check(_line_summary(spark, data_dir))


def order_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, orders, multi-seller orders and delayed share of the order facts."""
    return quality.order_fact_checks(_line_summary(spark, data_dir))


def order_product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct orders and distinct products of the line-product table."""
    (items,) = _tables(spark, data_dir, "order_items")
    return quality.order_product_checks(items)


# --- reports ------------------------------------------------------------------


def top_risky_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten sellers with the highest late percentage."""
    return reports.top_risky_sellers(_scorecard(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five categories with the highest revenue."""
    return reports.top_categories(_categories(spark, data_dir))


def top_category_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment shares of the ten highest-revenue categories."""
    return reports.top_category_segment_mix(_categories(spark, data_dir))


def segment_stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bar starts of the top categories' segment shares."""
    return reports.segment_stack_offsets(_categories(spark, data_dir))


def product_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per segment, most frequent first."""
    return reports.product_segment_counts(_segments(spark, data_dir))


def seller_late_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of seller late percentages in 25 bins."""
    return reports.seller_late_histogram(_scorecard(spark, data_dir))


def seller_late_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of seller late percentages on the histogram's scale."""
    return reports.seller_late_density(_scorecard(spark, data_dir))


def seller_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers per observed risk band."""
    return reports.seller_risk_counts(_scorecard(spark, data_dir))


def seller_risk_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised band measures in long form."""
    summary = sellers.seller_risk_summary(_scorecard(spark, data_dir))
    return reports.seller_risk_long(sellers.seller_risk_normalized(summary))


def seller_risk_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: late percentage, revenue, band and orders."""
    return reports.seller_risk_vs_revenue(_scorecard(spark, data_dir))


def product_revenue_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product revenue against review, with mean guides."""
    return reports.product_revenue_vs_review(_segments(spark, data_dir))


def category_revenue_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category revenue against review, with mean guides."""
    return reports.category_revenue_vs_review(_categories(spark, data_dir))


# --- cleaning and profiles --------------------------------------------------------


def _plans(tables: Mapping[str, DataFrame]) -> tuple[dict, dict]:
    profiles = cleaning.profile_tables(tables)
    plans = {name: cleaning.plan_cleaning(p) for name, p in profiles.items()}
    return profiles, plans


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percentage of every column of every raw table."""
    return cleaning.null_profile(_raw(spark, data_dir))


def auto_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns cleaning parses as timestamps, by name."""
    return cleaning.auto_timestamps(spark, _raw(spark, data_dir))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with their time columns parsed; a name the table lacks is ignored."""
    (orders,) = _tables(spark, data_dir, "shop_orders")
    parsed = cleaning.coerce_timestamps(orders, [*ORDER_TIME_COLUMNS, "order_cancelled_at"])
    return parsed.select("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS)


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed column, the non-null texts that parse to null."""
    orders, items, reviews = _tables(spark, data_dir, "shop_orders", "order_items", "order_reviews")
    return (
        cleaning.coercion_losses(orders, ORDER_TIME_COLUMNS, "shop_orders")
        .unionByName(cleaning.coercion_losses(items, ["shipping_limit_date"], "order_items"))
        .unionByName(
            cleaning.coercion_losses(reviews, ["review_creation_date", "review_answer_timestamp"], "order_reviews")
        )
    )


def detect_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns with 2 to 9 distinct values."""
    _, plans = _plans(_raw(spark, data_dir))
    return cleaning.detect_categoricals(spark, plans)


def narrow_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest logical width of every integer column."""
    return cleaning.narrow_integers(_raw(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with at least 90% missing values after parsing."""
    return cleaning.drop_sparse_columns(_raw(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the columns deciding the row filter and the rows kept."""
    tables = _raw(spark, data_dir)
    _, plans = _plans(tables)
    return cleaning.drop_incomplete_rows(tables, plans)


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and cleaned type of every column."""
    profiles, plans = _plans(_raw(spark, data_dir))
    return cleaning.type_profile(spark, profiles, plans)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types and null counts before and after cleaning, per column."""
    tables = _raw(spark, data_dir)
    profiles, plans = _plans(tables)
    return cleaning.cleaning_report(spark, tables, profiles, plans)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per column of every raw table."""
    profiles, _ = _plans(_raw(spark, data_dir))
    return cleaning.approx_distinct_profile(spark, profiles)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table cleaned in one pass."""
    (orders,) = _tables(spark, data_dir, "shop_orders")
    cleaned, _ = cleaning.clean_table(orders, "shop_orders")
    return cleaned


def clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write every raw table; one summary row per table."""
    results, _ = cleaning.clean_and_write(_raw(spark, data_dir), job_dir(spark, "clean_tables"))
    return cleaning.cleaning_summary(spark, results)


def load_stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table, checked for the columns the fact stage needs."""
    return load_stage(spark, data_dir, "shop_orders", conform_types=False)


# --- stage builds and the whole run ---------------------------------------------


def _stage_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, pipeline.STAGE_INPUTS)


def order_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact and line-product tables; return the order facts."""
    out = job_dir(spark, "order_fact_build")
    result = stages.build_order_facts(_stage_inputs(spark, data_dir), out)
    return stages.read_stage_table(spark, result, "order_fact_table")


def delay_impact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide fact and delay summaries; return the delay impact rows."""
    out = job_dir(spark, "delay_impact_build")
    result = stages.build_delay_impact(_stage_inputs(spark, data_dir), out)
    return stages.read_stage_table(spark, result, "delay_impact")


def seller_performance_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seller and band tables; return the seller scorecard."""
    out = job_dir(spark, "seller_performance_build")
    result = stages.build_seller_performance(spark, _stage_inputs(spark, data_dir), out)
    return stages.read_stage_table(spark, result, "seller_performance_table")


def product_analysis_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product and category tables; return the product table."""
    out = job_dir(spark, "product_analysis_build")
    result = stages.build_product_analysis(spark, _stage_inputs(spark, data_dir), out)
    return stages.read_stage_table(spark, result, "product_analysis_table")


def analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables and build all nine analysis tables; return the manifest."""
    manifest, _ = pipeline.run_analytics(spark, data_dir, job_dir(spark, "analytics_run"))
    return manifest


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain and return every value drawn in the charts, one row per report, item and measure."""
    _, result = pipeline.run_analytics(spark, data_dir, job_dir(spark, "report_run"))
    return stages.report_values(spark, result)


# --- order-grain trends -------------------------------------------------------------


def late_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share, delay, reviews and payments per shopper state."""
    orders, shoppers, reviews, payments = _tables(spark, data_dir, "shop_orders", "shoppers", "order_reviews", "order_payments")
    return delay.late_delivery_by_state(orders, shoppers, reviews, payments)


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share, delay, reviews and payments per purchase month."""
    orders, reviews, payments = _tables(spark, data_dir, "shop_orders", "order_reviews", "order_payments")
    return delay.monthly_delay_trend(orders, reviews, payments)


def payment_type_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share, delay, reviews and amount paid per payment type."""
    orders, reviews, payments = _tables(spark, data_dir, "shop_orders", "order_reviews", "order_payments")
    return delay.payment_type_delay_impact(orders, reviews, payments)


def seller_shopper_distance_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share, delay and reviews by seller-to-shopper distance band."""
    from tardy.operators import geography

    tables = _tables(
        spark, data_dir, "shop_orders", "order_items", "order_reviews", "order_payments", "shoppers", "sellers", "geolocation"
    )
    return geography.seller_shopper_distance_delay(*tables)


def repeat_purchase_after_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of persons ordering again after a late versus an on-time first delivery."""
    orders, shoppers = _tables(spark, data_dir, "shop_orders", "shoppers")
    return delay.repeat_purchase_after_late(orders, shoppers)


def review_answer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from review creation to answer, by review score and lateness bucket."""
    orders, reviews = _tables(spark, data_dir, "shop_orders", "order_reviews")
    return delay.review_answer_latency(orders, reviews)


# --- audits, causes and forecasts ----------------------------------------------------


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and dangling references of the raw tables; failing rows are written apart."""
    return audit.export_audit(spark, _raw(spark, data_dir), job_dir(spark, "export_audit"))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, what its lines cost against what was paid."""
    return settlement.order_settlement(*_tables(spark, data_dir, "shop_orders", "order_items", "order_payments"))


def seller_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's delivery risk over three months, month by month."""
    return seller_lateness.seller_risk_history(*_tables(spark, data_dir, "shop_orders", "order_items"))


def late_delivery_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late orders per seller by who caused them: the seller or the carrier."""
    return seller_lateness.late_delivery_cause(*_tables(spark, data_dir, "shop_orders", "order_items"))


def late_review_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What lateness costs in review score, compared within each seller."""
    return seller_lateness.late_review_effect(*_tables(spark, data_dir, "shop_orders", "order_items", "order_reviews"))


def late_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that reviews of late orders use more often than others."""
    return review_terms.late_review_terms(*_tables(spark, data_dir, "shop_orders", "order_reviews"))


def zip_reference_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one trusted point, city and state per zip prefix."""
    tables = _tables(spark, data_dir, "geolocation", "shoppers", "sellers")
    return zip_reference.build_zip_reference(*tables, job_dir(spark, "zip_reference_build"))


def late_delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each order bought from May 2018 on is to arrive late, learned from what was known before."""
    tables = _tables(spark, data_dir, "shop_orders", "order_items", "shoppers", "products", "sellers")
    return forecast.late_delivery_forecast(*tables, cutoff="2018-05-01 00:00:00")


def delivery_promise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What delivery time each route can promise, learned before May 2018 and tested on later orders."""
    tables = _tables(spark, data_dir, "shop_orders", "order_items", "shoppers", "sellers")
    return routes.delivery_promise_backtest(*tables, cutoff="2018-05-01 00:00:00")


def risky_product_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether late delivery or the product itself earns the bad reviews of products that sell well."""
    return products.risky_product_cause(*_tables(spark, data_dir, "shop_orders", "order_items", "products", "order_reviews"))


def seller_adjusted_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of each seller, adjusted for where and when it ships."""
    return fair_lateness.seller_adjusted_lateness(*_tables(spark, data_dir, "shop_orders", "order_items", "shoppers"))

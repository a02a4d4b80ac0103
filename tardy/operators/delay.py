"""Do late deliveries get worse reviews or less revenue?

The measures are defined over the rows of the review-revenue fact, where
every payment repeats once per line and review of its order and every
review once per line and payment.  They are computed here from one row
per order (:func:`tardy.operators.facts.order_summary`) with the fan-out
as integer weights, which gives the same numbers without building the
fan-out: with L = max(lines, 1), R = max(reviews, 1), P = max(payments, 1),
an order contributes L*P copies of each review and L*R copies of each
payment.  ``total_revenue`` is therefore not money received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.expressions import (
    DELAY_BUCKET_EDGES,
    DELAY_BUCKET_LABELS,
    cut,
    label_domain,
    money,
    parse_timestamp,
    sorted_small,
)
from tardy.operators.facts import at_least_one, order_summary, order_timings
from tardy.operators.stats import least_squares_line
from tardy.sources.tables import conform


def delay_buckets(orders: DataFrame) -> DataFrame:
    """Each order's delivery delay and its right-closed lateness bucket."""
    timed = order_timings(orders)
    return timed.select(
        "order_id",
        "delivery_delay_days",
        cut(F.col("delivery_delay_days"), DELAY_BUCKET_EDGES, DELAY_BUCKET_LABELS).alias("delay_bucket"),
    )


def _impact_measures() -> list:
    lines = at_least_one("n_lines")
    reviews = at_least_one("n_reviews")
    payments = at_least_one("n_payments")
    score_weight = lines * payments
    pay_weight = lines * reviews
    revenue = F.sum(F.col("paid") * pay_weight)
    return [
        F.try_divide(
            F.sum(F.col("score_sum") * score_weight).cast("double"),
            F.sum(F.col("n_scores") * score_weight),
        ).alias("avg_review_score"),
        F.try_divide(revenue.cast("double"), F.sum(F.col("n_paid") * pay_weight)).alias("avg_revenue"),
        F.coalesce(revenue.cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_order"),
    ]


def delay_impact_from_summary(summary: DataFrame) -> DataFrame:
    """Delay impact by ``is_delayed`` from per-order summaries."""
    return sorted_small(summary.groupBy("is_delayed").agg(*_impact_measures()), "is_delayed")


def delay_impact(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Reviews and revenue of delayed versus not delayed deliveries.

    One row per ``is_delayed`` value that occurs.  Undelivered orders and
    unparseable dates count as not delayed.  Means are null when there is
    nothing to average; ``total_revenue`` is 0 then.
    """
    return delay_impact_from_summary(order_summary(orders, reviews, payments, items))


def delay_bucket_impact_from_summary(summary: DataFrame) -> DataFrame:
    """The delay impact measures per lateness bucket, always five rows."""
    spark = summary.sparkSession
    bucketed = summary.withColumn(
        "delay_bucket", cut(F.col("delivery_delay_days"), DELAY_BUCKET_EDGES, DELAY_BUCKET_LABELS)
    ).where(F.col("delay_bucket").isNotNull())
    measures = bucketed.groupBy("delay_bucket").agg(*_impact_measures())
    return _over_domain(spark, measures)


def _over_domain(spark: SparkSession, measures: DataFrame) -> DataFrame:
    domain = label_domain(spark, "delay_bucket", DELAY_BUCKET_LABELS)
    return (
        F.broadcast(domain)
        .join(measures, "delay_bucket", "left")
        .select(
            "delay_bucket",
            "avg_review_score",
            "avg_revenue",
            F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
            F.coalesce(F.col("total_order"), F.lit(0)).cast("bigint").alias("total_order"),
            "delay_bucket_order",
        )
        .transform(lambda df: sorted_small(df, "delay_bucket_order"))
        .drop("delay_bucket_order")
    )


def delay_bucket_impact(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Reviews and revenue by lateness bucket; empty buckets are zero rows.

    Orders without a bucket (undelivered, unparseable dates, delay of -100
    days or less) are left out.
    """
    return delay_bucket_impact_from_summary(order_summary(orders, reviews, payments, items))


def delay_labels(impact: DataFrame) -> DataFrame:
    """Label the delay impact rows ``Delayed Delivery`` or ``On-Time Delivery``."""
    label = F.when(F.col("is_delayed"), F.lit("Delayed Delivery")).otherwise(F.lit("On-Time Delivery"))
    return impact.select(
        "is_delayed",
        label.alias("delivery_status"),
        "avg_review_score",
        "avg_revenue",
        "total_revenue",
        "total_order",
    )


def review_delay_fit_from_summary(summary: DataFrame) -> DataFrame:
    """Least-squares line of review score on delivery delay days, over fan-out rows.

    Only fact rows with both a score and a delay count; each counts once,
    so a review repeats once per line and payment of its order.  All sums
    are exact integers.
    """
    weight = at_least_one("n_lines") * at_least_one("n_payments")
    d = F.col("delivery_delay_days")
    scored = summary.where(d.isNotNull() & (F.col("n_scores") > 0))
    sums = scored.agg(
        F.sum(weight * F.col("n_scores")).alias("n"),
        F.sum(weight * F.col("n_scores") * d).alias("sx"),
        F.sum(weight * F.col("score_sum")).alias("sy"),
        F.sum(weight * F.col("n_scores") * d * d).alias("sxx"),
        F.sum(weight * F.col("score_sum") * d).alias("sxy"),
        F.sum(weight * F.col("score_sq_sum")).alias("syy"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return sums.select(
        n.alias("n_rows"),
        *least_squares_line(n, F.col("sx"), F.col("sy"), F.col("sxx"), F.col("sxy"), F.col("syy")),
    )


def review_delay_fit(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """How much each day of lateness costs in review score: slope, intercept, r-squared."""
    return review_delay_fit_from_summary(order_summary(orders, reviews, payments, items))


def _order_grain_measures() -> list:
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_delayed")).alias("late_orders"),
        (F.count_if(F.col("is_delayed")) / F.count(F.lit(1))).alias("late_share"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("n_scores")).alias("avg_review_score"),
        F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("total_payments"),
    ]


def late_delivery_by_state(orders: DataFrame, shoppers: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Where lateness concentrates: per shopper state, orders, late share, delay, reviews and payments.

    Order grain, without fan-out: each review and payment counts once.
    Orders whose shopper or state is unknown are left out.  The state
    rides through the per-order aggregation, so the order rows are
    shuffled once for the shopper join and once with reviews and payments.
    """
    states = conform(shoppers, "shoppers").select("customer_id", "customer_state")
    located = conform(orders, "shop_orders").join(states, "customer_id", "left")
    summary = order_summary(located, reviews, payments, carry={"customer_state": F.col("customer_state")})
    return (
        summary.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(*_order_grain_measures())
    )


def monthly_delay_trend(orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month: orders, late share, mean delay, mean review and payments.

    Order grain, without fan-out.  Shows whether lateness and its review
    cost change over time.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    summary = order_summary(orders, reviews, payments, carry={"purchase_month": month})
    return (
        summary.where(F.col("purchase_month").isNotNull())
        .groupBy("purchase_month")
        .agg(*_order_grain_measures())
    )


def payment_type_delay_impact(orders: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type: orders paying with it, their late share, delay, reviews and the amount paid.

    Order grain: an order counts once per payment type it uses, each
    review once, and ``total_payments`` sums only that type's payments.
    Payments are pre-aggregated per (order, type) before they meet the
    per-order summary, so a dominant type is combined map-side.
    """
    by_type = (
        conform(payments, "order_payments")
        .where(F.col("payment_type").isNotNull())
        .groupBy("order_id", "payment_type")
        .agg(F.sum(money("payment_value")).alias("type_paid"))
    )
    summary = order_summary(orders, reviews, payments).drop("paid")
    joined = by_type.join(summary, "order_id", "inner")
    return joined.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_delayed")).alias("late_orders"),
        (F.count_if(F.col("is_delayed")) / F.count(F.lit(1))).alias("late_share"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("n_scores")).alias("avg_review_score"),
        F.coalesce(F.sum("type_paid").cast("double"), F.lit(0.0)).alias("total_payments"),
    )


def repeat_purchase_after_late(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Do persons come back after a late first delivery?

    Per person (``customer_unique_id``), the first delivery is the earliest
    one, ties broken by the smaller order id.  Persons are grouped by
    whether it was late, with null for those who never got one: ``persons``,
    ``repeat_persons`` (more than one order) and ``repeat_share``.  Only
    orders with a known shopper and a parseable purchase time count.
    Everything is aggregation, so a person with very many orders is
    combined map-side rather than sorted in one task.
    """
    people = conform(shoppers, "shoppers").select("customer_id", "customer_unique_id")
    timed = order_timings(orders).where(F.col("order_purchase_timestamp").isNotNull())
    located = timed.join(people, "customer_id", "inner").where(F.col("customer_unique_id").isNotNull())
    delivered = F.col("order_delivered_customer_date")
    per_person = located.groupBy("customer_unique_id").agg(
        F.min(F.when(delivered.isNotNull(), F.struct(delivered, "order_id", "is_delayed"))).alias("_first"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    return per_person.groupBy(F.col("_first.is_delayed").alias("first_delivery_late")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("n_orders") > 1).alias("repeat_persons"),
        (F.count_if(F.col("n_orders") > 1) / F.count(F.lit(1))).alias("repeat_share"),
    )


def review_answer_latency(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Whole days from review creation to its answer, by review score and the order's lateness bucket.

    One row per (review_score, delay_bucket) that occurs among reviews of
    existing orders with a bucket and a parseable answer time: ``reviews``
    (repeated review rows count each time), ``avg_answer_days`` and the
    exact ``median_answer_days``.  Reviews are first counted per order,
    score and answer days, so an order with very many reviews sends a few
    counted rows through the join, and the median uses those counts as
    frequencies.
    """
    from tardy.functions.expressions import whole_days

    scored = conform(reviews, "order_reviews").withColumns(
        {
            "review_creation_date": parse_timestamp("review_creation_date"),
            "review_answer_timestamp": parse_timestamp("review_answer_timestamp"),
        }
    )
    counted = (
        scored.select(
            "order_id",
            "review_score",
            whole_days(F.col("review_creation_date"), F.col("review_answer_timestamp")).alias("answer_days"),
        )
        .where(F.col("answer_days").isNotNull() & F.col("review_score").isNotNull())
        .groupBy("order_id", "review_score", "answer_days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    buckets = delay_buckets(orders).where(F.col("delay_bucket").isNotNull()).select("order_id", "delay_bucket")
    joined = counted.join(buckets, "order_id", "inner")
    return joined.groupBy("review_score", "delay_bucket").agg(
        F.sum("n").alias("reviews"),
        (F.sum(F.col("answer_days") * F.col("n")) / F.sum("n")).alias("avg_answer_days"),
        F.percentile(F.col("answer_days"), F.lit(0.5), F.col("n")).alias("median_answer_days"),
    )

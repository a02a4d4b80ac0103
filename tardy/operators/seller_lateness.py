"""Lateness of sellers at the grain of one row per order and seller: over time, by cause, and what it costs in reviews.

A seller's orders are the distinct orders of its lines, so repeated lines change nothing, and an order with several
sellers counts for each.  Sellers are grouped with partial aggregation first; one that holds a large share of all
lines needs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.expressions import RISK_BAND_EDGES, RISK_BAND_LABELS, cut
from tardy.operators.facts import order_timings
from tardy.sources.tables import conform


def seller_orders(items: DataFrame, **aggregates: Column) -> DataFrame:
    """One row per order and seller, with aggregates over the seller's own lines of the order."""
    lines = conform(items, "order_items").where("order_id is not null and seller_id is not null")
    pairs = lines.groupBy("order_id", "seller_id")
    return pairs.agg(*[column.alias(name) for name, column in aggregates.items()]) if aggregates else lines.select("order_id", "seller_id").distinct()


def seller_risk_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each seller's delivery risk over three calendar months, for every month in which it had an order.

    ``orders`` and ``late_orders`` cover the month of purchase and the two before it; months without orders add
    nothing but still pass.  Undelivered orders count as not late, and orders without a readable purchase time
    are left out.  ``previous_risk`` is the risk of the seller's preceding row, however long ago.
    """
    dated = order_timings(orders).select("order_id", F.trunc("order_purchase_timestamp", "month").alias("month"), "is_delayed")
    monthly = (
        seller_orders(items)
        .join(dated.where("month is not null"), "order_id")
        .groupBy("seller_id", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("is_delayed").alias("late_orders"))
    )
    # The windows run over months, not orders: a seller has at most one row for each.
    by_month = Window.partitionBy("seller_id").orderBy(F.year("month") * 12 + F.month("month"))
    quarter = by_month.rangeBetween(-2, 0)
    summed = monthly.select("seller_id", "month", F.sum("orders").over(quarter).alias("orders"), F.sum("late_orders").over(quarter).alias("late_orders"))
    rated = summed.withColumn("late_pct", F.lit(100.0) * F.col("late_orders") / F.col("orders"))
    rated = rated.withColumn("seller_risk", cut(F.col("late_pct"), RISK_BAND_EDGES, RISK_BAND_LABELS))
    return rated.withColumn("previous_risk", F.lag("seller_risk").over(by_month))


def late_delivery_cause(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller, how many late orders it handed over too late, and how many the carrier delivered late.

    The deadline of a seller is the latest readable shipping limit among its own lines of the order.  A late order
    handed to the carrier after it is the seller's, otherwise the carrier's, and unclear if either time is
    missing.  Orders missing from the order table are not late; sellers without late orders keep a row.
    """
    handed = order_timings(orders).select("order_id", "is_delayed", F.col("order_delivered_carrier_date").alias("handed_over"))
    pairs = seller_orders(items, deadline=F.max("shipping_limit_date")).join(handed, "order_id", "left")
    late = F.coalesce("is_delayed", F.lit(False))
    on_time = F.col("handed_over") <= F.col("deadline")
    causes = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(late).alias("late_orders"),
        F.count_if(late & ~on_time).alias("seller_caused"),
        F.count_if(late & on_time).alias("carrier_caused"),
        F.count_if(late & on_time.isNull()).alias("unclear"),
    )
    known = F.col("seller_caused") + F.col("carrier_caused")
    return causes.withColumn("seller_caused_pct", F.try_divide(F.lit(100.0) * F.col("seller_caused"), known))


def late_review_effect(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """What lateness costs in review score, over all orders and compared within each seller.

    Works on orders with a known delay and a review; an order's score is the mean of its reviews, each counted once.
    ``adjusted_difference`` is the mean of the sellers' own differences between late and other orders, weighted by
    n*m/(n+m) for n late and m other orders, so sellers that are always or never late don't affect it.
    """
    delays = order_timings(orders).where("delivery_delay_days is not null").select("order_id", "is_delayed")
    scored = conform(reviews, "order_reviews").groupBy("order_id", "review_id").agg(F.max("review_score").alias("score"))
    scores = scored.groupBy("order_id").agg(F.avg("score").alias("score")).where("score is not null")
    pairs = seller_orders(items).join(delays, "order_id").join(scores, "order_id")
    late, score = F.col("is_delayed"), F.col("score")
    by_seller = pairs.groupBy("seller_id").agg(
        F.count_if(late).alias("n"),
        F.count_if(~late).alias("m"),
        F.coalesce(F.sum(F.when(late, score)), F.lit(0.0)).alias("late_sum"),
        F.coalesce(F.sum(F.when(~late, score)), F.lit(0.0)).alias("other_sum"),
    )
    n, m = F.col("n"), F.col("m")
    difference = F.try_divide(F.col("late_sum"), n) - F.try_divide(F.col("other_sum"), m)
    weight = F.when((n > 0) & (m > 0), n * m / (n + m))
    return by_seller.agg(
        F.coalesce(F.sum(n + m), F.lit(0)).alias("pairs"),
        F.coalesce(F.sum(n), F.lit(0)).alias("late_pairs"),
        F.count(weight).alias("sellers_compared"),
        (F.try_divide(F.sum("late_sum"), F.sum(n)) - F.try_divide(F.sum("other_sum"), F.sum(m))).alias("raw_difference"),
        F.try_divide(F.sum(weight * difference), F.sum(weight)).alias("adjusted_difference"),
    )

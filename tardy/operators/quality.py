"""Data-quality checks on the fact tables, as one-row DataFrames.

The checks report and never fail the job.  They are computed from one
row per order (its lines and sellers) rather than from the materialised
fact table, since the fact table has exactly max(lines, 1) rows per order
when shopper ids are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.expressions import attach_one_row
from tardy.operators.facts import at_least_one, order_timings
from tardy.sources.tables import conform


def order_line_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: delivery days, delay flag, line count and whether several sellers appear.

    Several distinct non-null sellers appear exactly when the smallest and
    largest seller id differ, which needs no distinct aggregation.
    """
    timed = order_timings(orders).select(
        "order_id",
        F.lit(True).alias("is_order"),
        "delivery_days",
        "is_delayed",
        F.lit(None).cast("string").alias("seller_id"),
    )
    lines = conform(items, "order_items").select(
        "order_id",
        F.lit(False).alias("is_order"),
        F.lit(None).cast("bigint").alias("delivery_days"),
        F.lit(None).cast("boolean").alias("is_delayed"),
        "seller_id",
    )
    rows = timed.unionByName(lines)
    is_line = ~F.col("is_order")
    return (
        rows.groupBy("order_id")
        .agg(
            F.count_if(F.col("is_order")).alias("_orders"),
            F.max("delivery_days").alias("delivery_days"),
            F.max("is_delayed").alias("is_delayed"),
            F.count_if(is_line).alias("n_lines"),
            F.min("seller_id").alias("_min_seller"),
            F.max("seller_id").alias("_max_seller"),
        )
        .where(F.col("_orders") > 0)
        .select(
            "order_id",
            "delivery_days",
            "is_delayed",
            "n_lines",
            F.coalesce(F.col("_min_seller") != F.col("_max_seller"), F.lit(False)).alias("multiseller"),
        )
    )


def negative_delivery_check(line_summary: DataFrame) -> DataFrame:
    """Fact rows whose delivery came before the purchase (rows stay in the table)."""
    rows = at_least_one("n_lines")
    return line_summary.agg(
        F.coalesce(F.sum(F.when(F.col("delivery_days") < 0, rows)), F.lit(0)).cast("bigint").alias(
            "negative_delivery_rows"
        )
    )


def order_fact_checks(line_summary: DataFrame) -> DataFrame:
    """Rows, distinct orders, multi-seller orders and the share of delayed rows.

    The delayed percentage is a share of fact rows, rounded half to even
    at two decimals.
    """
    rows = at_least_one("n_lines")
    total = F.sum(rows)
    late = F.sum(F.when(F.col("is_delayed"), rows).otherwise(F.lit(0)))
    return line_summary.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("number_of_rows"),
        F.count(F.lit(1)).alias("unique_orders"),
        F.count_if(F.col("multiseller")).alias("multiseller_orders"),
        F.bround(F.try_divide(F.lit(100.0) * late, total), 2).alias("delayed_orders_percentage"),
    )


def order_product_checks(items: DataFrame) -> DataFrame:
    """Rows of the line-product table, distinct order ids and distinct product ids.

    Products have unique ids, so the line-product table has one row per
    order line.  Each distinct count is its own aggregation, so Spark does
    not expand every line once per distinct column.
    """
    lines = conform(items, "order_items")
    rows = lines.agg(F.count(F.lit(1)).alias("number_of_rows"))
    orders = lines.agg(F.count_distinct("order_id").alias("unique_order_ids"))
    products = lines.agg(F.count_distinct("product_id").alias("unique_product_ids"))
    return attach_one_row(attach_one_row(rows, orders), products)

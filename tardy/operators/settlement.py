"""Reconciles what orders cost with what was paid, in exact cents and free of join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def _once(rows: DataFrame, number: str, amount: Column) -> DataFrame:
    """One row per order and line or payment number with its amount; copies are dropped."""
    return rows.groupBy("order_id", number).agg(F.max(amount).alias("amount")).select("order_id", "amount")


def order_settlement(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order named in any of the tables: lines, payments, both totals, their difference and what it means.

    ``settlement`` is the first that applies of ``no lines``, ``unpaid``, ``settled``, ``overpaid`` and ``underpaid``.
    Amounts are rounded to cents before they are summed.  Lines that share a line number within their order are
    copies of one line, and so are payments.
    """
    cents = lambda column: F.coalesce(F.round(column, 2).cast(CENTS), F.lit(0).cast(CENTS))
    lines = _once(items, "order_item_id", cents("price") + cents("freight_value"))
    paid = _once(payments, "payment_sequential", cents("payment_value"))
    amount = F.col("amount").cast("decimal(28,2)")
    absent = F.lit(None).cast("decimal(28,2)")
    rows = (
        lines.select("order_id", F.lit(None).cast("string").alias("order_status"), amount.alias("cost"), absent.alias("payment"))
        .unionByName(paid.select("order_id", F.lit(None).cast("string").alias("order_status"), absent.alias("cost"), amount.alias("payment")))
        .unionByName(orders.select("order_id", "order_status", absent.alias("cost"), absent.alias("payment")))
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(CENTS)
    summed = rows.where("order_id is not null").groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        F.count("cost").alias("line_count"),
        F.count("payment").alias("payment_count"),
        total("cost").alias("charged"),
        total("payment").alias("paid"),
    )
    difference = F.col("difference")
    verdict = (
        F.when(F.col("line_count") == 0, "no lines")
        .when(F.col("payment_count") == 0, "unpaid")
        .when(difference == 0, "settled")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return summed.withColumn("difference", (F.col("paid") - F.col("charged")).cast(CENTS)).withColumn("settlement", verdict)

"""Delivery times that each route, from seller state to shopper state, can promise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy.operators.facts import order_timings
from tardy.operators.seller_lateness import seller_orders
from tardy.sources.tables import conform

ROUTE = ["seller_state", "customer_state"]


def delivery_promise_backtest(orders: DataFrame, items: DataFrame, shoppers: DataFrame, sellers: DataFrame, cutoff: str, kept_pct: int = 90) -> DataFrame:
    """Learn from past deliveries what each route can promise, and test it on later orders against the estimates given.

    ``promise_days`` is the smallest number of days within which ``kept_pct`` percent of the route's past deliveries
    arrived.  Past ones were bought and delivered before ``cutoff``; later purchases only test the promise, and their
    three measures are null where a route has none.  An order counts once for each of its sellers.  Routes without a
    past delivery have no row.

    Routes are few and busy, so deliveries are first counted per route and number of days; only these counts are put
    in order, whatever the number of orders.
    """
    moment = F.lit(cutoff).cast("timestamp_ntz")
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    timed = order_timings(orders).where("delivery_delay_days is not null").select(
        "order_id",
        "customer_id",
        "delivery_days",
        "estimated_delivery_days",
        "is_delayed",
        ((bought < moment) & (arrived < moment)).alias("past"),
        (bought >= moment).alias("test"),
    )
    from_state = conform(sellers, "sellers").select("seller_id", "seller_state").where("seller_state is not null")
    to_state = conform(shoppers, "shoppers").select("customer_id", "customer_state").where("customer_state is not null")
    pairs = seller_orders(items).join(timed.where("past or test").join(to_state, "customer_id"), "order_id").join(from_state, "seller_id")
    by_days = pairs.groupBy(*ROUTE, "delivery_days").agg(
        F.count_if("past").alias("past"),
        F.count_if("test").alias("test"),
        F.sum(F.when(F.col("test"), F.col("estimated_delivery_days"))).alias("estimated"),
        F.count_if(F.col("test") & F.col("is_delayed")).alias("late"),
    )
    route = Window.partitionBy(*ROUTE)
    within = F.sum("past").over(route.orderBy("delivery_days"))
    enough = by_days.withColumn("enough", 100 * within >= kept_pct * F.sum("past").over(route))
    promised = enough.withColumn("promise_days", F.min(F.when(F.col("enough"), F.col("delivery_days"))).over(route))
    tests = F.sum("test")
    return (
        promised.groupBy(*ROUTE)
        .agg(
            F.sum("past").alias("past_deliveries"),
            F.first("promise_days").alias("promise_days"),
            tests.alias("test_deliveries"),
            F.try_divide(F.sum("estimated").cast("double"), tests).alias("estimate_days"),
            F.try_divide(F.lit(100.0) * F.sum("late"), tests).alias("estimate_late_pct"),
            F.try_divide(F.lit(100.0) * F.sum(F.when(F.col("delivery_days") > F.col("promise_days"), F.col("test")).otherwise(0)), tests).alias("promise_late_pct"),
        )
        .where("past_deliveries > 0")
    )

"""Lateness of sellers, freed of where and when they ship.

Every delivery's lateness is explained by a number for its seller and one for its group, the month of purchase with the
shopper's state.  The numbers minimise the squared error plus a penalty on the seller numbers, which keeps a few orders
from deciding.  Groups are as few as months times states, however many orders there are, so their numbers are found on
the driver by conjugate gradients; each step is one Spark job over a table with one row per seller.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.expressions import attach_one_row
from tardy.operators.facts import order_timings
from tardy.operators.seller_lateness import seller_orders
from tardy.sources.files import materialized
from tardy.sources.tables import conform


def _group_sum() -> Column:
    """What the groups' numbers add up to over a seller's orders."""
    return F.aggregate("cells", F.lit(0.0), lambda total, c: total + c.n * F.get(F.col("x"), c.at))


def seller_adjusted_lateness(orders: DataFrame, items: DataFrame, shoppers: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7) -> DataFrame:
    """Late share of each seller's deliveries, as counted and adjusted for month and place.

    ``adjusted_late_pct`` is the late share of all deliveries plus the seller's own number, in percent; it may leave 0
    to 100.  Orders with an unknown delay are left out, and orders without a shopper or state share one more state.
    The seller numbers lie within ``tolerance`` of the exact solution.
    """
    timed = order_timings(orders).where("delivery_delay_days is not null").select("order_id", "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month"), "is_delayed")
    placed = timed.join(conform(shoppers, "shoppers").select("customer_id", "customer_state"), "customer_id", "left")
    counts = materialized(
        seller_orders(items).join(placed, "order_id").groupBy("seller_id", "month", "customer_state").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_delayed").alias("late"))
    )
    spark = counts.sparkSession
    groups = counts.groupBy("month", "customer_state").agg(F.sum("n").alias("n"), F.sum("late").alias("late")).orderBy("month", "customer_state").collect()
    size, late = (np.array([r[c] for r in groups], float) for c in ("n", "late"))
    numbered = spark.createDataFrame([(i, r.month, r.customer_state) for i, r in enumerate(groups)], "at int, group_month date, state string")
    same = F.col("month").eqNullSafe(F.col("group_month")) & F.col("customer_state").eqNullSafe(F.col("state"))
    sellers = materialized(
        counts.join(F.broadcast(numbered), same)
        .groupBy("seller_id")
        .agg(F.sum("n").alias("orders"), F.sum("late").alias("late"), F.collect_list(F.struct("at", "n")).alias("cells"))
    )

    def with_groups(x: np.ndarray) -> DataFrame:
        return attach_one_row(sellers, spark.createDataFrame([(x.tolist(),)], "x array<double>"))

    def spread(x: np.ndarray, share: Column) -> np.ndarray:
        """Add up a share of each seller over the groups of its orders."""
        each = with_groups(x).select((share / (F.col("orders") + penalty)).alias("share"), F.explode("cells").alias("c"))
        out = np.zeros(len(x))
        for at, total in each.groupBy("c.at").agg(F.sum(F.col("c.n") * F.col("share"))).collect():
            out[at] = total
        return out

    # With the seller numbers eliminated, the groups' numbers x solve a system whose rows are diagonally dominant.
    product = lambda x: size * x - spread(x, _group_sum())
    x = np.zeros(len(groups))
    if len(groups):
        # A row's dominance bounds the error that its remainder can stand for.
        dominance = product(np.ones(len(groups)))
        rest = late - spread(x, F.col("late"))
        step = scaled = rest / size
        while np.max(np.abs(rest) / dominance) > tolerance:
            moved = product(step)
            before = rest @ scaled
            length = before / (step @ moved)
            x, rest = x + length * step, rest - length * moved
            scaled = rest / size
            step = scaled + (rest @ scaled) / before * step
    mean = float(late.sum() / max(1.0, size.sum()))
    own = (F.col("late") - _group_sum()) / (F.col("orders") + penalty)
    return with_groups(x).select("seller_id", "orders", (F.lit(100.0) * F.col("late") / F.col("orders")).alias("late_pct"), (100 * (mean + own)).alias("adjusted_late_pct"))

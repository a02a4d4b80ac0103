"""How likely each new order is to arrive late, learned from deliveries that were over by a given day.

Everything the model sees is dated.  The outcome of an order is known once it is delivered and its promised day has
passed, and a seller's record at a moment holds only outcomes known by then.  Orders to learn from see the records at the
start of their month, orders to forecast those at the cut-off, so the model is used on the same kind of facts as it was
fitted on, and nothing that happens after the cut-off can reach a forecast.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.expressions import attach_one_row
from tardy.operators.facts import order_timings
from tardy.operators.seller_lateness import seller_orders
from tardy.sources.files import materialized
from tardy.sources.tables import conform

# Orders of the average seller that a record starts with, so that few deliveries say little.
PRIOR_ORDERS = 10.0

FEATURES = ("seller_risk", "region_risk", "estimated_delivery_days", "log_freight", "log_weight", "several_sellers", "same_state")


def known_outcomes(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Orders bought before the cut-off whose outcome was known by then, with the month from which it was."""
    promised = F.col("order_purchase_timestamp") + F.make_dt_interval(F.col("estimated_delivery_days") + 1)
    known = F.greatest("order_delivered_customer_date", promised)
    done = orders.where(F.col("delivery_delay_days").isNotNull() & (F.col("order_purchase_timestamp") < cutoff) & (known < cutoff))
    return done.select("order_id", "is_delayed", F.trunc(F.add_months(F.to_date(known), 1), "month").alias("known_month"))


def late_records(outcomes: DataFrame, key: str, last_month: Column) -> DataFrame:
    """(key, month, deliveries, late): each key's known outcomes at the start of every month, from its first one to the last month.

    ``outcomes`` has a row per outcome with ``key``, ``known_month`` and ``is_delayed``.  The window runs over months.
    """
    monthly = outcomes.groupBy(key, F.least("known_month", last_month).alias("month")).agg(F.count(F.lit(1)).alias("deliveries"), F.count_if("is_delayed").alias("late"))
    before = Window.partitionBy(key).orderBy("month")
    following = F.coalesce(F.lead("month").over(before), F.add_months(last_month, 1))
    total = lambda c: F.sum(c).over(before.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
    spans = monthly.select(key, total("deliveries"), total("late"), F.sequence("month", F.add_months(following, -1), F.expr("interval 1 month")).alias("months"))
    return spans.select(key, F.explode("months").alias("month"), "deliveries", "late")


def order_features(orders: DataFrame, items: DataFrame, shoppers: DataFrame, products: DataFrame, sellers: DataFrame, cutoff: Column) -> DataFrame:
    """One row per order with a readable purchase time: FEATURES, ``is_forecast``, and ``known_late`` (null unless known by the cut-off)."""
    last_month = F.trunc(F.add_months(F.to_date(cutoff - F.expr("interval 1 second")), 1), "month")
    timed = order_timings(orders).where("order_purchase_timestamp is not null")
    outcomes = known_outcomes(timed, cutoff)
    states = sellers.select("seller_id", "seller_state")
    pairs = seller_orders(items).join(states, "seller_id", "left")
    finished = pairs.join(outcomes, "order_id")
    average = outcomes.agg(F.coalesce(F.avg(F.col("is_delayed").cast("double")), F.lit(0.5)).alias("usual"))

    forecast = F.col("order_purchase_timestamp") >= cutoff
    facts = timed.select("order_id", "customer_id", "is_delayed", F.col("estimated_delivery_days").cast("double").alias("estimated_delivery_days"), forecast.alias("is_forecast"), F.when(forecast, last_month).otherwise(F.trunc("order_purchase_timestamp", "month")).alias("month"))
    rated = attach_one_row(pairs.join(facts.select("order_id", "month"), "order_id"), average)
    for key, name in (("seller_id", "seller_risk"), ("seller_state", "region_risk")):
        rated = rated.join(late_records(finished, key, last_month), [key, "month"], "left")
        share = (F.coalesce("late", F.lit(0)) + PRIOR_ORDERS * F.col("usual")) / (F.coalesce("deliveries", F.lit(0)) + PRIOR_ORDERS)
        rated = rated.withColumn(name, F.log((share + 0.001) / (1.001 - share))).drop("deliveries", "late")
    # An order waits for its slowest seller.
    by_order = rated.groupBy("order_id").agg(F.max("seller_risk").alias("seller_risk"), F.max("region_risk").alias("region_risk"), (F.count(F.lit(1)) > 1).cast("double").alias("several_sellers"), F.max("seller_state").alias("seller_state"))

    lines = conform(items, "order_items").groupBy("order_id", "order_item_id").agg(F.max("product_id").alias("product_id"), F.max("freight_value").alias("freight"))
    weights = products.select("product_id", F.col("product_weight_g").cast("double").alias("weight"))
    loads = lines.join(weights, "product_id", "left").groupBy("order_id").agg(F.log1p(F.sum("freight")).alias("log_freight"), F.log1p(F.sum("weight")).alias("log_weight"))
    joined = facts.join(by_order, "order_id", "left").join(loads, "order_id", "left").join(shoppers.select("customer_id", "customer_state"), "customer_id", "left")
    joined = attach_one_row(joined.join(outcomes.select("order_id", F.col("is_delayed").cast("double").alias("known_late")), "order_id", "left"), average)
    usual = F.log((F.col("usual") + 0.001) / (1.001 - F.col("usual")))
    filled = {"seller_risk": F.coalesce("seller_risk", usual), "region_risk": F.coalesce("region_risk", usual), "same_state": (F.col("seller_state") == F.col("customer_state")).cast("double")}
    return joined.withColumns(filled).fillna(0.0, list(FEATURES)).select("order_id", "is_delayed", "is_forecast", "known_late", *FEATURES)


def late_delivery_forecast(orders: DataFrame, items: DataFrame, shoppers: DataFrame, products: DataFrame, sellers: DataFrame, cutoff: str) -> DataFrame:
    """Probability that each order bought at or after the cut-off arrives late, and whether it did.

    Uses the purchase time, promised day, shopper, lines, products and sellers of an order, never its status, approval,
    carrier or delivery date.  Without any outcome known at the cut-off every probability is 0.5.
    """
    features = materialized(order_features(orders, items, shoppers, products, sellers, F.lit(cutoff).cast("timestamp_ntz")))
    known = features.where("not is_forecast and known_late is not null")
    wanted = features.where("is_forecast")
    if known.isEmpty():
        return wanted.select("order_id", F.lit(0.5).alias("late_probability"), "is_delayed")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="known_late", regParam=0.001, maxIter=50).fit(assembler.transform(known))
    # The model object refers to the session, so only its coefficients go to the tasks.
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        score = score + F.col(name) * float(weight)
    # The last digits depend on the order in which partial sums arrive.
    return wanted.select("order_id", F.round(1.0 / (1.0 + F.exp(-score)), 6).alias("late_probability"), "is_delayed")

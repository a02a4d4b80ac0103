"""Order fact tables: durations, delay flags and the joins behind every analysis.

Two kinds of operator live here.

* Materialised facts (:func:`order_facts`, :func:`order_products`,
  :func:`order_review_revenue`, :func:`item_reviews`) reproduce the
  joined tables row for row.  The review-revenue fact is many-to-many:
  an order with *i* lines, *r* reviews and *p* payments gives
  max(i,1) x max(r,1) x max(p,1) rows, and nothing corrects for it.

* Per-order summaries (:func:`order_summary`) carry the same information
  in one row per order: line, review and payment counts and sums.  The
  delay, seller and product measures are weighted sums over these rows,
  which gives exactly the fan-out answers without materialising the
  fan-out.  A per-order summary is one aggregation over a union of
  narrow projections, so all inputs are shuffled once, on ``order_id``,
  with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.expressions import money, whole_days
from tardy.sources.tables import conform

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

class ColumnClashError(ValueError):
    """Two join inputs share a non-key column; the message names it."""


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on one key column.

    Nulls never match (SQL equality).  A non-key column present on both
    sides is an error rather than a silently suffixed copy.
    """
    clash = sorted((set(left.columns) & set(right.columns)) - {key})
    if clash:
        raise ColumnClashError(f"join on {key!r} would duplicate column(s): {', '.join(clash)}")
    extra = [c for c in right.columns if c != key]
    return left.join(right, on=key, how="left").select(*left.columns, *extra)


def with_delay_metrics(orders: DataFrame) -> DataFrame:
    """Add whole-day durations and the late and early flags to order rows.

    ``order_approval_delay``, ``delivery_days`` and
    ``estimated_delivery_days`` are floored whole days from the purchase.
    ``delivery_delay_days`` is the difference of two floored durations, so
    bought Jan 1 10:00, estimated Jan 8 00:00 and delivered Jan 8 11:00 is
    7 - 6 = 1 day late.  ``is_delayed`` and ``is_early`` are false, never
    null, when the delay is unknown.
    """
    purchase = F.col("order_purchase_timestamp")
    delivery = whole_days(purchase, F.col("order_delivered_customer_date"))
    estimate = whole_days(purchase, F.col("order_estimated_delivery_date"))
    return (
        orders.withColumns(
            {
                "order_approval_delay": whole_days(purchase, F.col("order_approved_at")),
                "delivery_days": delivery,
                "estimated_delivery_days": estimate,
            }
        )
        .withColumn("delivery_delay_days", F.col("delivery_days") - F.col("estimated_delivery_days"))
        .withColumns(
            {
                "is_delayed": F.coalesce(F.col("delivery_delay_days") > 0, F.lit(False)),
                "is_early": F.coalesce(F.col("delivery_delay_days") < 0, F.lit(False)),
            }
        )
    )


def order_timings(orders: DataFrame) -> DataFrame:
    """Order rows with parsed timestamps, durations and delay flags."""
    return with_delay_metrics(conform(orders, "shop_orders"))


def delivery_durations(orders: DataFrame) -> DataFrame:
    """Whole days from purchase to approval, delivery and estimate, per order."""
    return order_timings(orders).select(
        "order_id", "order_approval_delay", "delivery_days", "estimated_delivery_days"
    )


def delay_flags(orders: DataFrame) -> DataFrame:
    """Per order, the delivery delay in days and the late and early flags."""
    return order_timings(orders).select("order_id", "delivery_delay_days", "is_delayed", "is_early")


def order_facts(orders: DataFrame, shoppers: DataFrame, items: DataFrame) -> DataFrame:
    """The order fact table: orders with their shopper and lines, plus durations.

    Orders are joined to shoppers first, on ``customer_id``, so that only
    the narrow order rows are shuffled twice; the lines join on
    ``order_id``.  An order without lines keeps one row with null line
    columns, and repeated line rows give repeated fact rows.
    """
    parsed = conform(orders, "shop_orders")
    with_shopper = left_join(parsed, conform(shoppers, "shoppers"), "customer_id")
    joined = left_join(with_shopper, conform(items, "order_items"), "order_id")
    order_cols = list(parsed.columns)
    rest = [c for c in joined.columns if c not in order_cols]
    # Durations depend only on the order row; computing them after the
    # joins keeps them in the projection of the final stage.
    return with_delay_metrics(joined.select(*order_cols, *rest))


def order_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its product's attributes (left join on product)."""
    return left_join(conform(items, "order_items"), conform(products, "products"), "product_id")


def item_revenue(items: DataFrame) -> DataFrame:
    """Revenue of each order line: price plus freight, null if either is null."""
    return conform(items, "order_items").select(
        "order_id",
        "order_item_id",
        "product_id",
        (F.col("price") + F.col("freight_value")).alias("item_revenue"),
    )


def order_review_revenue(facts: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """The wide fact: order facts joined to every review score and payment value.

    Both joins are on ``order_id``, the key the fact table is already
    partitioned by after its line join, so the fan-out happens inside one
    stage.  Repeated review or payment rows count as separate matches.
    """
    scores = conform(reviews, "order_reviews").select("order_id", "review_score")
    values = conform(payments, "order_payments").select("order_id", "payment_value")
    return left_join(left_join(facts, scores, "order_id"), values, "order_id")


def item_reviews(lines_with_products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order lines with product attributes, joined to every review score of their order."""
    scores = conform(reviews, "order_reviews").select("order_id", "review_score")
    return left_join(lines_with_products, scores, "order_id")


# ---------------------------------------------------------------------------
# Per-order summaries: the fan-out as weights instead of rows.
# ---------------------------------------------------------------------------

_KIND_ORDER, _KIND_LINE, _KIND_REVIEW, _KIND_PAYMENT = 0, 1, 2, 3


def _tagged(df: DataFrame, kind: int, carried: dict[str, Column] | None = None, **columns: Column) -> DataFrame:
    names = ("delay", "seller_id", "score", "value")
    exprs = [F.col("order_id"), F.lit(kind).alias("kind")]
    for name in names:
        exprs.append(columns.get(name, F.lit(None)).alias(name))
    for name, column in (carried or {}).items():
        exprs.append(column.alias(name))
    return df.select(*exprs)


def order_summary(
    orders: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
    items: DataFrame | None = None,
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per order with everything the fan-out measures need.

    Columns: ``order_id``, ``delivery_delay_days``, ``is_delayed``,
    ``n_lines`` (when ``items`` is given), ``n_reviews`` (review rows),
    ``n_scores`` and ``score_sum`` / ``score_sq_sum`` (non-null scores),
    ``n_payments`` (payment rows), ``n_paid`` and ``paid`` (exact sum of
    non-null payment values).  Reviews and payments of orders missing from
    ``orders`` are dropped, as the left joins of the fact tables drop them.
    ``carry`` names order-level columns (expressions over the order rows)
    to keep in the summary; they travel through the same shuffle.
    """
    timed = order_timings(orders)
    carry = carry or {}
    carried_types = {name: timed.select(column).schema.fields[0].dataType for name, column in carry.items()}
    absent = {name: F.lit(None).cast(dtype) for name, dtype in carried_types.items()}
    parts = [
        _tagged(timed, _KIND_ORDER, carry, delay=F.col("delivery_delay_days")),
        _tagged(
            conform(reviews, "order_reviews"),
            _KIND_REVIEW,
            absent,
            score=F.col("review_score").cast("bigint"),
        ),
        _tagged(conform(payments, "order_payments"), _KIND_PAYMENT, absent, value=money("payment_value")),
    ]
    if items is not None:
        parts.append(_tagged(conform(items, "order_items"), _KIND_LINE, absent))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    kind = F.col("kind")
    aggs = [
        F.count_if(kind == _KIND_ORDER).alias("n_order_rows"),
        F.max(F.when(kind == _KIND_ORDER, F.col("delay"))).alias("delivery_delay_days"),
        F.count_if(kind == _KIND_REVIEW).alias("n_reviews"),
        F.count(F.when(kind == _KIND_REVIEW, F.col("score"))).alias("n_scores"),
        F.sum(F.when(kind == _KIND_REVIEW, F.col("score"))).alias("score_sum"),
        F.sum(F.when(kind == _KIND_REVIEW, F.col("score") * F.col("score"))).alias("score_sq_sum"),
        F.count_if(kind == _KIND_PAYMENT).alias("n_payments"),
        F.count(F.when(kind == _KIND_PAYMENT, F.col("value"))).alias("n_paid"),
        F.sum(F.when(kind == _KIND_PAYMENT, F.col("value"))).alias("paid"),
    ]
    if items is not None:
        aggs.append(F.count_if(kind == _KIND_LINE).alias("n_lines"))
    for name in carry:
        aggs.append(F.max(F.when(kind == _KIND_ORDER, F.col(name))).alias(name))
    summary = rows.groupBy("order_id").agg(*aggs)
    # Order ids are unique, so an order group has exactly one order row.
    return (
        summary.where(F.col("n_order_rows") > 0)
        .drop("n_order_rows")
        .withColumn("is_delayed", F.coalesce(F.col("delivery_delay_days") > 0, F.lit(False)))
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, non-null scores and their sum."""
    scored = conform(reviews, "order_reviews")
    return scored.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("review_score").alias("n_scores"),
        F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
    )


def at_least_one(column: str) -> Column:
    """``max(column, 1)`` with a missing count read as 0: the rows a left join keeps."""
    return F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(1))

"""Small raw tables for tests, with the full raw schemas and defaults for unused columns.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string"
)
ITEMS_SCHEMA = (
    "order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date string, "
    "price double, freight_value double"
)
REVIEWS_SCHEMA = (
    "review_id string, order_id string, review_score bigint, review_comment_title string, "
    "review_comment_message string, review_creation_date string, review_answer_timestamp string"
)
PAYMENTS_SCHEMA = (
    "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, payment_value double"
)
SHOPPERS_SCHEMA = (
    "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, customer_city string, "
    "customer_state string"
)
PRODUCTS_SCHEMA = (
    "product_id string, product_category_name string, product_name_length bigint, product_description_length bigint, "
    "product_photos_qty bigint, product_weight_g bigint, product_length_cm bigint, product_height_cm bigint, "
    "product_width_cm bigint"
)


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, purchase, delivered, estimated[, approved]); other columns get defaults."""
    out = []
    for r in rows:
        order_id, purchase, delivered, estimated = r[:4]
        approved = r[4] if len(r) > 4 else purchase
        out.append((order_id, f"c_{order_id}", "delivered", purchase, approved, delivered, delivered, estimated))
    return spark.createDataFrame(out, ORDERS_SCHEMA)


def items(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, product_id, seller_id, price[, freight]); line numbers count per order."""
    counters: dict[str, int] = {}
    out = []
    for r in rows:
        order_id, product_id, seller_id, price = r[:4]
        freight = r[4] if len(r) > 4 else 0.0
        counters[order_id] = counters.get(order_id, 0) + 1
        out.append((order_id, counters[order_id], product_id, seller_id, "2020-01-01 00:00:00", price, freight))
    return spark.createDataFrame(out, ITEMS_SCHEMA)


def reviews(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, review_score)."""
    out = [
        (f"r{i}", order_id, score, None, None, "2020-01-01 00:00:00", "2020-01-02 00:00:00")
        for i, (order_id, score) in enumerate(rows)
    ]
    return spark.createDataFrame(out, REVIEWS_SCHEMA)


def payments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (order_id, payment_value)."""
    out = [(order_id, i + 1, "credit_card", 1, value) for i, (order_id, value) in enumerate(rows)]
    return spark.createDataFrame(out, PAYMENTS_SCHEMA)


def shoppers(spark: SparkSession, customer_ids: list[str]) -> DataFrame:
    out = [(c, f"u_{c}", 1000 + i, "some city", "SP") for i, c in enumerate(customer_ids)]
    return spark.createDataFrame(out, SHOPPERS_SCHEMA)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (product_id, category)."""
    out = [(p, cat, 10, 100, 1, 500, 10, 10, 10) for p, cat in rows]
    return spark.createDataFrame(out, PRODUCTS_SCHEMA)


def day(d: int, time: str = "00:00:00") -> str:
    """Timestamp text for a day of January 2023 (day 32 is February 1)."""
    from datetime import date, timedelta

    return f"{(date(2023, 1, 1) + timedelta(days=d - 1)).isoformat()} {time}"


def delayed_by(order_id: str, delay: int | None) -> tuple:
    """An order bought on day 1, estimated on day 11 and delivered ``delay`` days after the estimate."""
    delivered = None if delay is None else day(11 + delay)
    return (order_id, day(1), delivered, day(11))

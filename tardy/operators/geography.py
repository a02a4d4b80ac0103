"""Does distance between seller and shopper drive lateness?

Geolocation holds several points per zip prefix, with some far outliers,
so each prefix is represented by the median latitude and longitude of its
points.  The table covers a fixed set of prefixes, so this point table is
small whatever the order volume.  Distances are great-circle distances in
kilometres between the seller's and the shopper's prefix points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.expressions import cut, label_domain, sorted_small
from tardy.operators.facts import order_summary
from tardy.sources.tables import conform

EARTH_RADIUS_KM = 6371.0

# Distance bands in km: right-closed intervals (lo, hi] and their labels.
DISTANCE_BAND_EDGES = (-1.0, 50.0, 200.0, 500.0, 1000.0, 2000.0, float("inf"))
DISTANCE_BAND_LABELS = ("0-50 km", "50-200 km", "200-500 km", "500-1000 km", "1000-2000 km", "2000+ km")


def zip_points(geolocation: DataFrame) -> DataFrame:
    """One representative point per zip prefix: the median latitude and longitude of its points."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix")).agg(
        F.median("geolocation_lat").alias("lat"), F.median("geolocation_lng").alias("lng")
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def seller_shopper_distances(
    orders: DataFrame, items: DataFrame, shoppers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """One row per (order, seller) with the seller-to-shopper distance in km (null when a point is unknown)."""
    points = zip_points(geolocation)
    shopper_points = (
        conform(shoppers, "shoppers")
        .select("customer_id", F.col("customer_zip_code_prefix").cast("bigint").alias("zip_prefix"))
        .join(points, "zip_prefix", "left")
        .select("customer_id", F.col("lat").alias("shopper_lat"), F.col("lng").alias("shopper_lng"))
    )
    seller_points = (
        sellers.select("seller_id", F.col("seller_zip_code_prefix").cast("bigint").alias("zip_prefix"))
        .join(points, "zip_prefix", "left")
        .select("seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    )
    pairs = (
        conform(items, "order_items")
        .where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .distinct()
    )
    order_shoppers = conform(orders, "shop_orders").select("order_id", "customer_id").join(shopper_points, "customer_id", "left")
    located = pairs.join(order_shoppers, "order_id", "inner").join(seller_points, "seller_id", "left")
    return located.select(
        "order_id",
        "seller_id",
        haversine_km(F.col("seller_lat"), F.col("seller_lng"), F.col("shopper_lat"), F.col("shopper_lng")).alias(
            "distance_km"
        ),
    )


def seller_shopper_distance_delay(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    payments: DataFrame,
    shoppers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Per distance band, at (order, seller) grain: pairs, late share, mean delay, mean review and distance.

    Each order and seller pair counts once and each review once per pair.
    Pairs without a known distance are left out.  Always six rows, in
    band order; an empty band has zero pairs and null means.
    """
    spark = orders.sparkSession
    distances = seller_shopper_distances(orders, items, shoppers, sellers, geolocation).where(
        F.col("distance_km").isNotNull()
    )
    summary = order_summary(orders, reviews, payments).select(
        "order_id", "delivery_delay_days", "is_delayed", "score_sum", "n_scores"
    )
    banded = distances.join(summary, "order_id", "inner").withColumn(
        "distance_band", cut(F.col("distance_km"), DISTANCE_BAND_EDGES, DISTANCE_BAND_LABELS)
    )
    measures = banded.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("is_delayed")).alias("late_pairs"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("n_scores")).alias("avg_review_score"),
        F.avg("distance_km").alias("avg_distance_km"),
    )
    domain = label_domain(spark, "distance_band", DISTANCE_BAND_LABELS)
    out = F.broadcast(domain).join(measures, "distance_band", "left").select(
        "distance_band",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.try_divide(F.col("late_pairs").cast("double"), F.col("pairs")).alias("late_share"),
        "avg_delay_days",
        "avg_review_score",
        "avg_distance_km",
        "distance_band_order",
    )
    return sorted_small(out, "distance_band_order").drop("distance_band_order")

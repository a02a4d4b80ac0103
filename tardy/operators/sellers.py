"""Is lateness concentrated in a few sellers?

Seller measures are defined over the rows of the review-revenue fact that
carry a seller, and are all row-weighted, fan-out included.  They are
computed from one row per (order, seller) with the number of the
seller's lines in the order, joined to the per-order summary: a pair
stands for ``lines * max(reviews,1) * max(payments,1)`` fact rows.
Percentiles use Spark's exact ``percentile`` with that weight as the
frequency; per seller it holds one entry per distinct whole-day delay, so
a seller with a large share of all lines needs no more memory than any
other.  ``total_revenue`` credits every seller on an order with all of
its payments, so it is not money received.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions.expressions import RISK_BAND_EDGES, RISK_BAND_LABELS, cut, label_domain, money_sum, sorted_small
from tardy.operators.facts import at_least_one, order_summary
from tardy.sources.tables import conform

SCORECARD_COLUMNS = (
    "seller_id",
    "total_orders",
    "avg_delay_days",
    "median_delay_days",
    "delay_std",
    "p90_delay",
    "percentage_late_deliveries",
    "on_time_delivery_rate",
    "total_revenue",
    "average_revenue_per_order",
    "average_review_score",
    "seller_risk",
)


def seller_order_rows(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """One row per (order, seller) with the order's delay, review and payment summary.

    Only lines of existing orders with a non-null seller take part, as in
    the fact table's left join from orders.  ``summary`` is the orders'
    :func:`~tardy.operators.facts.order_summary`, if there is one already.
    """
    lines = (
        conform(items, "order_items")
        .where(F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("n_seller_lines"))
    )
    if summary is None:
        summary = order_summary(orders, reviews, payments)
    return lines.join(summary, "order_id", "inner")


def deviation(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from the exact count, sum and sum of squares of whole numbers; null below two values."""
    exact = "decimal(38,0)"
    numerator = n.cast(exact) * s2.cast(exact) - s1.cast(exact) * s1.cast(exact)
    # Clamp tiny negative rounding to 0 only where a variance exists.
    variance = numerator.cast("double") / (n.cast("double") * (n - 1).cast("double"))
    return F.sqrt(F.when(n >= 2, F.greatest(variance, F.lit(0.0))))


def seller_measures(pairs: DataFrame) -> DataFrame:
    """All seller measures from (order, seller) rows, plus the late and total fact rows."""
    reviews = at_least_one("n_reviews")
    payments = at_least_one("n_payments")
    lines = F.col("n_seller_lines")
    rows = lines * reviews * payments
    delay = F.col("delivery_delay_days")
    known = delay.isNotNull()
    n_delay = F.sum(F.when(known, rows))
    s1 = F.sum(F.when(known, rows * delay))
    s2 = F.sum(F.when(known, rows * delay * delay))
    revenue = F.sum(F.col("paid") * lines * reviews)
    late_rows = F.sum(F.when(F.col("is_delayed"), rows).otherwise(F.lit(0)))
    measures = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        n_delay.alias("_n"),
        s1.alias("_s1"),
        s2.alias("_s2"),
        F.percentile(delay, F.array(F.lit(0.5), F.lit(0.9)), rows).alias("_pct"),
        late_rows.alias("late_rows"),
        F.sum(rows).alias("fact_rows"),
        revenue.alias("_revenue"),
        F.sum(F.col("n_paid") * lines * reviews).alias("_n_paid"),
        F.sum(F.col("score_sum") * lines * payments).alias("_score_sum"),
        F.sum(F.col("n_scores") * lines * payments).alias("_n_scores"),
    )
    n = F.col("_n")
    late_pct = F.lit(100.0) * F.col("late_rows") / F.col("fact_rows")
    return measures.select(
        "seller_id",
        "total_orders",
        F.try_divide(F.col("_s1").cast("double"), n).alias("avg_delay_days"),
        F.col("_pct")[0].alias("median_delay_days"),
        deviation(n, F.col("_s1"), F.col("_s2")).alias("delay_std"),
        F.col("_pct")[1].alias("p90_delay"),
        late_pct.alias("percentage_late_deliveries"),
        (F.lit(100.0) - late_pct).alias("on_time_delivery_rate"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.col("_revenue").cast("double"), F.col("_n_paid")).alias("average_revenue_per_order"),
        F.try_divide(F.col("_score_sum").cast("double"), F.col("_n_scores")).alias("average_review_score"),
        cut(late_pct, RISK_BAND_EDGES, RISK_BAND_LABELS).alias("seller_risk"),
        "late_rows",
        "fact_rows",
    )


def seller_scorecard_from_pairs(pairs: DataFrame) -> DataFrame:
    """The seller scorecard from (order, seller) rows."""
    return seller_measures(pairs).select(*SCORECARD_COLUMNS)


def seller_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """Per-seller delivery, revenue and review scorecard with a risk class.

    Delay statistics cover rows with a known delay; the median and 90th
    percentile interpolate linearly between closest ranks and the standard
    deviation is the sample one, null below two values.  The late
    percentage is the share of fact rows with ``is_delayed``; 10% exactly
    is Low Risk and 30% exactly Medium Risk.
    """
    return seller_scorecard_from_pairs(seller_order_rows(orders, items, reviews, payments))


def seller_delay_spread(scorecard: DataFrame) -> DataFrame:
    """Median, sample standard deviation and 90th percentile of seller delays."""
    return scorecard.select("seller_id", "median_delay_days", "delay_std", "p90_delay")


def seller_risk(scorecard: DataFrame) -> DataFrame:
    """Each seller's late percentage and risk band."""
    return scorecard.select("seller_id", "percentage_late_deliveries", "seller_risk")


def seller_risk_summary(scorecard: DataFrame) -> DataFrame:
    """Sellers by risk band, unweighted, with each mean scaled by its band maximum.

    Always three rows in band order.  ``avg_delay`` is the mean late
    percentage, not days.  A normalised value is null when the mean or the
    maximum is null or the maximum is 0.
    """
    spark = scorecard.sparkSession
    bands = scorecard.where(F.col("seller_risk").isNotNull()).groupBy("seller_risk").agg(
        (money_sum("total_revenue").cast("double") / F.count(F.lit(1))).alias("avg_revenue"),
        F.avg("average_review_score").alias("avg_review"),
        F.avg("percentage_late_deliveries").alias("avg_delay"),
        F.count(F.lit(1)).alias("seller_count"),
    )
    summary = _over_bands(spark, bands)
    everything = Window.partitionBy()
    # Three rows at most: the window gathers a fixed, tiny table.
    return summary.select(
        "seller_risk",
        "avg_revenue",
        "avg_review",
        "avg_delay",
        "seller_count",
        *[
            F.try_divide(F.col(src), F.max(src).over(everything)).alias(dst)
            for src, dst in (
                ("avg_revenue", "revenue_norm"),
                ("avg_review", "review_score_norm"),
                ("avg_delay", "delay_rate_norm"),
            )
        ],
        "seller_risk_order",
    ).transform(lambda df: sorted_small(df, "seller_risk_order")).drop("seller_risk_order")


def _over_bands(spark: SparkSession, bands: DataFrame) -> DataFrame:
    domain = label_domain(spark, "seller_risk", RISK_BAND_LABELS)
    return F.broadcast(domain).join(bands, "seller_risk", "left").select(
        "seller_risk",
        "avg_revenue",
        "avg_review",
        "avg_delay",
        F.coalesce(F.col("seller_count"), F.lit(0)).cast("bigint").alias("seller_count"),
        "seller_risk_order",
    )


def seller_risk_normalized(summary: DataFrame) -> DataFrame:
    """The three bands' normalised revenue, review and late percentage."""
    return summary.select("seller_risk", "revenue_norm", "review_score_norm", "delay_rate_norm")


def seller_late_concentration(measures: DataFrame) -> DataFrame:
    """Per risk band: share of sellers against share of late fact rows.

    ``measures`` is the output of :func:`seller_measures`, which keeps each
    seller's late and total fact rows.
    """
    spark = measures.sparkSession
    bands = measures.where(F.col("seller_risk").isNotNull()).groupBy("seller_risk").agg(
        F.count(F.lit(1)).alias("seller_count"), F.sum("late_rows").alias("late_rows")
    )
    domain = label_domain(spark, "seller_risk", RISK_BAND_LABELS)
    everything = Window.partitionBy()
    joined = F.broadcast(domain).join(bands, "seller_risk", "left").select(
        "seller_risk",
        F.coalesce(F.col("seller_count"), F.lit(0)).cast("bigint").alias("seller_count"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        "seller_risk_order",
    )
    return joined.select(
        "seller_risk",
        "seller_count",
        F.try_divide(F.col("seller_count").cast("double"), F.sum("seller_count").over(everything)).alias(
            "seller_share"
        ),
        "late_rows",
        F.try_divide(F.col("late_rows").cast("double"), F.sum("late_rows").over(everything)).alias(
            "late_row_share"
        ),
        "seller_risk_order",
    ).transform(lambda df: sorted_small(df, "seller_risk_order")).drop("seller_risk_order")


def seller_checks(scorecard: DataFrame) -> DataFrame:
    """Number of sellers and the percentage classed High Risk."""
    return scorecard.agg(
        F.count_distinct("seller_id").alias("seller_count"),
        F.try_divide(
            F.lit(100.0) * F.count_if(F.col("seller_risk") == "High Risk"), F.count_distinct("seller_id")
        ).alias("high_risk_pct"),
    )


def approx_seller_delay_spread(pairs: DataFrame) -> DataFrame:
    """Per-seller delay median and 90th percentile as whole days, and the exact standard deviation.

    ``pairs`` comes from :func:`seller_order_rows`; each pair counts as often as it occurs in the review-revenue fact
    rows, which are never built.  The counts are summed per seller and day of delay, and the first day that reaches
    the rank is taken.  A seller needs one row per distinct delay, however many orders it has.
    """
    rows = F.col("n_seller_lines") * at_least_one("n_reviews") * at_least_one("n_payments")
    delay = F.col("delivery_delay_days")
    by_day = pairs.groupBy("seller_id", "delivery_delay_days").agg(F.sum(F.when(delay.isNotNull(), rows)).alias("n"))
    seller, n = Window.partitionBy("seller_id"), F.col("n")
    ranked = by_day.withColumns({"reached": F.sum("n").over(seller.orderBy("delivery_delay_days")), "total": F.sum("n").over(seller)})
    first_day = lambda tenths: F.min(F.when(10 * F.col("reached") >= tenths * F.col("total"), delay)).cast("double")
    return ranked.groupBy("seller_id").agg(
        first_day(5).alias("approx_median"),
        first_day(9).alias("approx_p90"),
        deviation(F.sum(n), F.sum(n * delay), F.sum(n * delay * delay)).alias("delay_std"),
    )


"""Report tables: the data behind each chart, with nothing drawn.

Top-k tables sort with a tie-break on the key, so they do not depend on
row order; Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k
followed by one merge of k rows per partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.expressions import attach_one_row, sorted_small
from tardy.operators.products import SEGMENT_LABELS

# Chart constants: the drawn "high risk" marker, the histogram bins and the density grid.
HIGH_RISK_MARKER = 20.0
HISTOGRAM_BINS = 25
DENSITY_POINTS = 200

# Stacked segment bars: label, share column, stacking order.
STACK_SEGMENTS = (
    ("Star", "star_share", 1),
    ("Risky", "risky_share", 2),
    ("Opportunity", "opportunity_share", 3),
    ("Low Value", "low_value_share", 4),
)


def _ranked_top(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so a window over all of them is bounded.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return sorted_small(top.select(rank, *columns), "rank")


def top_risky_sellers(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest late percentage, ties by seller id; no minimum size."""
    order = [F.desc("percentage_late_deliveries"), F.asc("seller_id")]
    return _ranked_top(scorecard, order, k, ["seller_id", "percentage_late_deliveries", "total_orders"])


def top_categories(categories: DataFrame, k: int = 5) -> DataFrame:
    """The k categories with the highest revenue, ties by name."""
    order = [F.desc("total_category_revenue"), F.asc("product_category_name")]
    return _ranked_top(categories, order, k, ["product_category_name", "total_category_revenue"])


def top_category_segment_mix(categories: DataFrame, k: int = 10) -> DataFrame:
    """Segment shares of the k highest-revenue categories."""
    order = [F.desc("total_category_revenue"), F.asc("product_category_name")]
    return _ranked_top(
        categories,
        order,
        k,
        ["product_category_name", "star_share", "risky_share", "opportunity_share", "low_value_share"],
    )


def segment_stack_offsets(categories: DataFrame, k: int = 10) -> DataFrame:
    """For the k top-revenue categories, each segment share and where its stacked bar starts."""
    mix = top_category_segment_mix(categories, k)
    long = mix.select(
        "product_category_name",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("segment"),
                        F.lit(order).cast("int").alias("segment_order"),
                        F.col(column).alias("share"),
                    )
                    for label, column, order in STACK_SEGMENTS
                ]
            )
        ),
    )
    before = Window.partitionBy("product_category_name").orderBy("segment_order").rowsBetween(
        Window.unboundedPreceding, -1
    )
    staged = long.withColumn("stack_start", F.coalesce(F.sum("share").over(before), F.lit(0.0)))
    return sorted_small(staged, "product_category_name", "segment_order")


def product_segment_counts(segments: DataFrame) -> DataFrame:
    """Products per segment, most frequent first, ties by label."""
    counts = segments.groupBy("product_segment").agg(F.count(F.lit(1)).alias("product_count"))
    # Four segments at most.
    rank = F.row_number().over(Window.orderBy(F.desc("product_count"), F.asc("product_segment")))
    return sorted_small(counts.select("product_segment", "product_count", rank.cast("int").alias("rank")), "rank")


def seller_risk_counts(scorecard: DataFrame) -> DataFrame:
    """Sellers per observed risk band."""
    return (
        scorecard.where(F.col("seller_risk").isNotNull())
        .groupBy("seller_risk")
        .agg(F.count(F.lit(1)).alias("seller_count"))
        .transform(lambda df: sorted_small(df, "seller_risk"))
    )


def seller_risk_long(normalized: DataFrame) -> DataFrame:
    """The normalised band measures, one row per band and metric; nulls stay."""
    return normalized.unpivot(
        ["seller_risk"],
        [
            F.col("revenue_norm").alias("Revenue"),
            F.col("review_score_norm").alias("Review Score"),
            F.col("delay_rate_norm").alias("Delay Rate"),
        ],
        "metric",
        "value",
    )


def seller_risk_vs_revenue(scorecard: DataFrame) -> DataFrame:
    """Per seller: late percentage, revenue, risk band and order count."""
    return scorecard.select(
        "seller_id", "percentage_late_deliveries", "total_revenue", "seller_risk", "total_orders"
    )


def _with_mean_guides(df: DataFrame, revenue: str, columns: list[str]) -> DataFrame:
    guides = df.agg(F.avg(revenue).alias("revenue_guide"), F.avg("average_review_score").alias("review_guide"))
    return attach_one_row(df.select(*columns), guides)


def product_revenue_vs_review(segments: DataFrame) -> DataFrame:
    """Per product revenue against mean review, with the chart's mean guides.

    The revenue guide is a mean, unlike the median that splits segments;
    it is for drawing only.
    """
    return _with_mean_guides(
        segments, "total_revenue", ["product_id", "total_revenue", "average_review_score", "total_sales"]
    )


def category_revenue_vs_review(categories: DataFrame) -> DataFrame:
    """Per category revenue against mean review, with the chart's mean guides."""
    return _with_mean_guides(
        categories,
        "total_category_revenue",
        ["product_category_name", "total_category_revenue", "average_review_score", "total_sales"],
    )


def _late_range(scorecard: DataFrame) -> DataFrame:
    x = F.col("percentage_late_deliveries")
    stats = scorecard.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"), F.stddev_samp(x).alias("s")
    )
    same = F.col("lo") == F.col("hi")
    return stats.select(
        "n",
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )


def seller_late_histogram(scorecard: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Sellers in ``bins`` equal-width bins of late percentage, empty bins included.

    Bins are left-closed and the last also holds the maximum; a constant
    column is widened by 0.5 on each side.  A bin index computed by
    division is corrected against the reported bin edges, so every value
    lies in the bin whose edges are printed.  ``high_risk_marker`` is the
    threshold as drawn on the chart (20), not the High Risk band (> 30).
    """
    spark = scorecard.sparkSession
    rng = _late_range(scorecard).select(
        F.col("n").alias("_n"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi")
    )
    n, lo, hi = F.col("_n"), F.col("_lo"), F.col("_hi")
    width = (hi - lo) / F.lit(float(bins))
    x = F.col("percentage_late_deliveries")

    def start(i: Column) -> Column:
        return lo + (i - 1) * width

    def end(i: Column) -> Column:
        return F.when(i == bins, hi).otherwise(lo + i * width)

    guess = F.least(F.greatest(F.floor((x - lo) / width) + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when(x < start(guess), guess - 1)
        .when((guess < bins) & (x >= end(guess)), guess + 1)
        .otherwise(guess)
    )
    counts = (
        attach_one_row(scorecard.where(x.isNotNull()), rng)
        .select(fixed.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("seller_count"))
    )
    domain = attach_one_row(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng).where(n > 0)
    i = F.col("bin")
    return (
        domain.join(counts, "bin", "left")
        .select(
            "bin",
            start(i).alias("bin_start"),
            (lo + i * width).alias("bin_end"),
            F.coalesce(F.col("seller_count"), F.lit(0)).cast("bigint").alias("seller_count"),
            F.lit(HIGH_RISK_MARKER).alias("high_risk_marker"),
        )
        .transform(lambda df: sorted_small(df, "bin"))
    )


def seller_late_density(scorecard: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of seller late percentages on the histogram's count scale.

    Bandwidth is Scott's rule, s * n^(-1/5).  Equal values are grouped
    first; each distinct value then adds its kernel to every grid point
    through a generated array, and the per-point sums are combined with
    map-side partial aggregation.  No rows when n < 2 or s = 0.
    """
    spark = scorecard.sparkSession
    x = F.col("percentage_late_deliveries")
    stats = scorecard.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.min(x).alias("_lo"), F.max(x).alias("_hi"), F.stddev_samp(x).alias("_s")
    )
    n, lo, hi, s = F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("_s")
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    width = (hi - lo) / F.lit(float(bins))
    valid = (n >= 2) & s.isNotNull() & (s > 0)
    grouped = attach_one_row(
        scorecard.where(x.isNotNull()).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("c")), stats
    ).where(valid).select("x", "c", lo.alias("lo"), step.alias("step"), h.alias("h"))
    contributions = grouped.select(
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda j: F.col("c")
                * F.exp(-F.pow(F.col("lo") + j * F.col("step") - F.col("x"), 2) / (2 * F.col("h") * F.col("h"))),
            )
        ).alias("j", "k")
    )
    sums = contributions.groupBy("j").agg(F.sum("k").alias("k"))
    scale = n * width / (n * h * F.lit(math.sqrt(2 * math.pi)))
    grid = attach_one_row(spark.range(points).select(F.col("id").cast("int").alias("j")), stats).where(valid)
    return (
        grid.join(sums, "j", "left")
        .select(
            (F.col("j") + 1).cast("int").alias("point"),
            (lo + F.col("j") * step).alias("x"),
            (scale * F.coalesce(F.col("k"), F.lit(0.0))).alias("density"),
        )
        .transform(lambda df: sorted_small(df, "point"))
    )


__all__ = [
    "HIGH_RISK_MARKER",
    "SEGMENT_LABELS",
    "category_revenue_vs_review",
    "product_revenue_vs_review",
    "product_segment_counts",
    "segment_stack_offsets",
    "seller_late_density",
    "seller_late_histogram",
    "seller_risk_counts",
    "seller_risk_long",
    "seller_risk_vs_revenue",
    "top_categories",
    "top_category_segment_mix",
    "top_risky_sellers",
]

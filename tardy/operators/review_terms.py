"""Words that reviews of late orders use more often than other reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.expressions import attach_one_row
from tardy.operators.facts import order_timings


def late_review_terms(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per term, how many reviews of late and of other orders use it, and the z score of a two-proportion test.

    Terms are the longest runs of letters and combining marks, in lower case; accents stay.  Reviews without a
    message, or whose order has no known delay, are left out, and a repeated review counts once.  ``z_score`` is
    positive for terms of late orders, and null where the test has no spread or a side has no reviews.
    """
    delays = order_timings(orders).where("delivery_delay_days is not null").select("order_id", "is_delayed")
    messages = reviews.where("review_comment_message is not null").groupBy("order_id", "review_id").agg(F.max("review_comment_message").alias("message"))
    told = messages.join(delays, "order_id")
    terms = F.array_distinct(F.split(F.lower("message"), r"[^\p{L}\p{M}]+"))
    late, other = F.count_if("is_delayed"), F.count_if(~F.col("is_delayed"))
    used = told.select("is_delayed", F.explode(terms).alias("term")).where("term <> ''").groupBy("term").agg(late.alias("late_reviews"), other.alias("other_reviews"))
    counted = attach_one_row(used, told.agg(late.alias("_late"), other.alias("_other")))
    a, b, n, m = (F.col(c).cast("double") for c in ("late_reviews", "other_reviews", "_late", "_other"))
    share = F.try_divide(a + b, n + m)
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), m)))
    return counted.select("term", "late_reviews", "other_reviews", F.try_divide(F.try_divide(a, n) - F.try_divide(b, m), spread).alias("z_score"))

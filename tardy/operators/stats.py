"""Statistics that must stay distributed: exact global median and a least-squares line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.expressions import attach_one_row


def exact_median(values: DataFrame, column: str, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``column`` (mean of the two middle values), as one row ``median``.

    Spark's ``median`` merges every distinct value into a single task.
    Here an approximate quantile sketch first brackets the middle ranks:
    with rank error at most n/``accuracy``, the values between the
    quantiles 0.5 -/+ 3/``accuracy`` are guaranteed to hold both middle
    ranks.  Only that bracket - about 6/``accuracy`` of the rows, grouped
    by value so ties collapse - is ranked exactly, with the count of
    values below it as the offset.  Nulls are ignored; no values give a
    null median.
    """
    v = F.col(column).cast("double")
    data = values.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    delta = 3.0 / accuracy
    bounds = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("q"),
    ).select("n", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"))
    tagged = attach_one_row(data, bounds)
    below = tagged.agg(
        F.count_if(F.col("v") < F.col("lo")).alias("below"), F.max("n").alias("n_rows")
    )
    bracket = (
        tagged.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # The bracket is a bounded slice of the data, so one ordered window over it is safe.
    ordered = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = attach_one_row(bracket, below).withColumn("end", F.sum("c").over(ordered) + F.col("below"))
    ranked = ranked.withColumn("start", F.col("end") - F.col("c"))
    n = F.col("n_rows")
    k1 = F.floor((n - 1) / 2)
    k2 = F.floor(n / 2)

    def at_rank(k: Column) -> Column:
        return F.max(F.when((F.col("start") <= k) & (k < F.col("end")), F.col("v")))

    picked = ranked.agg(at_rank(k1).alias("m1"), at_rank(k2).alias("m2"))
    checked = attach_one_row(below.select(F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_all")), picked)
    return checked.select(
        F.when(F.col("n_all") == 0, F.lit(None).cast("double"))
        .when(
            F.col("m1").isNull() | F.col("m2").isNull(),
            F.raise_error(F.lit("exact_median: the quantile bracket missed the middle ranks")).cast("double"),
        )
        .otherwise((F.col("m1") + F.col("m2")) / 2)
        .alias("median")
    )


def least_squares_line(
    n: Column, sx: Column, sy: Column, sxx: Column, sxy: Column, syy: Column
) -> list[Column]:
    """Slope, intercept and r-squared of ``y ~ a + b x`` from exact integer sums.

    The sums are over the rows used (``n`` rows): x, y, x^2, x*y, y^2.  The
    cross products are formed as 38-digit decimals, so the centred sums of
    squares are exact before the last division.  Slope and intercept are
    null for fewer than two rows or zero variance of x; r-squared is also
    null for zero variance of y.
    """
    exact = "decimal(38,0)"
    nd, sxd, syd = n.cast(exact), sx.cast(exact), sy.cast(exact)
    sxx_c = nd * sxx.cast(exact) - sxd * sxd
    sxy_c = nd * sxy.cast(exact) - sxd * syd
    syy_c = nd * syy.cast(exact) - syd * syd
    ok = (n >= 2) & (sxx_c != 0)
    slope = F.when(ok, sxy_c.cast("double") / sxx_c.cast("double"))
    intercept = F.when(ok, (sy.cast("double") - slope * sx.cast("double")) / n.cast("double"))
    r2 = F.when(
        ok & (syy_c != 0),
        (sxy_c.cast("double") * sxy_c.cast("double")) / (sxx_c.cast("double") * syy_c.cast("double")),
    )
    return [slope.alias("slope"), intercept.alias("intercept"), r2.alias("r_squared")]

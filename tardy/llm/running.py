"""Running totals in groups of any size.

A window over a group puts the whole group into one task. Here rows are first cut into ranges of their order, so a large
group spans many tasks; each range adds up its own rows, and what came before a range is added from a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.llm.storage import saved


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """Save rows in ranges of `order` (nulls first) and add `__range` and, to tell equal rows apart, `__row`."""
    numbered = saved(rows.withColumn("__row", F.monotonically_increasing_id()))
    ranged = numbered.repartitionByRange(*(F.col(f"`{c}`").asc_nulls_first() for c in [*order, "__row"]))
    return saved(ranged.withColumn("__range", F.spark_partition_id()))


def with_totals(ranged: DataFrame, group: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add running totals, the row's own value included, over each group in the order of `order` (nulls first).

    `ranged` is what `in_ranges` returns for the group columns followed by the order columns. Null group values form a group.
    """
    place = [F.col(f"`{c}`").asc_nulls_first() for c in [*order, "__row"]]
    inside = Window.partitionBy("__range", *group).orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("__range", *group).agg(*(F.sum(v).alias(f"__{k}") for k, v in totals.items()))
    before = sums.select(F.col("__range").alias("__at"), *(F.col(f"`{c}`").alias(f"__by{i}") for i, c in enumerate(group)), *(F.sum(f"__{k}").over(earlier).alias(f"__{k}") for k in totals))
    # Only the first group of a range can have begun in an earlier one, so this table has at most one row for each range.
    continued = before.where(F.col(f"__{next(iter(totals))}").isNotNull())
    same = F.col("__range") == F.col("__at")
    for i, c in enumerate(group):
        same &= F.col(f"`{c}`").eqNullSafe(F.col(f"__by{i}"))
    local = ranged.withColumns({f"__in_{k}": F.sum(v).over(inside) for k, v in totals.items()})
    joined = local.join(F.broadcast(continued), same, "left")
    zero = lambda k: F.coalesce(f"__{k}", F.lit(0))
    return joined.select(*(F.col(f"`{c}`") for c in ranged.columns), *((F.col(f"__in_{k}") + zero(k)).alias(k) for k in totals))


def with_positions(rows: DataFrame, group: list[str], order: list[str], output: str = "position") -> DataFrame:
    """Number the rows of each group from 0 in the order of `order`; equal rows are numbered in any order."""
    counted = with_totals(in_ranges(rows, *group, *order), group, order, {output: F.lit(1)})
    return counted.withColumn(output, F.col(f"`{output}`") - 1)

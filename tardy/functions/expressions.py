"""Expressions for timestamps, durations, binning and money.

Everything here returns a ``Column`` built from Spark's own functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw timestamp text: date, a space or 'T', then the time, nothing else.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

# Delivery delay buckets: right-closed intervals (lo, hi] and their labels.
DELAY_BUCKET_EDGES = (-100.0, 0.0, 3.0, 7.0, 30.0, float("inf"))
DELAY_BUCKET_LABELS = ("On Time", "1-3 Days", "4-7 Days", "8-30 Days", "30+ Days")

# Seller risk bands on the late-delivery percentage: (-1, 10], (10, 30], (30, 100].
RISK_BAND_EDGES = (-1.0, 10.0, 30.0, 100.0)
RISK_BAND_LABELS = ("Low Risk", "Medium Risk", "High Risk")

# Money is summed as a fixed-point decimal so that totals do not depend on
# the order in which partitions are combined.
MONEY_TYPE = T.DecimalType(18, 3)


def parse_timestamp(column: str | Column, data_type: T.DataType | None = None) -> Column:
    """Parse raw ``YYYY-MM-DD HH:MM:SS`` text into ``timestamp_ntz``.

    A space or a ``T`` may separate date and time.  Any other text, and
    impossible dates such as 30 February or month 00, become null instead
    of failing the job.  Columns that already hold timestamps are passed
    through, so the expression is safe on cleaned tables too.
    """
    col = F.col(column) if isinstance(column, str) else column
    if data_type is not None and not isinstance(data_type, T.StringType):
        if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return col.cast("timestamp_ntz")
        return F.lit(None).cast("timestamp_ntz")
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed whole days from ``start`` to ``end`` (``timestamp_ntz``), floored.

    Two hours across midnight is 0 days and minus one hour is -1 day, which
    is what neither ``datediff`` nor ``timestampdiff(DAY)`` give.  Since the
    time-of-day difference is less than a day, floor((end - start) / 1 day)
    is the calendar-day difference, less one when ``end`` is earlier in its
    day than ``start``.  Every step is zone-free on ``timestamp_ntz``, so the
    result does not depend on the session time zone.  Null when either
    side is null.
    """
    days = F.date_diff(F.to_date(end), F.to_date(start))
    time_of_day = lambda moment: moment - F.to_date(moment).cast("timestamp_ntz")
    earlier_in_day = time_of_day(end) < time_of_day(start)
    return (days - F.when(earlier_in_day, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def cut(column: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``column`` with right-closed bins ``(edges[i], edges[i+1]]``.

    Values at or below the first edge, above the last edge, or null get a
    null label.  ``Bucketizer`` is left-closed, so it is not used.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("cut needs one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = column > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (column <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def label_domain(spark: SparkSession, name: str, labels: Sequence[str]) -> DataFrame:
    """A small table of ``(name, name_order)`` for every label, in bin order.

    Left-joining an aggregate to it keeps empty bins as output rows.
    """
    rows = [(label, i + 1) for i, label in enumerate(labels)]
    schema = T.StructType(
        [T.StructField(name, T.StringType(), False), T.StructField(f"{name}_order", T.IntegerType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def money(column: str | Column) -> Column:
    """A money value as an exact fixed-point decimal."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(MONEY_TYPE)


def money_sum(column: str | Column) -> Column:
    """Exact sum of a money column; null when every value is null."""
    return F.sum(money(column))



def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so the
    broadcast side has a fixed size of one row whatever the data size.
    """
    return df.crossJoin(F.broadcast(one_row))


def sorted_small(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Present a result of a fixed, small number of rows in a given order.

    For outputs bounded by construction (five buckets, three bands, 25
    bins, top-k rows) one partition is sorted locally, which avoids the
    sampling job a global sort plans.
    """
    return df.coalesce(1).sortWithinPartitions(*columns)

"""Incremental delay summary and seller scorecard: orders that a micro-batch touches, totals versioned per batch.

Both tables are sums over orders of each order's contribution, and a
contribution depends on the order's line, review and payment counts
(the fan-out weights).  A late review changes its order's contribution
as a whole.  Every micro-batch therefore writes what it adds to the
counters of its orders, looks up what earlier batches added to the same
orders, and takes the difference between the new and the old
contributions.  It adds those differences to running totals, which are
stored per batch id:

* a replayed batch reads only what the batches before it wrote, so it
  writes the same result again;
* a batch scans the narrow counters of earlier orders, but writes only
  the orders it touches; a small one also joins and aggregates only
  those.  Every
  ``MERGE_EVERY`` batches the counters are merged into one table, so
  that the number of files to scan stays small.

Everything is joins and aggregations of Spark; no order costs a Python
call.  Money is carried as integer thousandths, so totals are exact.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tardy.operators.facts import at_least_one, order_timings
from tardy.sources.tables import conform, list_subfolders
from tardy.streaming.streams import _trigger, file_stream

MERGE_EVERY = 20
# Counter rows of a batch whose orders are few enough to be broadcast.
SMALL_BATCH = 200_000

_ROW_TYPES = {"seller_id": "string", "delay": "bigint", "score": "bigint", "paid_milli": "bigint"}
_COUNTERS = ("n_orders", "n_lines", "n_reviews", "n_scores", "score_sum", "n_payments", "n_paid", "paid_milli")


def tagged_rows(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """The four inputs as one narrow stream of (order_id, kind, seller_id, delay, score, paid_milli)."""

    def tagged(df: DataFrame, kind: str, **values: Column) -> DataFrame:
        columns = [values.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in _ROW_TYPES.items()]
        return df.select("order_id", F.lit(kind).alias("kind"), *columns)

    paid = F.col("payment_value").cast("decimal(18,3)") * 1000
    return (
        tagged(order_timings(orders), "order", delay=F.col("delivery_delay_days"))
        .unionByName(tagged(conform(items, "order_items"), "line", seller_id=F.col("seller_id")))
        .unionByName(tagged(conform(reviews, "order_reviews"), "review", score=F.col("review_score")))
        .unionByName(tagged(conform(payments, "order_payments"), "payment", paid_milli=paid))
    )


def _count_rows(rows: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
    """What one batch's rows add to the counters of each key."""
    of = lambda kind: F.count_if(F.col("kind") == kind)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return rows.groupBy(*keys).agg(
        F.lit(batch_id).cast("bigint").alias("batch"), F.max("delay").alias("delay"), of("order").alias("n_orders"), of("line").alias("n_lines"),
        of("review").alias("n_reviews"), F.count("score").alias("n_scores"), total("score").alias("score_sum"),
        of("payment").alias("n_payments"), F.count("paid_milli").alias("n_paid"), total("paid_milli").alias("paid_milli"),
    )


def _summed(chosen: Column, counters: tuple[str, ...] = _COUNTERS) -> list[Column]:
    """Counters summed over the chosen batches; the delay is that of the newest batch with the order's own row."""
    newest = F.max_by("delay", F.when(chosen & (F.col("n_orders") > 0), F.col("batch"))).alias("delay")
    return [newest, *[F.coalesce(F.sum(F.when(chosen, F.col(c))), F.lit(0)).alias(c) for c in counters]]


def _counted_so_far(rows: DataFrame, keys: list[str], root: str, batch_id: int) -> DataFrame:
    """Store a batch's counters below ``root``; return all counters of the orders it touches, one row per key and batch.

    A large batch gets the counters of all earlier orders: the callers drop orders without a change after the one
    shuffle that they need anyway.  For a small batch, a broadcast picks out its orders before that shuffle.
    """
    spark = rows.sparkSession
    counted = _count_rows(rows, keys, batch_id)
    path = os.path.join(root, f"batch_id={batch_id}")
    counted.write.mode("overwrite").parquet(path)
    read = lambda *paths: spark.read.schema(counted.schema).parquet(*paths)
    current = read(path)
    done = [(kind, int(b)) for kind, _, b in (name.partition("=") for name in list_subfolders(spark, root)) if b]
    merged = max((b for kind, b in done if kind == "merged" and b < batch_id), default=-1)
    paths = [os.path.join(root, f"batch_id={b}") for kind, b in sorted(done) if kind == "batch_id" and merged < b < batch_id]
    if merged >= 0:
        paths.append(os.path.join(root, f"merged={merged}"))
    if not paths:
        return current
    earlier = read(*paths)
    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
        whole = earlier.unionByName(current).groupBy(*keys).agg(F.max("batch").alias("_newest"), *_summed(F.lit(True)))
        whole.withColumnRenamed("_newest", "batch").write.mode("overwrite").parquet(os.path.join(root, f"merged={batch_id}"))
    if current.count() <= SMALL_BATCH:
        touched = F.broadcast(current.select(F.col("order_id").alias("_order")).distinct())
        earlier = earlier.join(touched, F.col("order_id").eqNullSafe(F.col("_order")), "left_semi")
    return earlier.unionByName(current)


def _before_and_after(counted: DataFrame, keys: list[str], batch_id: int, counters: tuple[str, ...] = _COUNTERS) -> DataFrame:
    """Each key's counters ``before`` the batch, with ``sign`` -1, and ``after`` it, with ``sign`` 1, and whether it is ``touched``."""
    return counted.groupBy(*keys).agg(
        F.struct(F.lit(-1).alias("sign"), *_summed(F.col("batch") < batch_id, counters)).alias("before"),
        F.struct(F.lit(1).alias("sign"), *_summed(F.lit(True), counters)).alias("after"),
        (F.max("batch") == batch_id).alias("touched"),
    )


def delay_changes(counted: DataFrame, batch_id: int) -> DataFrame:
    """How a batch changes the summary measures of late and other orders; an order counts once its own row has arrived."""
    lines, reviews, payments = (at_least_one(c) for c in ("n_lines", "n_reviews", "n_payments"))
    sign = F.col("sign")
    sides = _before_and_after(counted, ["order_id"], batch_id).where("touched").select(F.inline(F.array("before", "after")))
    return sides.where("n_orders > 0").select(
        F.coalesce(F.col("delay") > 0, F.lit(False)).alias("is_delayed"),
        sign.alias("d_orders"),
        (sign * F.col("score_sum") * lines * payments).alias("d_score_sum"),
        (sign * F.col("n_scores") * lines * payments).alias("d_n_scores"),
        (sign * F.col("paid_milli") * lines * reviews).alias("d_paid_milli"),
        (sign * F.col("n_paid") * lines * reviews).alias("d_n_paid"),
    )


def _add_totals(spark: SparkSession, deltas: DataFrame, totals_root: str, batch_id: int) -> DataFrame:
    """Totals after ``batch_id``: the totals of the latest earlier batch plus this batch's changes."""
    measures = ["orders", "score_sum", "n_scores", "paid_milli", "n_paid"]
    change = deltas.groupBy("is_delayed").agg(
        *[F.sum(f"d_{m}").cast("decimal(38,0)").alias(m) for m in measures]
    )
    previous = None
    done = sorted(
        int(name.split("=", 1)[1]) for name in list_subfolders(spark, totals_root) if name.startswith("batch_id=")
    )
    earlier = [b for b in done if b < batch_id]
    if earlier:
        previous = spark.read.parquet(os.path.join(totals_root, f"batch_id={earlier[-1]}"))
    combined = change if previous is None else previous.unionByName(change)
    return combined.groupBy("is_delayed").agg(*[F.sum(m).cast("decimal(38,0)").alias(m) for m in measures])


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """The delay impact rows from running totals; groups whose orders net to zero are left out."""
    revenue = F.col("paid_milli").cast("double") / F.lit(1000.0)
    return (
        totals.where(F.col("orders") > 0)
        .select(
            "is_delayed",
            F.try_divide(F.col("score_sum").cast("double"), F.col("n_scores").cast("double")).alias("avg_review_score"),
            F.try_divide(revenue, F.col("n_paid").cast("double")).alias("avg_revenue"),
            revenue.alias("total_revenue"),
            F.col("orders").cast("bigint").alias("total_order"),
        )
        .coalesce(1)
        .sortWithinPartitions("is_delayed")
    )


def start_incremental_delay_impact(
    spark: SparkSession,
    paths: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the delay summary current from the orders that each micro-batch touches.

    ``paths`` and ``schemas`` are keyed by table name (``shop_orders``,
    ``order_items``, ``order_reviews``, ``order_payments``).  Counters
    per order are kept below ``<output_path>_orders`` and running totals
    below ``<output_path>_totals``; the summary table at ``output_path`` is
    rewritten after each batch.
    """
    streams = {name: file_stream(spark, paths[name], schemas[name], max_files_per_trigger) for name in paths}
    rows = tagged_rows(streams["shop_orders"], streams["order_items"], streams["order_reviews"], streams["order_payments"])
    totals_root = output_path.rstrip("/") + "_totals"
    orders_root = output_path.rstrip("/") + "_orders"

    def publish(batch: DataFrame, batch_id: int) -> None:
        counted = _counted_so_far(batch, ["order_id"], orders_root, batch_id)
        totals = _add_totals(spark, delay_changes(counted, batch_id), totals_root, batch_id)
        totals.write.mode("overwrite").parquet(os.path.join(totals_root, f"batch_id={batch_id}"))
        stored = spark.read.parquet(os.path.join(totals_root, f"batch_id={batch_id}"))
        summary_from_totals(stored).write.mode("overwrite").parquet(output_path)

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------------------
# Seller scorecard
# ---------------------------------------------------------------------------

_HISTOGRAM_MEASURES = ("pairs", "rows", "paid_milli", "n_paid", "score_sum", "n_scores")


def seller_changes(counted: DataFrame, batch_id: int) -> DataFrame:
    """How a batch changes the weighted counts per seller and delay: the fan-out rows that each order adds to its sellers.

    Counters are dealt out by order once; the sums per order and per seller of an order and their join all keep that
    partitioning.
    """
    order = ["_order", "_has_order"]  # null equals null
    keyed = counted.withColumns({"_order": F.coalesce("order_id", F.lit("")), "_has_order": F.col("order_id").isNotNull()})
    own, lines = (keyed.where(kind).repartition(*order) for kind in ("seller_id IS NULL", "seller_id IS NOT NULL"))
    orders = _before_and_after(own, order, batch_id, tuple(c for c in _COUNTERS if c != "n_lines")).where("after.n_orders > 0")
    sold = lines.groupBy(*order, "seller_id").agg(
        F.coalesce(F.sum(F.when(F.col("batch") < batch_id, F.col("n_lines"))), F.lit(0)).alias("lines_before"),
        F.sum("n_lines").alias("lines_after"),
        (F.max("batch") == batch_id).alias("sold_now"),
    )
    sides = [F.col(side).withField("n_lines", F.col(f"lines_{side}")) for side in ("before", "after")]
    changed = orders.join(sold, order).where("touched OR sold_now")
    pairs = changed.select("seller_id", F.inline(F.array(*sides))).where("n_orders > 0 AND n_lines > 0")
    sign, lines, reviews, payments = F.col("sign"), F.col("n_lines"), at_least_one("n_reviews"), at_least_one("n_payments")
    return pairs.select(
        "seller_id",
        "delay",
        sign.alias("d_pairs"),
        (sign * lines * reviews * payments).alias("d_rows"),
        (sign * F.col("paid_milli") * lines * reviews).alias("d_paid_milli"),
        (sign * F.col("n_paid") * lines * reviews).alias("d_n_paid"),
        (sign * F.col("score_sum") * lines * payments).alias("d_score_sum"),
        (sign * F.col("n_scores") * lines * payments).alias("d_n_scores"),
    )


def _merge_histogram(spark: SparkSession, deltas: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Per (seller, delay) weighted counts after ``batch_id``: the previous version plus this batch's changes."""
    keys = ["seller_id", "delay"]
    combined = deltas.select(*keys, *[F.col(f"d_{m}").cast("bigint").alias(m) for m in _HISTOGRAM_MEASURES])
    done = sorted(int(name.split("=", 1)[1]) for name in list_subfolders(spark, root) if name.startswith("batch_id="))
    earlier = [b for b in done if b < batch_id]
    if earlier:
        combined = spark.read.parquet(os.path.join(root, f"batch_id={earlier[-1]}")).unionByName(combined)
    merged = combined.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in _HISTOGRAM_MEASURES])
    return merged.where((F.col("pairs") != 0) | (F.col("rows") != 0))


def scorecard_from_histogram(histogram: DataFrame) -> DataFrame:
    """The seller scorecard from per (seller, delay) weighted counts."""
    from tardy.functions.expressions import RISK_BAND_EDGES, RISK_BAND_LABELS, cut

    d = F.col("delay")
    w = F.col("rows")
    known = d.isNotNull()
    measures = histogram.groupBy("seller_id").agg(
        F.sum("pairs").alias("total_orders"),
        F.sum(F.when(known, w)).alias("_n"),
        F.sum(F.when(known, w * d)).alias("_s1"),
        F.sum(F.when(known, w * d * d)).alias("_s2"),
        F.percentile(d, F.array(F.lit(0.5), F.lit(0.9)), w).alias("_pct"),
        F.sum(F.when(d > 0, w).otherwise(F.lit(0))).alias("_late"),
        F.sum(w).alias("_rows"),
        F.sum("paid_milli").alias("_paid"),
        F.sum("n_paid").alias("_n_paid"),
        F.sum("score_sum").alias("_score_sum"),
        F.sum("n_scores").alias("_n_scores"),
    )
    n = F.col("_n")
    exact = "decimal(38,0)"
    numerator = n.cast(exact) * F.col("_s2").cast(exact) - F.col("_s1").cast(exact) * F.col("_s1").cast(exact)
    variance = F.when(
        n >= 2, F.greatest(numerator.cast("double") / (n.cast("double") * (n - 1).cast("double")), F.lit(0.0))
    )
    late_pct = F.lit(100.0) * F.col("_late") / F.col("_rows")
    revenue = F.col("_paid").cast("double") / F.lit(1000.0)
    return measures.select(
        "seller_id",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.try_divide(F.col("_s1").cast("double"), n).alias("avg_delay_days"),
        F.col("_pct")[0].alias("median_delay_days"),
        F.sqrt(variance).alias("delay_std"),
        F.col("_pct")[1].alias("p90_delay"),
        late_pct.alias("percentage_late_deliveries"),
        (F.lit(100.0) - late_pct).alias("on_time_delivery_rate"),
        F.coalesce(revenue, F.lit(0.0)).alias("total_revenue"),
        F.try_divide(revenue, F.col("_n_paid")).alias("average_revenue_per_order"),
        F.try_divide(F.col("_score_sum").cast("double"), F.col("_n_scores")).alias("average_review_score"),
        cut(late_pct, RISK_BAND_EDGES, RISK_BAND_LABELS).alias("seller_risk"),
    )


def start_incremental_seller_scorecard(
    spark: SparkSession,
    paths: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the seller scorecard current from the orders that each micro-batch touches.

    Each micro-batch folds its changes into per (seller, delay) weighted
    counts, stored per batch id below ``<output_path>_histogram``, and
    rewrites the scorecard from them.  The counts hold one row per seller
    and distinct delay, so they grow with sellers and delay range, not
    with orders.
    """
    streams = {name: file_stream(spark, paths[name], schemas[name], max_files_per_trigger) for name in paths}
    rows = tagged_rows(streams["shop_orders"], streams["order_items"], streams["order_reviews"], streams["order_payments"])
    root = output_path.rstrip("/") + "_histogram"
    orders_root = output_path.rstrip("/") + "_orders"

    def publish(batch: DataFrame, batch_id: int) -> None:
        counted = _counted_so_far(batch, ["order_id", "seller_id"], orders_root, batch_id)
        merged = _merge_histogram(spark, seller_changes(counted, batch_id), root, batch_id)
        merged.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))
        stored = spark.read.parquet(os.path.join(root, f"batch_id={batch_id}"))
        scorecard_from_histogram(stored).write.mode("overwrite").parquet(output_path)

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return _trigger(writer, available_now).start()

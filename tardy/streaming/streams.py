"""Structured Streaming jobs that keep the fact and summary tables current.

Inputs are file streams (one folder per table; files are picked up in
modification order).  Every job has a checkpoint folder, so a restarted
job resumes from its saved offsets and state without losing or repeating
input rows.  No watermark is set: rows may arrive after much newer ones
and none is dropped as late, so join and aggregation state is kept for
every order.

* :func:`start_order_facts` appends finished rows to the fact table: a
  line row as soon as both the order and the line have arrived (a
  stream-stream inner join), and one header row per order.  The fact
  table is read with :func:`read_order_facts`, which keeps the header of
  an order only while no line of it has arrived, so late lines never
  need a retraction.
* :func:`start_delay_impact` and :func:`start_seller_scorecard` keep one
  state row per order (or per order and seller) in a streaming
  aggregation and rewrite their small summary table after each
  micro-batch.
* :func:`start_null_profile` keeps per-table null counts in a global
  streaming aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tardy.functions.expressions import money
from tardy.operators import delay, facts, sellers
from tardy.sources.tables import conform

ROW_KIND = "_row_kind"
LINE_ROW, ORDER_ROW = "line", "order"


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, oldest files first.

    A micro-batch takes all files that wait, or at most ``max_files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# ---------------------------------------------------------------------------
# Order facts
# ---------------------------------------------------------------------------


def order_fact_rows(orders: DataFrame, items: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Finished fact rows from streaming orders and lines and a static shopper table."""
    parsed = conform(orders, "shop_orders")
    lines = conform(items, "order_items")
    people = conform(shoppers, "shoppers")
    order_cols = list(parsed.columns)
    people_cols = [c for c in people.columns if c != "customer_id"]
    line_cols = [c for c in lines.columns if c != "order_id"]
    with_lines = facts.left_join(parsed.join(lines, "order_id", "inner"), people, "customer_id").select(
        *order_cols, *people_cols, *line_cols, F.lit(LINE_ROW).alias(ROW_KIND)
    )
    line_types = {f.name: f.dataType for f in lines.schema.fields}
    headers = facts.left_join(parsed, people, "customer_id").select(
        *order_cols,
        *people_cols,
        *[F.lit(None).cast(line_types[c]).alias(c) for c in line_cols],
        F.lit(ORDER_ROW).alias(ROW_KIND),
    )
    return facts.with_delay_metrics(with_lines.unionByName(headers))


def start_order_facts(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    shoppers: DataFrame,
    output_path: str,
    checkpoint_path: str,
    orders_schema: StructType,
    items_schema: StructType,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append finished order fact rows to ``output_path`` as orders and lines arrive."""
    orders = file_stream(spark, orders_path, orders_schema, max_files_per_trigger)
    items = file_stream(spark, items_path, items_schema, max_files_per_trigger)
    rows = order_fact_rows(orders, items, shoppers)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now).start(output_path)


def read_order_facts(spark: SparkSession, output_path: str) -> DataFrame:
    """The order fact table as maintained by :func:`start_order_facts`.

    Line rows are final; an order's header row stands for the order only
    while it has no line row (the left join's null-padded row).
    """
    stored = spark.read.parquet(output_path)
    lines = stored.where(F.col(ROW_KIND) == LINE_ROW)
    headers = stored.where(F.col(ROW_KIND) == ORDER_ROW)
    lone = headers.join(lines.select("order_id"), "order_id", "left_anti")
    columns = [c for c in stored.columns if c != ROW_KIND]
    return lines.select(*columns).unionByName(lone.select(*columns))


# ---------------------------------------------------------------------------
# Delay impact
# ---------------------------------------------------------------------------


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def start_delay_impact(
    spark: SparkSession,
    paths: Mapping[str, str],
    schemas: Mapping[str, StructType],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the delayed versus not-delayed summary current as the four tables stream in.

    ``paths`` and ``schemas`` are keyed by table name (``shop_orders``,
    ``order_items``, ``order_reviews``, ``order_payments``).  State is one
    row per order; after each micro-batch the summary is recomputed from
    the complete per-order table and replaces the output.
    """
    streams = {name: file_stream(spark, paths[name], schemas[name], max_files_per_trigger) for name in paths}
    summary = facts.order_summary(
        streams["shop_orders"], streams["order_reviews"], streams["order_payments"], streams["order_items"]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _overwrite(delay.delay_impact_from_summary(batch), output_path)

    writer = (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------------------
# Seller scorecard
# ---------------------------------------------------------------------------


def order_seller_state(orders: DataFrame, items: DataFrame, reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """One aggregate row per (order, seller) and one per order with a null seller.

    Line rows carry their seller; order, review and payment rows carry a
    null seller, so their group holds the order's delay, review and
    payment summary.  Each group's state is a fixed set of counters.
    """
    timed = facts.order_timings(orders).select(
        "order_id",
        F.lit(None).cast("string").alias("seller_id"),
        F.lit(0).alias("kind"),
        F.col("delivery_delay_days").alias("delay"),
        F.lit(None).cast("bigint").alias("score"),
        F.lit(None).cast("decimal(18,3)").alias("value"),
    )
    lines = conform(items, "order_items").where(F.col("seller_id").isNotNull()).select(
        "order_id",
        "seller_id",
        F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("delay"),
        F.lit(None).cast("bigint").alias("score"),
        F.lit(None).cast("decimal(18,3)").alias("value"),
    )
    scores = conform(reviews, "order_reviews").select(
        "order_id",
        F.lit(None).cast("string").alias("seller_id"),
        F.lit(2).alias("kind"),
        F.lit(None).cast("bigint").alias("delay"),
        F.col("review_score").cast("bigint").alias("score"),
        F.lit(None).cast("decimal(18,3)").alias("value"),
    )
    values = conform(payments, "order_payments").select(
        "order_id",
        F.lit(None).cast("string").alias("seller_id"),
        F.lit(3).alias("kind"),
        F.lit(None).cast("bigint").alias("delay"),
        F.lit(None).cast("bigint").alias("score"),
        money("payment_value").alias("value"),
    )
    kind = F.col("kind")
    return (
        timed.unionByName(lines)
        .unionByName(scores)
        .unionByName(values)
        .groupBy("order_id", "seller_id")
        .agg(
            F.count_if(kind == 0).alias("n_order_rows"),
            F.max(F.when(kind == 0, F.col("delay"))).alias("delivery_delay_days"),
            F.count_if(kind == 1).alias("n_seller_lines"),
            F.count_if(kind == 2).alias("n_reviews"),
            F.count(F.when(kind == 2, F.col("score"))).alias("n_scores"),
            F.sum(F.when(kind == 2, F.col("score"))).alias("score_sum"),
            F.count_if(kind == 3).alias("n_payments"),
            F.count(F.when(kind == 3, F.col("value"))).alias("n_paid"),
            F.sum(F.when(kind == 3, F.col("value"))).alias("paid"),
        )
    )


def pairs_from_state(state: DataFrame) -> DataFrame:
    """(order, seller) rows with their order's summary, from :func:`order_seller_state`."""
    orders = state.where(F.col("seller_id").isNull() & (F.col("n_order_rows") > 0)).select(
        "order_id",
        "delivery_delay_days",
        F.coalesce(F.col("delivery_delay_days") > 0, F.lit(False)).alias("is_delayed"),
        "n_reviews",
        "n_scores",
        "score_sum",
        "n_payments",
        "n_paid",
        "paid",
    )
    pairs = state.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id", "n_seller_lines")
    return pairs.join(orders, "order_id", "inner")


def start_seller_scorecard(
    spark: SparkSession,
    paths: Mapping[str, str],
    schemas: Mapping[str, StructType],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the seller scorecard current as the four order tables stream in."""
    streams = {name: file_stream(spark, paths[name], schemas[name], max_files_per_trigger) for name in paths}
    state = order_seller_state(
        streams["shop_orders"], streams["order_items"], streams["order_reviews"], streams["order_payments"]
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _overwrite(sellers.seller_scorecard_from_pairs(pairs_from_state(batch)), output_path)

    writer = (
        state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------------------
# Null profile
# ---------------------------------------------------------------------------


def start_null_profile(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    output_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep one table's null counts current; the profile of all tables is read with :func:`read_null_profile`."""
    stream = file_stream(spark, path, schema, max_files_per_trigger)
    counts = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(stream.columns)]
    totals = stream.agg(F.count(F.lit(1)).alias("rows"), *counts)
    columns = list(stream.columns)
    out = os.path.join(output_root, table_name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.lit(table_name).alias("table_name"),
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"n{i}").alias("null_count"),
                            F.try_divide(F.lit(100.0) * F.col(f"n{i}"), F.col("rows")).alias("null_pct"),
                        )
                        for i, c in enumerate(columns)
                    ]
                )
            ),
        )
        _overwrite(rows, out)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(checkpoint_root, table_name))
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


def read_null_profile(spark: SparkSession, output_root: str, tables: list[str]) -> DataFrame:
    """The null profile of every streamed table."""
    frames = [spark.read.parquet(os.path.join(output_root, t)) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Alerts for overdue orders, raised while purchases and deliveries stream in.

An order is overdue once the stream's newest event reaches ``overdue_since``: the first moment at which a delivery
counts as late.  Spark's own streaming aggregation keeps the purchase and the delivery of every order, so events may
arrive in any order and none is dropped as late.  Each micro-batch gets the orders that its events touch, and

* orders that aren't due yet wait below ``<output>/waiting``, in one folder per day on which they fall due.  A
  micro-batch reads only the days that stream time has passed since the one before it;
* changes of alerts are appended below ``<output>/alerts``, in one folder per micro-batch;
* the newest event time so far is kept below ``<output>/clock``.

A micro-batch that runs again after a stop writes the same folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy.functions.expressions import whole_days
from tardy.sources.files import materialized
from tardy.sources.tables import list_subfolders
from tardy.streaming.streams import _trigger, file_stream

PURCHASE, DELIVERY = "purchase", "delivery"
EVENT_SCHEMA = "order_id string, event string, event_time timestamp_ntz, order_status string, estimated_delivery timestamp_ntz"
ALERT_SCHEMA = "order_id string, order_status string, overdue_since timestamp_ntz, delivered_at timestamp_ntz, days_late bigint"
ALERT_COLUMNS = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]


def order_progress(events: DataFrame) -> DataFrame:
    """Per order: its status, since when it is overdue, its delivery, days late and its newest event.

    ``overdue_since`` is null without a purchase event or an estimate.  The first delivery counts if there are several,
    and the latest purchase.
    """
    purchase = F.when(F.col("event") == PURCHASE, F.struct("event_time", "estimated_delivery", "order_status"))
    orders = events.groupBy("order_id").agg(
        F.max(purchase).alias("purchase"),
        F.min(F.when(F.col("event") == DELIVERY, F.col("event_time"))).alias("delivered_at"),
        F.max("event_time").alias("newest_event"),
    )
    bought = F.col("purchase.event_time")
    promised = whole_days(bought, F.col("purchase.estimated_delivery"))
    return orders.select(
        "order_id",
        F.col("purchase.order_status").alias("order_status"),
        (bought + F.make_dt_interval((promised + 1).cast("int"))).alias("overdue_since"),
        "delivered_at",
        (whole_days(bought, F.col("delivered_at")) - promised).alias("days_late"),
        "newest_event",
    )


def _earlier_clock(spark: SparkSession, folder: str, batch_id: int):
    """The newest event time before a micro-batch, or None."""
    done = [int(name.split("=")[1]) for name in list_subfolders(spark, folder) if name.startswith("batch_id=")]
    earlier = max((b for b in done if b < batch_id), default=None)
    return None if earlier is None else spark.read.parquet(f"{folder}/batch_id={earlier}").first().newest_event


def _fallen_due(spark: SparkSession, folder: str, batch_id: int, since, until) -> DataFrame | None:
    """Waiting orders that fell due after ``since`` and not after ``until``, as earlier micro-batches left them."""
    days = [f"due_day={since.date()}", f"due_day={until.date()}"]
    passed = [f"{folder}/{name}" for name in list_subfolders(spark, folder) if days[0] <= name <= days[1]]
    if not passed:
        return None
    waiting = spark.read.schema(f"{ALERT_SCHEMA}, due_day string, batch_id bigint").option("basePath", folder).parquet(*passed)
    due = (F.col("overdue_since") > F.lit(since)) & (F.col("overdue_since") <= F.lit(until))
    return waiting.where(due & (F.col("batch_id") < batch_id)).drop("due_day")


def publish_alerts(touched: DataFrame, batch_id: int, output_path: str) -> None:
    """Write what one micro-batch changes: waiting orders, alerts and the clock."""
    spark = touched.sparkSession
    before = _earlier_clock(spark, f"{output_path}/clock", batch_id)
    newest = touched.agg(F.max("newest_event")).first()[0]
    now = max((t for t in (before, newest) if t is not None), default=None)
    if now is None:
        return
    now_column = F.lit(now).cast("timestamp_ntz")
    orders = touched.select(*ALERT_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    (
        orders.where(F.col("overdue_since") > now_column)
        .withColumn("due_day", F.date_format("overdue_since", "yyyy-MM-dd"))
        .repartition("due_day")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("due_day", "batch_id").parquet(f"{output_path}/waiting")
    )
    due = orders.where(F.col("overdue_since") <= now_column)
    fallen = None if before is None else _fallen_due(spark, f"{output_path}/waiting", batch_id, before, now)
    if fallen is not None:
        due = due.unionByName(fallen)
    latest = due.groupBy("order_id").agg(F.max_by(F.struct(*ALERT_COLUMNS[1:], "batch_id"), "batch_id").alias("o")).select("order_id", "o.*")
    on_time = F.coalesce(F.col("delivered_at") < F.col("overdue_since"), F.lit(False))
    # Only an order that was overdue before this micro-batch can have an alert to withdraw.
    alerted = F.lit(False) if before is None else F.col("overdue_since") <= F.lit(before).cast("timestamp_ntz")
    changes = latest.withColumn("withdrawn", on_time).where(~on_time | alerted).drop("batch_id")
    changes.write.mode("overwrite").parquet(f"{output_path}/alerts/batch_id={batch_id}")
    clock = spark.range(1).select(now_column.alias("newest_event"))
    clock.write.mode("overwrite").parquet(f"{output_path}/clock/batch_id={batch_id}")


def start_overdue_alerts(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep alerts current from a folder of Parquet files with order events (``EVENT_SCHEMA``).

    Read the alerts with :func:`read_overdue_alerts`.  The state holds one small row per order, so use the RocksDB state
    store where there are many.
    """
    events = file_stream(spark, events_path, spark.createDataFrame([], EVENT_SCHEMA).schema, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_alerts(materialized(batch), batch_id, output_path)

    writer = order_progress(events).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    return _trigger(writer.foreachBatch(publish), available_now).start()


def read_overdue_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per overdue order, as of the newest event: still open, or delivered late."""
    if not list_subfolders(spark, f"{output_path}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    changes = spark.read.schema(f"{ALERT_SCHEMA}, withdrawn boolean, batch_id bigint").parquet(f"{output_path}/alerts")
    latest = changes.groupBy("order_id").agg(F.max_by(F.struct(*ALERT_COLUMNS[1:], "withdrawn"), "batch_id").alias("o"))
    return latest.where(~F.col("o.withdrawn")).select("order_id", *[f"o.{c}" for c in ALERT_COLUMNS[1:]])

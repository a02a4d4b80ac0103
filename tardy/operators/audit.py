"""Checks of the raw exports before a run: repeated rows, and references to rows that don't exist.

Stored values are compared as they are.  Repeated rows are sought by a hash of the whole row first, and only rows whose
hash occurs more than once are compared by value.  References are checked on distinct values, so a value that a large
share of all rows holds is a single row in the join.  The suspect hashes and the missing values are written before the rows
that hold them are picked out: their size is then known, and while they are few, no whole row is shuffled to find them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.sources.files import materialized

# Referring table and column, and the table and column that must hold the value.
REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shoppers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)
REPEATED = "repeated row"


def repeated_rows(table: DataFrame) -> DataFrame:
    """Each row that occurs more than once, with ``times``, the number of its copies beyond the first.

    Null equals null.
    """
    columns = [F.col(f"`{c}`") for c in table.columns]
    hashed = table.withColumn("_row_hash", F.xxhash64(*columns))
    suspects = hashed.groupBy("_row_hash").count().where("count > 1").select("_row_hash")
    same = hashed.join(materialized(suspects), "_row_hash", "left_semi").groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("times"))
    return same.where("times > 0")


def dangling_rows(table: DataFrame, column: str, target: DataFrame, key: str) -> DataFrame:
    """Rows whose value in ``column`` is not null and that no row of ``target`` holds in ``key``."""
    value = F.col(f"`{column}`")
    used = table.where(value.isNotNull()).select(value.alias("_value")).distinct()
    missing = used.join(target.select(F.col(f"`{key}`").alias("_value")).distinct(), "_value", "left_anti")
    return table.join(materialized(missing), value == F.col("_value"), "left_semi")


def audit_table(tables: Mapping[str, DataFrame], name: str, path: str) -> list[tuple]:
    """Write the failing rows of one table below ``path`` and return its checks as (table, check, checked, failed).

    A failing row keeps its columns and gets ``check_name`` and ``times``, how often it fails that check.
    """
    table = tables[name]
    references = [r for r in REFERENCES if r[0] == name]
    failing = repeated_rows(table).withColumn("check_name", F.lit(REPEATED))
    for _, column, target, key in references:
        rows = dangling_rows(table, column, tables[target], key)
        failing = failing.unionByName(rows.withColumns({"times": F.lit(1).cast("long"), "check_name": F.lit(column)}))
    failing.write.mode("overwrite").parquet(path)
    written = table.sparkSession.read.schema(failing.schema).parquet(path)
    failed = {r["check_name"]: r["n"] for r in written.groupBy("check_name").agg(F.sum("times").alias("n")).collect()}
    totals = table.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{c}`")) for _, c, _, _ in references]).first()
    return [(name, check, rows, failed.get(check, 0)) for check, rows in zip([REPEATED, *(c for _, c, _, _ in references)], totals)]


def export_audit(spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """One row per check of the raw tables, also when nothing fails; failing rows are written to ``<output_dir>/<table>``."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        found = pool.map(lambda name: audit_table(tables, name, os.path.join(output_dir, name)), tables)
        checks = [check for part in found for check in part]
    result = spark.createDataFrame(checks, "table_name string, check_name string, rows_checked bigint, rows_failed bigint")
    return result.withColumn("failed_pct", F.try_divide(F.lit(100.0) * F.col("rows_failed"), F.col("rows_checked")))

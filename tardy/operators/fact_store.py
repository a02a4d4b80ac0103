"""A stored order fact table that a newer export brings up to date, month by month.

The table is a folder.  ``data`` holds its rows in one folder per purchase month, and ``versions`` says for each version
which of these folders make up the table.  A refresh writes only the months in which an order is new, changed or gone,
and then the new version.  Readers take the latest version that was written completely, so a refresh that stops part-way
changes nothing for them.  Folders of older versions are kept.

Every row is stored with a digest of its values.  A refresh therefore reads four narrow columns of the stored rows.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.sources.tables import _exists, list_subfolders

DIGEST, MONTH = "_row_digest", "_month"
NO_MONTH = "none"
VERSION_SCHEMA = "month string, folder string, table_schema string"


def _prepared(facts: DataFrame) -> DataFrame:
    """Fact rows with their purchase month and a digest of all values; null fields don't enter the digest."""
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    values = F.to_json(F.struct(*[F.col(f"`{c}`") for c in sorted(facts.columns)]), exact)
    month = F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit(NO_MONTH))
    return facts.withColumns({DIGEST: F.unhex(F.sha2(values, 256)), MONTH: month})


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in list_subfolders(spark, f"{path}/versions") if name.startswith("version-")]


def _current(spark: SparkSession, path: str) -> tuple[dict[str, str], T.StructType]:
    """Folder of each month and the schema of the rows, from the latest complete version."""
    complete = [v for v in _versions(spark, path) if _exists(spark, f"{path}/versions/{v}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no stored fact table at {path}")
    rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions/{complete[-1]}").collect()
    return {r.month: r.folder for r in rows if r.month is not None}, T.StructType.fromJson(json.loads(rows[0].table_schema))


def _write_months(prepared: DataFrame, path: str) -> dict[str, str]:
    """Write rows to a new folder per month; return the folders, relative to the table."""
    folder = f"data/{uuid4().hex}"
    prepared.write.partitionBy(MONTH).parquet(f"{path}/{folder}")
    names = [n for n in list_subfolders(prepared.sparkSession, f"{path}/{folder}") if n.startswith(f"{MONTH}=")]
    return {n.split("=", 1)[1]: f"{folder}/{n}" for n in names}


def _commit(spark: SparkSession, path: str, months: dict[str, str], schema: T.StructType) -> None:
    """Write a new version: one small row per month, and one that holds only the schema."""
    number = max((int(v.split("-")[1]) for v in _versions(spark, path)), default=0) + 1
    rows = [(month, folder, schema.json()) for month, folder in [(None, None), *sorted(months.items())]]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(f"{path}/versions/version-{number:09d}")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    months, schema = _current(spark, path)
    schema = T.StructType([*schema.fields, T.StructField(DIGEST, T.BinaryType())])
    if not months:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in months.values()])


def create_fact_store(facts: DataFrame, path: str) -> None:
    """Store a fact table for the first time; an error if the folder holds one."""
    if _versions(facts.sparkSession, path):
        raise FileExistsError(f"{path} already holds a fact table")
    _commit(facts.sparkSession, path, _write_months(_prepared(facts), path), facts.schema)


def read_fact_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the stored fact table."""
    return _stored(spark, path).drop(DIGEST)


def compare_facts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Orders whose fact rows differ, as a multiset and with null equal to null, and the months that this touches.

    Equal rows are counted before they meet by order, so no order gathers all its rows in one task.
    """
    narrow = lambda rows, is_fresh: rows.select("order_id", MONTH, DIGEST, "is_delayed", F.lit(is_fresh).alias("fresh"))
    rows = narrow(stored, False).unionByName(narrow(fresh, True))
    is_fresh = F.col("fresh")
    counted = rows.groupBy("order_id", MONTH, DIGEST, "is_delayed").agg(
        F.count_if(is_fresh).alias("now"), F.count_if(~is_fresh).alias("before")
    )
    differs = F.col("now") != F.col("before")
    late = F.coalesce(F.col("is_delayed"), F.lit(False))
    orders = counted.groupBy("order_id").agg(
        F.sum("now").alias("fact_rows"),
        F.sum("before").alias("rows_before"),
        F.bool_or(late & (F.col("now") > 0)).alias("late_now"),
        F.bool_or(late & (F.col("before") > 0)).alias("late_before"),
        F.collect_set(F.when(differs, F.col(MONTH))).alias("months"),
    )
    change = F.when(F.col("rows_before") == 0, "new").when(F.col("fact_rows") == 0, "removed").otherwise("changed")
    return orders.where(F.size("months") > 0).select(
        "order_id", change.alias("change"), "fact_rows", (F.col("late_now") & ~F.col("late_before")).alias("newly_delayed"), "months"
    )


def refresh_fact_store(facts: DataFrame, path: str) -> DataFrame:
    """Bring the stored table up to date with ``facts``; return the orders that are new, changed or removed.

    Columns: ``order_id``, ``change``, ``fact_rows`` after the refresh and ``newly_delayed``.  The list is also kept
    below ``<path>/changes``.  Without any difference no data and no version is written.  Fact tables with other columns
    than the stored one are an error.
    """
    spark = facts.sparkSession
    months, schema = _current(spark, path)
    types = lambda s: sorted((f.name, f.dataType.simpleString()) for f in s.fields)
    if types(schema) != types(facts.schema):
        raise ValueError(f"the fact table at {path} has other columns than the new rows")
    fresh = _prepared(facts)
    stored = _stored(spark, path).withColumn(MONTH, F.coalesce(F.date_format("order_purchase_timestamp", "yyyy-MM"), F.lit(NO_MONTH)))
    listed = f"{path}/changes/{uuid4().hex}"
    compare_facts(stored, fresh).write.parquet(listed)
    changes = spark.read.parquet(listed)
    touched = [r.month for r in changes.select(F.explode("months").alias("month")).distinct().collect()]
    if touched:
        written = _write_months(fresh.where(F.col(MONTH).isin(touched)), path)
        kept = {month: folder for month, folder in months.items() if month not in touched}
        _commit(spark, path, kept | written, schema)
    return changes.drop("months")

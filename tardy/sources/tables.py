"""Raw table names, the columns each stage needs, and loading by name."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight raw marketplace exports, in the order the cleaning job visits them.
RAW_TABLES = (
    "shop_orders",
    "order_items",
    "order_reviews",
    "order_payments",
    "shoppers",
    "products",
    "sellers",
    "geolocation",
)

# Columns each stage reads, with the type the stage works in.  Other
# columns pass through unchanged.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "shoppers": {"customer_id": "string"},
    "order_items": {
        "order_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "price": "double",
        "freight_value": "double",
    },
    "products": {"product_id": "string", "product_category_name": "string"},
    "order_reviews": {"order_id": "string", "review_score": "bigint"},
    "order_payments": {"order_id": "string", "payment_value": "double"},
}

# Types of the non-key columns as the fact tables expose them.
FACT_COLUMN_TYPES: dict[str, str] = {
    "order_status": "string",
    "order_delivered_carrier_date": "timestamp_ntz",
    "customer_unique_id": "string",
    "customer_zip_code_prefix": "bigint",
    "customer_city": "string",
    "customer_state": "string",
    "order_item_id": "bigint",
    "shipping_limit_date": "timestamp_ntz",
    "product_name_length": "bigint",
    "product_description_length": "bigint",
    "product_photos_qty": "bigint",
    "product_weight_g": "bigint",
    "product_length_cm": "bigint",
    "product_height_cm": "bigint",
    "product_width_cm": "bigint",
}


class MissingColumnsError(ValueError):
    """A table lacks columns a stage needs; the message names them."""


class MissingTableError(FileNotFoundError):
    """A stage input table does not exist; the message names it."""


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name; fail with its name when it is absent."""
    path = table_path(data_dir, name)
    if not _exists(spark, path):
        raise MissingTableError(f"input table {name!r} not found at {path}")
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """Read several tables by name into a dict."""
    return {name: read_table(spark, data_dir, name) for name in names}


def check_columns(df: DataFrame, required: Iterable[str], table: str = "table") -> DataFrame:
    """Return ``df`` unchanged, or raise naming every required column it lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df


def conform(df: DataFrame, table: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Check a stage input and cast its required columns to the stage types.

    Raw text timestamps are parsed; columns already typed are cast.  Cleaning
    may have narrowed integer widths; casting back keeps stage outputs stable.
    """
    from tardy.functions.expressions import parse_timestamp

    required = REQUIRED_COLUMNS.get(table, {}) if types is None else types
    check_columns(df, required, table)
    typed = dict(required)
    for name, dtype in FACT_COLUMN_TYPES.items():
        if name in df.columns and name not in typed:
            typed[name] = dtype
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for name, dtype in typed.items():
        if name not in fields:
            continue
        if dtype == "timestamp_ntz":
            exprs[name] = parse_timestamp(name, fields[name])
        elif fields[name].simpleString() != dtype:
            exprs[name] = F.col(name).cast(dtype)
    return df.withColumns(exprs) if exprs else df


def load_stage(spark: SparkSession, data_dir: str, table: str, conform_types: bool = True) -> DataFrame:
    """Load a stage input table by name and check its required columns."""
    df = read_table(spark, data_dir, table)
    if conform_types:
        return conform(df, table)
    return check_columns(df, REQUIRED_COLUMNS.get(table, {}), table)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_table_files(spark: SparkSession, folder: str, suffix: str = ".csv", folders: bool = True) -> dict[str, str]:
    """Files, or also ``folders`` of files, directly in ``folder`` whose name ends in ``suffix``, keyed by the name without it.

    Raises ``FileNotFoundError`` when the folder is missing or holds no such file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"input folder {folder} does not exist")
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith((".", "_")) and (folders or status.isFile()):
            found[name[: -len(suffix)]] = status.getPath().toString()
    if not found:
        raise FileNotFoundError(f"input folder {folder} holds no {suffix} files")
    return dict(sorted(found.items()))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())

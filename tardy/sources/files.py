"""CSV and Parquet readers and writers for raw, cleaned and analysis tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.session import job_dir

# Text read as missing in a CSV export, besides an empty field.
CSV_NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Ids of random hexadecimal digits fill most of the tables; unlike Spark's default codec, this one halves them.
PARQUET_CODEC = "zstd"

# Marker the reader gives a quoted empty field, so that it can be told apart
# from an unquoted empty field (null) and turned back into the empty string.
_QUOTED_EMPTY = "\u0000"

# Text that may cast to each type. Anything else surely doesn't, and is told apart without the cost of a failing cast.
_MAY_CAST = {
    "bigint": r"^[^0-9A-Za-z]*[0-9]+[^0-9A-Za-z]*$",
    "double": r"(?i)^[^0-9a-z]*(?:[0-9]+(?:\.[0-9]*)?(?:e[+-]?[0-9]+)?[fd]?|0x[0-9a-f.]+p[+-]?[0-9]+[fd]?|nan|inf|infinity)[^0-9a-z]*$",
    "boolean": r"(?i)^[^0-9a-z]*(?:t|true|y|yes|1|f|false|n|no|0)[^0-9a-z]*$",
}

_CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _has_records_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether a CSV export may hold a record that isn't exactly one line.

    Once doubled quotes and whole quoted fields are taken out, only a field that goes on in the next line leaves a quote.
    Stray quotes, carriage returns, byte order marks and blank lines count as well, as line by line they read differently.
    """
    line = F.col("value")
    rest = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '(^|,)"[^"]*"(?=,|$)', "$1")
    odd = rest.contains('"') | line.rlike("[\r\ufeff]") | line.rlike(r"^[\x00-\x20]+$")
    return not spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export with every column as text.

    Quoted fields may span lines and hold doubled quotes.  White space is
    kept.  The null tokens of ``CSV_NULL_TOKENS`` become null.  A file is
    split across tasks unless ``multi_line`` is set and a record in it spans
    lines; such large exports should be converted to Parquet after this first read.
    """
    whole = multi_line and _has_records_over_lines(spark, path)
    raw = spark.read.options(**_CSV_DIALECT).option("multiLine", str(whole).lower()).csv(path)
    tokens = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS])
    return raw.select(
        *[F.when(~F.array_contains(tokens, F.col(c)), F.col(c)).alias(c) for c in raw.columns]
    )


def infer_types(df: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Give each text column the narrowest of bigint, double, boolean or string.

    A column becomes a number when every non-null value casts to it; numbers
    are tried first because ``1`` also casts to boolean.  A column without
    any value stays text, and so do columns named in
    ``keep_text`` stay text.  One aggregation decides all columns.
    """
    candidates = [c for c in df.columns if c not in keep_text]
    if not candidates:
        return df
    checks = []
    for c in candidates:
        col = F.col(c)
        for kind, pattern in _MAY_CAST.items():
            value = F.when(col.rlike(pattern), col.try_cast(kind))
            checks.append(F.count_if(col.isNotNull() & value.isNull()).alias(f"{c}\u0000{kind}"))
    row = df.agg(*checks, *(F.count(c).alias(c) for c in candidates)).first()
    casts = {}
    for c in candidates:
        if row[c] == 0:
            continue
        for kind in _MAY_CAST:
            if row[f"{c}\u0000{kind}"] == 0:
                casts[c] = F.col(c).try_cast(kind)
                break
    return df.withColumns(casts) if casts else df


def read_csv_table(
    spark: SparkSession, path: str, keep_text: tuple[str, ...] = (), multi_line: bool = True
) -> DataFrame:
    """Read a headed CSV export with inferred column types."""
    return infer_types(read_csv_text(spark, path, multi_line=multi_line), keep_text=keep_text)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a headed CSV folder, replacing earlier output.

    Text keeps its leading and trailing white space, quotes are doubled, an
    empty text is written as ``""`` and null as an empty field, so reading
    the folder back with :func:`read_csv_text` semantics gives the same
    values.  Timestamps are written as ``YYYY-MM-DD HH:MM:SS``.
    """
    (
        df.write.mode("overwrite")
        .options(**_CSV_DIALECT)
        .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
        .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_folder_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder written by :func:`write_csv` with every column as text.

    An empty field is null and ``""`` is the empty string, as written.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = (
        spark.read.options(**_CSV_DIALECT)
        .option("multiLine", "true")
        .option("emptyValue", _QUOTED_EMPTY)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns]
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write an analysis table, replacing earlier output.

    Parquet by default; ``fmt="csv"`` writes a headed CSV folder instead.
    """
    if fmt == "parquet":
        df.write.mode("overwrite").option("compression", PARQUET_CODEC).parquet(path)
    elif fmt == "csv":
        write_csv(df, path)
    else:
        raise ValueError(f"unknown output format {fmt!r}")


def read_written(spark: SparkSession, path: str, fmt: str = "parquet", columns: list[str] | None = None) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if columns is None:
        raise ValueError("reading CSV output back needs the column names")
    return read_csv_folder_as_text(spark, path, columns)


def read_typed(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by :func:`write_table`, with the column types it had."""
    table = read_written(spark, path, fmt, schema.names)
    return table if fmt == "parquet" else table.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])


def materialized(df: DataFrame) -> DataFrame:
    """Write a table to a new folder below ``spark.checkpoint.dir`` and return it as read from there.

    For a result that several later steps use, so that its inputs are read once.
    """
    path = job_dir(df.sparkSession, "intermediate", uuid4().hex)
    df.write.option("compression", PARQUET_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Profiling and cleaning of raw tables.

Cleaning a table is one pass over it once its profile is known:

1. text columns whose lower-cased name contains ``date``, ``timestamp``
   or ``_at`` are parsed into timestamps; unparseable text becomes null;
2. text columns with 2 to 9 distinct non-null values are marked
   categorical (column metadata ``{"categorical": true}``);
3. integer columns without nulls get the narrowest width their minimum
   and maximum fit (the logical type is reported, the column is cast to
   the smallest Spark type that holds it);
4. columns whose null fraction is at least the high threshold (0.9) are
   dropped;
5. rows with a null in any remaining column whose null fraction is below
   the low threshold (0.05) are dropped.

Every fraction, range and distinct count is measured after parsing and
before any row is dropped.  The profile is one aggregation per table; all
tables are profiled in a single Spark job (a union of one-row
aggregates), and only the per-column profile rows reach the driver.
Exact distinct counts are needed only for columns whose approximate
count is small, so a second job computes ``size(collect_set(...))`` for
those shortlisted columns alone, with bounded buffers.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.functions.expressions import parse_timestamp
from tardy.sources.files import read_written, write_table

log = logging.getLogger(__name__)

HIGH_MISSING_THRESHOLD = 0.9
LOW_MISSING_THRESHOLD = 0.05

# Substrings of a lower-cased column name that mark it as a timestamp.
TIMESTAMP_NAME_PARTS = ("date", "timestamp", "_at")

# A text column is categorical with this many distinct non-null values.
CATEGORICAL_MIN_DISTINCT = 2
CATEGORICAL_MAX_DISTINCT = 9

# Columns whose approximate distinct count is at most this get an exact count.
EXACT_DISTINCT_SHORTLIST = 64
# HyperLogLog sketch size (log2 of buckets): relative standard error about 0.8%.
HLL_LG_CONFIG_K = 14

# Unsigned and signed integer widths: logical name, inclusive range, Spark type.
UNSIGNED_WIDTHS = (
    ("uint8", 0, 255, "smallint"),
    ("uint16", 0, 65_535, "int"),
    ("uint32", 0, 4_294_967_295, "bigint"),
)
SIGNED_WIDTHS = (
    ("int8", -128, 127, "tinyint"),
    ("int16", -32_768, 32_767, "smallint"),
    ("int32", -2_147_483_648, 2_147_483_647, "int"),
)

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FIXED_WIDTH_BYTES = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
    "boolean": 1,
    "date": 4,
    "timestamp": 8,
    "timestamp_ntz": 8,
}


def is_timestamp_name(name: str) -> bool:
    """Whether cleaning parses a text column of this name as a timestamp."""
    lowered = name.lower()
    return any(part in lowered for part in TIMESTAMP_NAME_PARTS)


def auto_timestamp_columns(df: DataFrame) -> list[str]:
    """Text columns selected for timestamp parsing by name alone."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and is_timestamp_name(f.name)]


def without_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into null, so that profiles and filters agree on what is missing."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in floats}) if floats else df


def midnight_for_dates(df: DataFrame) -> DataFrame:
    """Add midnight to texts that hold only a date, in the columns that cleaning parses as timestamps."""
    only_date = lambda c: F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}\z")
    return df.withColumns({c: F.when(only_date(c), F.concat(c, F.lit(" 00:00:00"))).otherwise(F.col(c)) for c in auto_timestamp_columns(df)})


def coerce_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the named columns into timestamps; names the table lacks are ignored."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = {c: parse_timestamp(c, fields[c]) for c in columns if c in fields}
    return df.withColumns(exprs) if exprs else df


def coercion_losses(df: DataFrame, columns: Iterable[str], table_name: str) -> DataFrame:
    """Per parsed column, values that were non-null text but parse to null."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in fields]
    if not present:
        schema = "table_name string, column_name string, lost_values bigint"
        return df.sparkSession.createDataFrame([], schema)
    counts = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c).isNotNull() & parse_timestamp(c, fields[c]).isNull()).alias("lost_values"),
        )
        for c in present
    ]
    return df.agg(F.array(*counts).alias("_c")).select(F.lit(table_name).alias("table_name"), F.inline("_c"))


def integer_logical_type(min_value: int | None, max_value: int | None, has_nulls: bool) -> tuple[str, str | None]:
    """The narrowest logical integer width and the Spark type that holds it.

    A column with a null, or without values, keeps ``int64``.
    """
    if has_nulls or min_value is None or max_value is None:
        return "int64", None
    widths = UNSIGNED_WIDTHS if min_value >= 0 else SIGNED_WIDTHS
    for name, lo, hi, spark_type in widths:
        if lo <= min_value and max_value <= hi:
            return name, spark_type
    return "int64", None


def integer_logical_type_expr(min_value: Column, max_value: Column, has_nulls: Column) -> Column:
    """:func:`integer_logical_type` as a column expression."""
    unsigned = None
    for name, lo, hi, _ in UNSIGNED_WIDTHS:
        cond = max_value <= F.lit(hi)
        unsigned = F.when(cond, F.lit(name)) if unsigned is None else unsigned.when(cond, F.lit(name))
    signed = None
    for name, lo, hi, _ in SIGNED_WIDTHS:
        cond = (min_value >= F.lit(lo)) & (max_value <= F.lit(hi))
        signed = F.when(cond, F.lit(name)) if signed is None else signed.when(cond, F.lit(name))
    return (
        F.when(has_nulls | min_value.isNull(), F.lit("int64"))
        .when(min_value >= 0, F.coalesce(unsigned, F.lit("int64")))
        .otherwise(F.coalesce(signed, F.lit("int64")))
    )


# ---------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------


@dataclass
class ColumnProfile:
    name: str
    type_before: str
    parsed: bool
    nulls_raw: int
    nulls: int
    min_value: int | None
    max_value: int | None
    approx_distinct: int
    exact_distinct: int | None = None

    @property
    def is_integer(self) -> bool:
        return self.type_before in ("tinyint", "smallint", "int", "bigint")

    @property
    def is_text(self) -> bool:
        return self.type_before == "string" and not self.parsed

    @property
    def distinct(self) -> int:
        return self.exact_distinct if self.exact_distinct is not None else self.approx_distinct


@dataclass
class TableProfile:
    name: str
    rows: int
    columns: list[ColumnProfile] = field(default_factory=list)

    def column(self, name: str) -> ColumnProfile:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def null_fraction(self, column: ColumnProfile) -> float | None:
        return column.nulls / self.rows if self.rows else None


def approx_distinct(column: Column, data_type: T.DataType, lg_config_k: int = HLL_LG_CONFIG_K) -> Column:
    """Estimated distinct non-null values from a DataSketches HyperLogLog sketch.

    The sketch is a compact binary buffer per task, merged map-side, so
    its cost does not depend on the precision the way a wide aggregation
    buffer does.  Small counts are exact.  Types the sketch does not take
    are hashed through their text form.
    """
    if not isinstance(data_type, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        column = column.cast("string")
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)), F.lit(0)).cast("bigint")


def profile_rows(name: str, df: DataFrame) -> DataFrame:
    """One aggregation over a table, as one row per column of its profile."""
    df = without_nan(df)
    parsed_cols = set(auto_timestamp_columns(df))
    structs = []
    for position, f in enumerate(df.schema.fields):
        raw = F.col(f.name)
        value = parse_timestamp(f.name, f.dataType) if f.name in parsed_cols else raw
        is_int = isinstance(f.dataType, _INTEGER_TYPES)
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(f.dataType.simpleString()).alias("type_before"),
                F.lit(f.name in parsed_cols).alias("parsed"),
                F.count_if(raw.isNull()).alias("nulls_raw"),
                F.count_if(value.isNull()).alias("nulls"),
                (F.min(raw).cast("bigint") if is_int else F.lit(None).cast("bigint")).alias("min_value"),
                (F.max(raw).cast("bigint") if is_int else F.lit(None).cast("bigint")).alias("max_value"),
                approx_distinct(raw, f.dataType).alias("approx_distinct"),
            )
        )
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*structs).alias("_c"))
    return agg.select(F.lit(name).alias("table_name"), "rows", F.inline("_c"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def profile_tables(
    tables: Mapping[str, DataFrame], exact_shortlist: int = EXACT_DISTINCT_SHORTLIST
) -> dict[str, TableProfile]:
    """Profiles of several tables: one job for the profile, one for exact small distinct counts."""
    rows = _union_all([profile_rows(name, df) for name, df in tables.items()]).collect()
    profiles: dict[str, TableProfile] = {name: TableProfile(name, 0) for name in tables}
    for r in sorted(rows, key=lambda r: (r["table_name"], r["position"])):
        p = profiles[r["table_name"]]
        p.rows = r["rows"]
        p.columns.append(
            ColumnProfile(
                r["column_name"],
                r["type_before"],
                r["parsed"],
                r["nulls_raw"],
                r["nulls"],
                r["min_value"],
                r["max_value"],
                r["approx_distinct"],
            )
        )
    shortlist = {
        name: [c.name for c in p.columns if c.approx_distinct <= exact_shortlist] for name, p in profiles.items()
    }
    frames = []
    for name, cols in shortlist.items():
        if not cols:
            continue
        sizes = [
            F.struct(F.lit(c).alias("column_name"), F.size(F.collect_set(F.col(c))).cast("bigint").alias("n"))
            for c in cols
        ]
        frames.append(tables[name].agg(F.array(*sizes).alias("_c")).select(F.lit(name).alias("table_name"), F.inline("_c")))
    if frames:
        for r in _union_all(frames).collect():
            profiles[r["table_name"]].column(r["column_name"]).exact_distinct = r["n"]
    for p in profiles.values():
        _order_columns(p, tables[p.name])
    return profiles


def _order_columns(profile: TableProfile, df: DataFrame) -> None:
    order = {name: i for i, name in enumerate(df.columns)}
    profile.columns.sort(key=lambda c: order[c.name])


# ---------------------------------------------------------------------------
# Cleaning plan
# ---------------------------------------------------------------------------


@dataclass
class CleaningPlan:
    """What cleaning does to one table, decided from its profile."""

    table: str
    rows_before: int
    parsed: list[str]
    categorical: dict[str, int]
    integer_types: dict[str, tuple[str, str | None]]
    null_fractions: dict[str, float | None]
    dropped: list[str]
    important: list[str]

    def type_after(self, column: ColumnProfile) -> str:
        if column.parsed:
            return "timestamp"
        if column.name in self.categorical:
            return "category"
        if column.is_integer:
            return self.integer_types[column.name][0]
        return column.type_before


def plan_cleaning(
    profile: TableProfile,
    high_missing_threshold: float = HIGH_MISSING_THRESHOLD,
    low_missing_threshold: float = LOW_MISSING_THRESHOLD,
) -> CleaningPlan:
    """Decide parsing, categoricals, widths, dropped columns and row filter for a table."""
    fractions = {c.name: profile.null_fraction(c) for c in profile.columns}
    dropped = [c.name for c in profile.columns if fractions[c.name] is not None and fractions[c.name] >= high_missing_threshold]
    important = sorted(
        c.name
        for c in profile.columns
        if c.name not in dropped and fractions[c.name] is not None and fractions[c.name] < low_missing_threshold
    )
    categorical = {
        c.name: c.distinct
        for c in profile.columns
        if c.is_text and CATEGORICAL_MIN_DISTINCT <= c.distinct <= CATEGORICAL_MAX_DISTINCT
    }
    integer_types = {
        c.name: integer_logical_type(c.min_value, c.max_value, c.nulls_raw > 0) for c in profile.columns if c.is_integer
    }
    return CleaningPlan(
        table=profile.name,
        rows_before=profile.rows,
        parsed=[c.name for c in profile.columns if c.parsed],
        categorical=categorical,
        integer_types=integer_types,
        null_fractions=fractions,
        dropped=dropped,
        important=important,
    )


def apply_cleaning(df: DataFrame, plan: CleaningPlan, narrow: bool = True) -> DataFrame:
    """The cleaned table: one projection and one filter over the raw rows."""
    df = without_nan(df)
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name in df.columns:
        if name in plan.dropped:
            continue
        col = F.col(name)
        if name in plan.parsed:
            col = parse_timestamp(name, fields[name])
        elif narrow and name in plan.integer_types and plan.integer_types[name][1] is not None:
            spark_type = plan.integer_types[name][1]
            if spark_type != fields[name].simpleString():
                col = col.cast(spark_type)
        if name in plan.categorical:
            col = col.alias(name, metadata={"categorical": True})
        else:
            col = col.alias(name)
        exprs.append(col)
    cleaned = df.select(*exprs)
    if plan.important:
        cleaned = cleaned.dropna(how="any", subset=plan.important)
    return cleaned


def clean_table(
    df: DataFrame,
    name: str = "table",
    high_missing_threshold: float = HIGH_MISSING_THRESHOLD,
    low_missing_threshold: float = LOW_MISSING_THRESHOLD,
) -> tuple[DataFrame, CleaningPlan]:
    """Clean one table: profile it, then parse, drop sparse columns and incomplete rows."""
    profile = profile_tables({name: df})[name]
    plan = plan_cleaning(profile, high_missing_threshold, low_missing_threshold)
    return apply_cleaning(df, plan), plan


# ---------------------------------------------------------------------------
# Profile reports
# ---------------------------------------------------------------------------


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and percentage for every column of every table, over raw values."""
    frames = []
    for name, df in tables.items():
        counts = [
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"))
            for c in df.columns
        ]
        frames.append(
            without_nan(df).agg(F.count(F.lit(1)).alias("_rows"), F.array(*counts).alias("_c")).select(
                F.lit(name).alias("table_name"), "_rows", F.inline("_c")
            )
        )
    return _union_all(frames).select(
        "table_name",
        "column_name",
        "null_count",
        F.try_divide(F.lit(100.0) * F.col("null_count"), F.col("_rows")).alias("null_pct"),
    )


def auto_timestamps(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The columns cleaning parses as timestamps, found by name."""
    rows = [(name, c) for name, df in tables.items() for c in auto_timestamp_columns(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def narrow_integers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Minimum, maximum, nulls and narrowest logical width of every integer column."""
    frames = []
    for name, df in tables.items():
        ints = [f.name for f in df.schema.fields if isinstance(f.dataType, _INTEGER_TYPES)]
        if not ints:
            continue
        stats = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.min(c).cast("bigint").alias("min_value"),
                F.max(c).cast("bigint").alias("max_value"),
                (F.count_if(F.col(c).isNull()) > 0).alias("has_nulls"),
            )
            for c in ints
        ]
        frames.append(df.agg(F.array(*stats).alias("_c")).select(F.lit(name).alias("table_name"), F.inline("_c")))
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame(
            [], "table_name string, column_name string, min_value bigint, max_value bigint, has_nulls boolean, logical_type string"
        )
    return _union_all(frames).withColumn(
        "logical_type", integer_logical_type_expr(F.col("min_value"), F.col("max_value"), F.col("has_nulls"))
    )


def drop_sparse_columns(tables: Mapping[str, DataFrame], high_missing_threshold: float = HIGH_MISSING_THRESHOLD) -> DataFrame:
    """Columns whose null fraction after parsing is at least the high threshold."""
    frames = []
    for name, df in tables.items():
        parsed = coerce_timestamps(without_nan(df), auto_timestamp_columns(df))
        counts = [
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls")) for c in parsed.columns
        ]
        frames.append(
            parsed.agg(F.count(F.lit(1)).alias("_rows"), F.array(*counts).alias("_c")).select(
                F.lit(name).alias("table_name"), "_rows", F.inline("_c")
            )
        )
    fraction = F.try_divide(F.col("nulls").cast("double"), F.col("_rows"))
    return (
        _union_all(frames)
        .select("table_name", "column_name", fraction.alias("null_fraction"))
        .where(F.col("null_fraction") >= F.lit(high_missing_threshold))
    )


def profile_frame(spark: SparkSession, profiles: Mapping[str, TableProfile], plans: Mapping[str, CleaningPlan]) -> DataFrame:
    """Per table and column: type before and after cleaning, distinct count and null fraction."""
    rows = []
    for name, p in profiles.items():
        plan = plans[name]
        for c in p.columns:
            rows.append(
                (
                    name,
                    c.name,
                    c.type_before,
                    plan.type_after(c),
                    c.nulls_raw,
                    c.distinct,
                    c.name not in plan.dropped,
                )
            )
    schema = (
        "table_name string, column_name string, type_before string, type_after string, "
        "nulls_before bigint, distinct_values bigint, kept boolean"
    )
    return spark.createDataFrame(rows, schema)


def detect_categoricals(spark: SparkSession, plans: Mapping[str, CleaningPlan]) -> DataFrame:
    """Text columns with 2 to 9 distinct non-null values, after timestamp parsing."""
    rows = [(name, c, n) for name, plan in plans.items() for c, n in plan.categorical.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, distinct_values bigint")


def drop_incomplete_rows(tables: Mapping[str, DataFrame], plans: Mapping[str, CleaningPlan]) -> DataFrame:
    """Per table: the columns deciding the row filter, and row counts before and after."""
    frames = []
    for name, df in tables.items():
        plan = plans[name]
        kept = apply_cleaning(df, plan, narrow=False)
        frames.append(
            kept.agg(F.count(F.lit(1)).alias("rows_after")).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(c) for c in plan.important]).cast("array<string>").alias("important_columns"),
                F.lit(plan.rows_before).cast("bigint").alias("rows_before"),
                "rows_after",
            )
        )
    return _union_all(frames)


def cleaning_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    profiles: Mapping[str, TableProfile],
    plans: Mapping[str, CleaningPlan],
) -> DataFrame:
    """Per table and column: types and null counts before and after cleaning, and survival."""
    frames = []
    for name, df in tables.items():
        cleaned = apply_cleaning(df, plans[name])
        counts = [
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls_after"))
            for c in cleaned.columns
        ]
        if counts:
            frames.append(cleaned.agg(F.array(*counts).alias("_c")).select(F.lit(name).alias("table_name"), F.inline("_c")))
    base = profile_frame(spark, profiles, plans)
    after = _union_all(frames)
    return base.join(after, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "type_before", "type_after", "nulls_before", "nulls_after", "kept"
    )


def type_profile(spark: SparkSession, profiles: Mapping[str, TableProfile], plans: Mapping[str, CleaningPlan]) -> DataFrame:
    """Each column's stored type and its type after cleaning's conversions."""
    return profile_frame(spark, profiles, plans).select("table_name", "column_name", "type_before", "type_after")


def approx_distinct_profile(spark: SparkSession, profiles: Mapping[str, TableProfile]) -> DataFrame:
    """Approximate distinct non-null values per column; exact for small counts."""
    rows = [(name, c.name, c.distinct) for name, p in profiles.items() for c in p.columns]
    return spark.createDataFrame(rows, "table_name string, column_name string, approx_distinct bigint")


# ---------------------------------------------------------------------------
# Cleaning every table and writing the results
# ---------------------------------------------------------------------------


def _size_expr(df: DataFrame) -> Column:
    parts = []
    for f in df.schema.fields:
        kind = f.dataType.simpleString()
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)).cast("bigint"))
        else:
            parts.append(F.lit(_FIXED_WIDTH_BYTES.get(kind, 8)).cast("bigint"))
    if not parts:
        return F.lit(0).cast("bigint")
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


@dataclass
class CleanedTable:
    name: str
    path: str
    plan: CleaningPlan
    original_cols: int
    final_cols: int
    final_rows: int
    data_size_mb: float
    schema: T.StructType
    report: list[tuple] = field(default_factory=list)


def clean_and_write(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    fmt: str = "parquet",
    high_missing_threshold: float = HIGH_MISSING_THRESHOLD,
    low_missing_threshold: float = LOW_MISSING_THRESHOLD,
    max_parallel: int = 4,
) -> tuple[dict[str, CleanedTable], dict[str, str]]:
    """Clean every table and write each as ``<output_dir>/<name>_cleaned``.

    Row counts, null counts and data sizes come from an ``Observation`` on
    the write, so no second pass is needed.  ``<output_dir>_report``
    keeps each column's type and null count before and after.  A table that fails is logged and
    skipped; the failures are returned with the results.
    """
    results: dict[str, CleanedTable] = {}
    failures: dict[str, str] = {}
    try:
        profiles = profile_tables(tables)
    except Exception:
        # One table broke the shared profiling job: profile them one by one
        # so that only the failing table is skipped.
        profiles = {}
        for name, df in tables.items():
            try:
                profiles.update(profile_tables({name: df}))
            except Exception as exc:
                log.warning("profiling %s failed and it is skipped: %s", name, exc)
                failures[name] = str(exc)

    def clean_one(name: str, df: DataFrame) -> CleanedTable:
        plan = plan_cleaning(profiles[name], high_missing_threshold, low_missing_threshold)
        cleaned = apply_cleaning(df, plan)
        obs = Observation(f"cleaned_{name}")
        observed = cleaned.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(_size_expr(cleaned)), F.lit(0)).alias("bytes"),
            *(F.count_if(F.col(c).isNull()).alias(f"nulls of {c}") for c in cleaned.columns),
        )
        path = f"{output_dir.rstrip('/')}/{name}_cleaned"
        write_table(observed, path, fmt)
        metrics = obs.get
        return CleanedTable(
            name=name,
            path=path,
            plan=plan,
            original_cols=len(df.columns),
            final_cols=len(cleaned.columns),
            final_rows=int(metrics["rows"]),
            data_size_mb=int(metrics["bytes"]) / (1024 * 1024),
            schema=cleaned.schema,
            report=[
                (name, c.name, c.type_before, plan.type_after(c), c.nulls_raw, metrics.get(f"nulls of {c.name}"), c.name not in plan.dropped)
                for c in profiles[name].columns
            ],
        )

    # Tables are written as concurrent Spark jobs; each is independent.
    pending = [(name, df) for name, df in tables.items() if name not in failures]
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(pending)))) as pool:
        futures = {name: pool.submit(clean_one, name, df) for name, df in pending}
        for name, _ in pending:
            try:
                results[name] = futures[name].result()
            except Exception as exc:
                log.warning("cleaning %s failed and is skipped: %s", name, exc)
                failures[name] = str(exc)
    if results:
        spark = next(iter(tables.values())).sparkSession
        columns = "table_name string, column_name string, type_before string, type_after string, nulls_before bigint, nulls_after bigint, kept boolean"
        report = spark.createDataFrame([row for r in results.values() for row in r.report], columns)
        write_table(report.coalesce(1), f"{output_dir.rstrip('/')}_report", fmt)
    return results, failures


def cleaning_summary(spark: SparkSession, results: Mapping[str, CleanedTable]) -> DataFrame:
    """One row per cleaned table: shape before and after, and the cleaned data size."""
    rows = [
        (
            r.name,
            r.plan.rows_before,
            r.original_cols,
            r.final_rows,
            r.final_cols,
            r.plan.rows_before - r.final_rows,
            r.original_cols - r.final_cols,
            float(r.data_size_mb),
        )
        for r in results.values()
    ]
    schema = (
        "dataset string, original_rows bigint, original_cols int, final_rows bigint, final_cols int, "
        "rows_dropped bigint, cols_dropped int, data_size_mb double"
    )
    return spark.createDataFrame(rows, schema)


def clean_directory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    input_format: str = "csv",
    output_format: str = "parquet",
    high_missing_threshold: float = HIGH_MISSING_THRESHOLD,
    low_missing_threshold: float = LOW_MISSING_THRESHOLD,
) -> tuple[DataFrame, dict[str, CleanedTable], dict[str, str]]:
    """Clean every ``*.csv`` (or ``*.parquet``) file directly in a folder as its own table.

    Tables are keyed by file stem.  Other files and, for CSV, subfolders are ignored.  CSV files are parsed once,
    into a table of text, from which column types are inferred (:func:`tardy.sources.files.infer_types`).  Timestamp
    columns may also hold plain dates, which mean midnight.  A missing or
    empty folder raises ``FileNotFoundError``; a table that fails to read
    or clean is logged and skipped.  Returns the summary, the cleaned
    tables and the failures.
    """
    from tardy.sources.files import infer_types, materialized, read_csv_text
    from tardy.sources.tables import list_table_files

    files = list_table_files(spark, input_dir, f".{input_format}", folders=input_format != "csv")
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}

    def read_one(path: str) -> DataFrame:
        table = read_csv_text(spark, path) if input_format == "csv" else spark.read.parquet(path)
        if not table.columns:
            raise ValueError("the file has no header row")
        return midnight_for_dates(infer_types(materialized(table)) if input_format == "csv" else table)

    # Files are read as concurrent Spark jobs, since one that can't be split keeps a single task busy.
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {name: pool.submit(read_one, path) for name, path in files.items()}
        for name, future in futures.items():
            try:
                tables[name] = future.result()
            except Exception as exc:
                log.warning("reading %s failed and it is skipped: %s", name, exc)
                failures[name] = str(exc)
    results, cleaning_failures = clean_and_write(
        tables, output_dir, output_format, high_missing_threshold, low_missing_threshold
    )
    failures.update(cleaning_failures)
    return cleaning_summary(spark, results), results, failures


def read_cleaned(spark: SparkSession, output_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a cleaned table back from the folder :func:`clean_and_write` wrote."""
    return read_written(spark, f"{output_dir.rstrip('/')}/{name}_cleaned", fmt)

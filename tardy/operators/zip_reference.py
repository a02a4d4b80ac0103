"""One trusted point, city and state per zip prefix, from raw geolocation points."""

from __future__ import annotations

import os
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.sources.files import write_table

# Points outside these latitudes and longitudes are outliers.
LATITUDES, LONGITUDES = (-36.0, 6.0), (-75.0, -34.0)

# Accented Latin letters in lower case and the letters below their accents.
_BASE = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xE0, 0x250)) if c.islower()}
ACCENTED, PLAIN = ("".join(x) for x in zip(*((c, b) for c, b in _BASE.items() if c != b)))


def plain_name(column: str | Column) -> Column:
    """A name in lower case, without accents, trimmed and with single spaces."""
    text = F.regexp_replace(F.translate(F.lower(column), ACCENTED, PLAIN), r"\p{M}", "")
    return F.trim(F.regexp_replace(text, r"[\s ]+", " "))


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    """Per prefix, the value that most rows hold; ties go to the first in code point order."""
    counts = rows.where(F.col(column).isNotNull()).groupBy("zip_code_prefix", column).count()
    return counts.groupBy("zip_code_prefix").agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(column).alias("value")))["value"].alias(column))


def distinct_points(geolocation: DataFrame) -> DataFrame:
    """Geolocation rows with plain city names, each once, and whether the point lies outside the region."""
    rows = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        plain_name("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    ).where("zip_code_prefix is not null").distinct()
    inside = F.col("latitude").between(*LATITUDES) & F.col("longitude").between(*LONGITUDES)
    return rows.withColumn("is_outlier", ~inside)


def zip_reference(rows: DataFrame, shoppers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per zip prefix of any table, from the rows of :func:`distinct_points`.

    ``latitude`` and ``longitude`` are separate medians over the prefix's distinct points, outliers left out.
    ``city`` and ``state`` are its most frequent ones, each on its own.  A prefix that only shoppers or sellers name has no
    point, city or state.
    """
    points = rows.select("zip_code_prefix", "latitude", "longitude", "is_outlier").distinct()
    sound = ~F.col("is_outlier")
    located = points.groupBy("zip_code_prefix").agg(
        F.median(F.when(sound, F.col("latitude"))).alias("latitude"),
        F.median(F.when(sound, F.col("longitude"))).alias("longitude"),
        F.count_if(sound).alias("point_count"),
        F.count_if("is_outlier").alias("outlier_count"),
    )
    named = [d.select(F.col(c).cast("bigint").alias("zip_code_prefix")) for d, c in ((shoppers, "customer_zip_code_prefix"), (sellers, "seller_zip_code_prefix"))]
    every = rows.select("zip_code_prefix").union(named[0]).union(named[1]).where("zip_code_prefix is not null").distinct()
    joined = every.join(located, "zip_code_prefix", "left")
    for column in ("city", "state"):
        joined = joined.join(_most_frequent(rows, column), "zip_code_prefix", "left")
    return joined.fillna(0, ["point_count", "outlier_count"]).select("zip_code_prefix", "latitude", "longitude", "city", "state", "point_count", "outlier_count")


def build_zip_reference(geolocation: DataFrame, shoppers: DataFrame, sellers: DataFrame, output_dir: str) -> DataFrame:
    """Write the reference table, the outlier points, and the shopper and seller prefixes without a point; return the first."""
    spark = geolocation.sparkSession
    rows = distinct_points(geolocation)
    paths = {name: os.path.join(output_dir, name) for name in ("reference", "outliers", "prefixes_without_point")}
    reference = zip_reference(rows, shoppers, sellers)
    write_table(reference, paths["reference"])
    write_table(rows.where("is_outlier").drop("is_outlier"), paths["outliers"])
    written = spark.read.schema(reference.schema).parquet(paths["reference"])
    used = shoppers.select(F.lit("shoppers").alias("table_name"), F.col("customer_zip_code_prefix").alias("zip_code_prefix")).union(sellers.select(F.lit("sellers"), "seller_zip_code_prefix"))
    missing = used.groupBy("table_name", "zip_code_prefix").count().join(written.where("latitude is null").select("zip_code_prefix"), "zip_code_prefix", "left_semi")
    write_table(missing, paths["prefixes_without_point"])
    return written

"""Zip prefix points and seller-to-shopper distances."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tardy.operators import geography


def test_haversine_between_two_cities(spark):
    # Approximate city-centre coordinates, for the test only.
    df = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17)], "a double, b double, c double, d double")
    km = df.select(geography.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert km == pytest.approx(361, abs=5)


def test_zip_point_is_the_median_and_ignores_an_outlier(spark):
    geo = spark.createDataFrame(
        [(1000, -23.0, -46.0), (1000, -23.2, -46.2), (1000, 40.0, 10.0), (2000, -10.0, -40.0)],
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double",
    )
    points = {r.zip_prefix: (r.lat, r.lng) for r in geography.zip_points(geo).collect()}
    assert points[1000] == (-23.0, -46.0)
    assert points[2000] == (-10.0, -40.0)

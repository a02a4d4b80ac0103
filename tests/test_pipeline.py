"""The whole chain from raw tables: clean, build the nine tables, and rerun to the same result."""

from __future__ import annotations

import os

from tardy.operators import sellers
from tardy.plans import pipeline, stages
from tests import builders as b
from tests.compare import assert_same_rows


def _write_raw(spark, folder):
    orders = b.orders(spark, [b.delayed_by("o1", 2), b.delayed_by("o2", -1), b.delayed_by("o3", 9), b.delayed_by("o4", 0)])
    items = b.items(
        spark,
        [("o1", "p1", "s1", 10.0), ("o1", "p2", "s2", 20.0), ("o2", "p1", "s1", 5.0), ("o3", "p3", "s2", 7.0), ("o4", "p2", "s1", 3.0)],
    )
    tables = {
        "shop_orders": orders,
        "order_items": items,
        "order_reviews": b.reviews(spark, [("o1", 2), ("o2", 5), ("o3", 1), ("o4", 4)]),
        "order_payments": b.payments(spark, [("o1", 30.0), ("o2", 5.0), ("o3", 7.0), ("o4", 3.0)]),
        "shoppers": b.shoppers(spark, ["c_o1", "c_o2", "c_o3", "c_o4"]),
        "products": b.products(spark, [("p1", "toys"), ("p2", "books"), ("p3", "toys")]),
        "sellers": spark.createDataFrame(
            [("s1", 1000, "a city", "SP"), ("s2", 2000, "b city", "RJ")],
            "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
        ),
        "geolocation": spark.createDataFrame(
            [(1000, -23.5, -46.6, "a city", "SP"), (2000, -22.9, -43.2, "b city", "RJ")],
            "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
            "geolocation_city string, geolocation_state string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_run_builds_all_tables_and_reruns_identically(spark, scratch):
    raw = os.path.join(scratch, "raw")
    _write_raw(spark, raw)
    work = os.path.join(scratch, "work")
    manifest, result = pipeline.run_analytics(spark, raw, work)
    counts = {r.table_name: r.row_count for r in manifest.collect()}
    assert list(counts) == list(stages.STAGE_TABLES)
    assert counts["order_fact_table"] == 5 and counts["order_products_table"] == 5
    assert counts["delay_impact"] == 2 and counts["delay_bucket_analysis"] == 5
    assert counts["seller_performance_table"] == 2 and counts["seller_bucket_table"] == 3
    assert counts["product_analysis_table"] == 3 and counts["product_category_analysis_table"] == 2
    assert os.path.isdir(os.path.join(work, "cleaned", "shop_orders_cleaned"))
    assert result.reports["order_fact_checks"].unique_orders == 4
    again, _ = pipeline.run_analytics(spark, raw, work)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in manifest.collect()]


def test_csv_and_parquet_runs_report_the_same_values(spark, scratch):
    raw = os.path.join(scratch, "raw")
    _write_raw(spark, raw)
    values = {}
    for fmt in ("parquet", "csv"):
        _, result = pipeline.run_analytics(spark, raw, os.path.join(scratch, fmt), fmt)
        values[fmt] = sorted(tuple(r) for r in stages.report_values(spark, result, fmt).fillna(-1.0).collect())
    assert values["csv"] == values["parquet"]
    top = [r for r in values["csv"] if r[0] == "top_risky_sellers" and r[1].startswith("1|") and r[2] == "total_orders"]
    assert len(top) == 1 and top[0][3] >= 1
    assert {r[0] for r in values["csv"]} == set(stages.REPORT_KEYS)
    written = {os.path.splitext(f)[1] for _, _, names in os.walk(os.path.join(scratch, "csv")) for f in names if not f.startswith((".", "_"))}
    assert written == {".csv"}
    report = spark.read.csv(os.path.join(scratch, "csv", "cleaned_report"), header=True, inferSchema=True)
    status = report.where("table_name = 'shop_orders' and column_name = 'order_purchase_timestamp'").first()
    assert (status.type_before, status.type_after, status.nulls_before, status.nulls_after, status.kept) == ("string", "timestamp", 0, 0, True)


def test_seller_stage_takes_the_order_summary_of_the_run(spark, scratch, monkeypatch):
    orders = b.orders(spark, [b.delayed_by("o1", 2), b.delayed_by("o2", -1)])
    tables = {
        "shop_orders": orders,
        "order_items": b.items(spark, [("o1", "p1", "s1", 10.0), ("o1", "p2", "s2", 20.0), ("o2", "p1", "s1", 5.0)]),
        "order_reviews": b.reviews(spark, [("o1", 2), ("o1", 4)]),
        "order_payments": b.payments(spark, [("o1", 30.0), ("o2", 5.0)]),
    }
    expected = [tuple(r) for r in sellers.seller_scorecard(*tables.values()).collect()]
    summary = stages.write_order_summary(tables)
    monkeypatch.setattr(sellers, "order_summary", None)  # summing up the orders again would fail
    result = stages.build_seller_performance(spark, tables, scratch, summary=summary)
    assert_same_rows(stages.read_stage_table(spark, result, "seller_performance_table"), expected)

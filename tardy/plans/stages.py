"""Stage builds: each computes its tables from stage inputs, writes them and reports checks.

A stage writes every table it owns (replacing earlier output) and hands
later stages the written files, not its lazy plan, so lineage is cut at
each table and a rerun after a failure recomputes only from files.  Row
counts come from an ``Observation`` on the write itself.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.operators import delay, facts, products, quality, reports, sellers
from tardy.sources.files import materialized, read_typed, write_table

log = logging.getLogger(__name__)

STAGE_TABLES = (
    "order_fact_table",
    "order_products_table",
    "order_facts_reviews_revenue",
    "delay_impact",
    "delay_bucket_analysis",
    "seller_performance_table",
    "seller_bucket_table",
    "product_analysis_table",
    "product_category_analysis_table",
)


@dataclass
class StageResult:
    """Tables a stage wrote (name -> path and row count) and the checks it reported."""

    paths: dict[str, str] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    reports: dict[str, Row] = field(default_factory=dict)
    schemas: dict[str, T.StructType] = field(default_factory=dict)

    def merge(self, other: "StageResult") -> "StageResult":
        self.paths.update(other.paths)
        self.row_counts.update(other.row_counts)
        self.reports.update(other.reports)
        self.schemas.update(other.schemas)
        return self


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write a table and return its row count, observed during the write."""
    obs = Observation(f"rows_{os.path.basename(path)}")
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt)
    return int(obs.get["rows"])


def _write(result: StageResult, df: DataFrame, output_dir: str, name: str, fmt: str) -> None:
    path = os.path.join(output_dir, name)
    result.row_counts[name] = write_counted(df, path, fmt)
    result.paths[name] = path
    result.schemas[name] = df.schema


def read_stage_table(spark: SparkSession, result: StageResult, name: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table a stage wrote, with the column types it had."""
    return read_typed(spark, result.paths[name], fmt, result.schemas[name])


def build_order_facts(tables: Mapping[str, DataFrame], output_dir: str, fmt: str = "parquet") -> StageResult:
    """Write the order fact and line-product tables; report negative deliveries and checks."""
    result = StageResult()
    orders, shoppers, items, prods = (tables[k] for k in ("shop_orders", "shoppers", "order_items", "products"))
    _write(result, facts.order_facts(orders, shoppers, items), output_dir, "order_fact_table", fmt)
    _write(result, facts.order_products(items, prods), output_dir, "order_products_table", fmt)
    lines = materialized(quality.order_line_summary(orders, items).drop("order_id"))
    for name, check in (
        ("negative_delivery_check", quality.negative_delivery_check(lines)),
        ("order_fact_checks", quality.order_fact_checks(lines)),
        ("order_product_checks", quality.order_product_checks(items)),
    ):
        row = check.first()
        result.reports[name] = row
        log.info("%s: %s", name, row.asDict())
    return result


def write_order_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The per-order summary that the delay and seller stages read, written once."""
    return materialized(facts.order_summary(*(tables[k] for k in ("shop_orders", "order_reviews", "order_payments", "order_items"))))


def build_delay_impact(
    tables: Mapping[str, DataFrame],
    output_dir: str,
    fmt: str = "parquet",
    order_facts: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> StageResult:
    """Write the wide review-revenue fact and the two delay impact summaries.

    ``order_facts`` is the written order fact table and ``summary`` the written order summary, if there is one already.
    """
    result = StageResult()
    orders, shoppers, items, reviews, payments = (
        tables[k] for k in ("shop_orders", "shoppers", "order_items", "order_reviews", "order_payments")
    )
    if order_facts is None:
        order_facts = facts.order_facts(orders, shoppers, items)
    wide = facts.order_review_revenue(order_facts, reviews, payments)
    _write(result, wide, output_dir, "order_facts_reviews_revenue", fmt)
    if summary is None:
        summary = write_order_summary(tables)
    _write(result, delay.delay_impact_from_summary(summary), output_dir, "delay_impact", fmt)
    _write(result, delay.delay_bucket_impact_from_summary(summary), output_dir, "delay_bucket_analysis", fmt)
    return result


def build_seller_performance(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    fmt: str = "parquet",
    summary: DataFrame | None = None,
) -> StageResult:
    """Write the seller scorecard and the risk band table; report seller checks.

    ``summary`` is the written order summary, if there is one already.
    """
    result = StageResult()
    orders, items, reviews, payments = (tables[k] for k in ("shop_orders", "order_items", "order_reviews", "order_payments"))
    pairs = sellers.seller_order_rows(orders, items, reviews, payments, summary)
    _write(result, sellers.seller_scorecard_from_pairs(pairs), output_dir, "seller_performance_table", fmt)
    scorecard = read_stage_table(spark, result, "seller_performance_table", fmt)
    _write(result, sellers.seller_risk_summary(scorecard), output_dir, "seller_bucket_table", fmt)
    row = sellers.seller_checks(scorecard).first()
    result.reports["seller_checks"] = row
    log.info("seller checks: %s", row.asDict())
    return result


def build_product_analysis(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str, fmt: str = "parquet"
) -> StageResult:
    """Write the product analysis table and the category analysis table."""
    result = StageResult()
    items, prods, reviews = (tables[k] for k in ("order_items", "products", "order_reviews"))
    _write(result, products.build_product_segments(items, prods, reviews), output_dir, "product_analysis_table", fmt)
    segments = read_stage_table(spark, result, "product_analysis_table", fmt)
    measures = products.category_measures(segments)
    _write(result, products.category_analysis(measures), output_dir, "product_category_analysis_table", fmt)
    return result


# Report tables, and the columns besides text ones that name their rows.
REPORT_KEYS = {
    "delay_labels": ("is_delayed",),
    "delay_bucket_impact": (),
    "seller_late_histogram": ("bin",),
    "seller_late_density": ("point",),
    "seller_risk_counts": (),
    "top_risky_sellers": ("rank",),
    "top_categories": ("rank",),
    "seller_risk_vs_revenue": (),
    "seller_risk_long": (),
    "product_revenue_vs_review": (),
    "product_segment_counts": (),
    "category_revenue_vs_review": (),
    "segment_stack_offsets": (),
}


def build_reports(spark: SparkSession, marts: StageResult, output_dir: str, fmt: str = "parquet") -> StageResult:
    """Write the values behind every chart, from the analysis tables that the other stages wrote."""
    read = lambda name: read_stage_table(spark, marts, name, fmt)
    scorecard, segments = read("seller_performance_table"), read("product_analysis_table")
    measures = products.category_measures(segments)
    tables = {
        "delay_labels": delay.delay_labels(read("delay_impact")),
        "delay_bucket_impact": read("delay_bucket_analysis"),
        "seller_late_histogram": reports.seller_late_histogram(scorecard),
        "seller_late_density": reports.seller_late_density(scorecard),
        "seller_risk_counts": reports.seller_risk_counts(scorecard),
        "top_risky_sellers": reports.top_risky_sellers(scorecard),
        "top_categories": reports.top_categories(measures),
        "seller_risk_vs_revenue": reports.seller_risk_vs_revenue(scorecard),
        "seller_risk_long": reports.seller_risk_long(sellers.seller_risk_normalized(read("seller_bucket_table"))),
        "product_revenue_vs_review": reports.product_revenue_vs_review(segments),
        "product_segment_counts": reports.product_segment_counts(segments),
        "category_revenue_vs_review": reports.category_revenue_vs_review(measures),
        "segment_stack_offsets": reports.segment_stack_offsets(measures),
    }
    result = StageResult()
    for name in REPORT_KEYS:
        _write(result, tables[name], output_dir, name, fmt)
    return result


def report_values(spark: SparkSession, result: StageResult, fmt: str = "parquet") -> DataFrame:
    """All report tables in one: a row per report, item and measure, with the measure's value.

    An item is named by its key and text columns, joined by ``|``; every other column is a measure.
    """
    out = None
    for name, keys in REPORT_KEYS.items():
        table = read_stage_table(spark, result, name, fmt)
        names = [f.name for f in table.schema if f.name in keys or isinstance(f.dataType, T.StringType)]
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in table.columns if c not in names]
        item = F.concat_ws("|", *[F.col(c).cast("string") for c in names])
        rows = table.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*values)))
        out = rows if out is None else out.unionByName(rows)
    return out

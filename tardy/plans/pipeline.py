"""The whole chain as one Spark application: clean, then build every analysis table."""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tardy.operators.cleaning import clean_and_write
from tardy.plans.stages import (
    STAGE_TABLES,
    StageResult,
    build_delay_impact,
    build_order_facts,
    build_product_analysis,
    build_reports,
    build_seller_performance,
    read_stage_table,
    write_order_summary,
)
from tardy.sources.files import read_typed
from tardy.sources.tables import RAW_TABLES, REQUIRED_COLUMNS, MissingTableError, conform, read_tables

log = logging.getLogger(__name__)

STAGE_INPUTS = ("shop_orders", "shoppers", "order_items", "products", "order_reviews", "order_payments")


def run_analytics(spark: SparkSession, raw_dir: str, work_dir: str, fmt: str = "parquet") -> tuple[DataFrame, StageResult]:
    """Clean the raw tables, build the nine analysis tables, then the report tables behind the charts.

    Cleaned tables are written to ``<work_dir>/cleaned`` before any stage
    reads them; stage tables go to ``<work_dir>/marts`` and report tables
    to ``<work_dir>/reports``.  Every write
    replaces earlier output, so a rerun after a failed or stopped stage
    gives the same tables.  Everything is written in the format ``fmt``.  The fact, seller and product stages
    read only cleaned tables and run as concurrent Spark jobs, and the delay stage follows the fact stage, whose table it
    reads.  The delay and seller stages share one summary per order.  Returns a
    manifest (table name, row count) in stage order, and the stage result
    with paths and checks.
    """
    raw = read_tables(spark, raw_dir, RAW_TABLES)
    cleaned_dir = os.path.join(work_dir, "cleaned")
    cleaned, failures = clean_and_write(raw, cleaned_dir, fmt)
    missing = [name for name in STAGE_INPUTS if name not in cleaned]
    if missing:
        raise MissingTableError(f"cleaning failed for stage input table(s) {', '.join(missing)}: {failures}")
    stage_inputs = {}
    for name in STAGE_INPUTS:
        df = read_typed(spark, cleaned[name].path, fmt, cleaned[name].schema)
        stage_inputs[name] = conform(df, name) if name in REQUIRED_COLUMNS else df
    marts = os.path.join(work_dir, "marts")
    result = StageResult()
    summary = write_order_summary(stage_inputs)

    def build_facts_and_delay_impact() -> StageResult:
        built = build_order_facts(stage_inputs, marts, fmt)
        order_facts = read_stage_table(spark, built, "order_fact_table", fmt)
        return built.merge(build_delay_impact(stage_inputs, marts, fmt, order_facts, summary))

    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [
            pool.submit(build_facts_and_delay_impact),
            pool.submit(build_seller_performance, spark, stage_inputs, marts, fmt, summary),
            pool.submit(build_product_analysis, spark, stage_inputs, marts, fmt),
        ]
        for future in futures:
            result.merge(future.result())
    result.merge(build_reports(spark, result, os.path.join(work_dir, "reports"), fmt))
    manifest = spark.createDataFrame(
        [(name, result.row_counts[name]) for name in STAGE_TABLES], "table_name string, row_count bigint"
    )
    return manifest, result

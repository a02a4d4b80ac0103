"""CSV and Parquet readers and writers, and stage loading."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tardy.sources import files, tables


def test_csv_keeps_quoted_newlines_doubled_quotes_and_null_tokens(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    # A small review export with awkward quoting and null tokens, made up for the test.
    with open(path, "w", newline="") as fh:
        fh.write('id,score,message,created\n')
        fh.write('r1,5,"line one\r\nline two",2023-01-01 00:00:00\n')
        fh.write('r2,NA,"say ""hi"" ",2023-01-02 00:00:00\n')
        fh.write('r3,3,  padded  ,N/A\n')
        fh.write('r4,,,\n')
    df = files.read_csv_table(spark, path)
    assert dict(df.dtypes)["score"] == "bigint"
    assert dict(df.dtypes)["created"] == "string"
    rows = {r.id: r for r in df.collect()}
    assert len(rows) == 4
    assert rows["r1"].message == "line one\r\nline two"
    assert rows["r2"].message == 'say "hi" ' and rows["r2"].score is None
    assert rows["r3"].message == "  padded  " and rows["r3"].created is None
    assert rows["r4"].score is None and rows["r4"].message is None


def test_csv_round_trip_keeps_text_nulls_and_timestamp_format(spark, scratch):
    df = spark.createDataFrame(
        [
            (" lead", 'with "quotes", commas', datetime(2023, 1, 2, 3, 4, 5), 5),
            ("", "multi\nline", None, None),
            (None, "trail ", datetime(2023, 1, 1, 0, 0, 0), 1),
        ],
        "a string, b string, t timestamp_ntz, n bigint",
    )
    folder = os.path.join(scratch, "out")
    spark.range(2).write.csv(folder)
    files.write_csv(df, folder)
    back = files.read_csv_folder_as_text(spark, folder, df.columns)
    rows = sorted((tuple(r) for r in back.collect()), key=lambda r: r[1])
    assert rows == [
        ("", "multi\nline", None, None),
        (None, "trail ", "2023-01-01 00:00:00", "1"),
        (" lead", 'with "quotes", commas', "2023-01-02 03:04:05", "5"),
    ]


def test_write_table_replaces_earlier_output(spark, scratch):
    folder = os.path.join(scratch, "mart")
    spark.range(5).write.parquet(folder)
    df = spark.createDataFrame([("x", None, 0.0)], "k string, mean double, total double")
    files.write_table(df, folder)
    back = files.read_written(spark, folder)
    assert back.schema == df.schema
    assert [tuple(r) for r in back.collect()] == [("x", None, 0.0)]


def test_load_stage_names_every_missing_column(spark, scratch):
    spark.createDataFrame([("o1", "c1")], "order_id string, customer_id string").write.parquet(
        os.path.join(scratch, "shop_orders.parquet")
    )
    with pytest.raises(tables.MissingColumnsError) as err:
        tables.load_stage(spark, scratch, "shop_orders")
    assert "order_purchase_timestamp" in str(err.value) and "order_estimated_delivery_date" in str(err.value)


def test_missing_table_is_named(spark, scratch):
    with pytest.raises(tables.MissingTableError, match="order_items"):
        tables.read_table(spark, scratch, "order_items")


def test_csv_is_split_across_tasks_unless_a_record_spans_lines(spark, scratch):
    # Small exports with awkward quoting, made up for the test.
    plain = ['"a ""b"", c",1', '"""q""",2', ",", '"",3'] * 50
    spanning = {"field": ['"x', 'y",1'], "stray quotes": ['5" x,"abc', 'de",6" y'], "escaped": ['"""x', '""y",1']}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        for name, lines in {"plain": plain, **{k: plain + v for k, v in spanning.items()}}.items():
            path = os.path.join(scratch, f"{name}.csv")
            with open(path, "w") as fh:
                fh.write("\n".join(["text,n", *lines]) + "\n")
            table = files.read_csv_text(spark, path)
            whole = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True)
            assert table.count() == whole.count()
            assert (table.rdd.getNumPartitions() > 1) == (name == "plain")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_types_are_those_that_every_value_casts_to(spark):
    values = ["1.5", ".", "1e3", "1d", "0x1p3", "nan", "-inf", " 7 ", "+5", "\t8\n", "1.", ".5", "-.5e-3f", "12e5", "", "1 2", "9" * 20, "-", "1_0", "true", " Yes", "n", "tru", "0", "ab12"]
    rows = spark.createDataFrame([tuple(values)], [f"c{i}" for i in range(len(values))])
    inferred = dict(files.infer_types(rows).dtypes)
    for i, value in enumerate(values):
        casts = rows.selectExpr(*[f"try_cast(c{i} AS {k}) IS NOT NULL AS {k}" for k in ("bigint", "double", "boolean")]).first().asDict()
        assert inferred[f"c{i}"] == next((k for k, fits in casts.items() if fits), "string"), value


def test_tables_are_written_with_a_codec_that_halves_ids(spark, scratch):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id")).coalesce(1)
    files.write_table(ids, os.path.join(scratch, "ids"))
    size = sum(os.path.getsize(os.path.join(scratch, "ids", f)) for f in os.listdir(os.path.join(scratch, "ids")))
    assert size < 20_000 * 32 * 0.7
    assert spark.read.parquet(os.path.join(scratch, "ids")).exceptAll(ids).isEmpty()

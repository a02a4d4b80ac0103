"""Profiling and cleaning: timestamp parsing, categoricals, widths, sparse columns, incomplete rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.operators import cleaning


def _clean(spark, rows, schema, name="t"):
    df = spark.createDataFrame(rows, schema)
    cleaned, plan = cleaning.clean_table(df, name)
    return df, cleaned, plan


def test_date_named_text_becomes_timestamp_and_bad_text_null(spark):
    # 'early May' stands for text that is no timestamp, made up for the test.
    rows = [(f"2021-05-{1 + k % 28:02d} 08:{k % 60:02d}:00",) for k in range(39)] + [("early May",)]
    _, cleaned, plan = _clean(spark, rows, "shipped_at string")
    assert isinstance(cleaned.schema["shipped_at"].dataType, T.TimestampNTZType)
    assert plan.parsed == ["shipped_at"]
    # 1 null in 40 rows is under 5%, so the row with the bad text goes.
    assert cleaned.count() == 39


def test_few_distinct_strings_are_categorical(spark):
    rows = [(("oak", "ash")[k % 2], "wood", f"plank {k}") for k in range(12)]
    _, cleaned, plan = _clean(spark, rows, "tree string, constant string, label string")
    assert plan.categorical == {"tree": 2}
    assert cleaned.schema["tree"].metadata.get("categorical") is True


def test_categorical_needs_two_to_nine_values(spark):
    rows = [(f"v{k % 1}", f"v{k % 2}", f"v{k % 9}", f"v{k % 10}") for k in range(90)]
    _, _, plan = _clean(spark, rows, "one string, two string, nine string, ten string")
    assert sorted(plan.categorical) == ["nine", "two"]


def test_integer_widths(spark):
    rows = [(0, -128, 65_536), (255, 127, 4_294_967_295), (31, 0, 9)]
    _, cleaned, plan = _clean(spark, rows, "shelf bigint, change bigint, stock bigint")
    assert plan.integer_types["shelf"] == ("uint8", "smallint")
    assert plan.integer_types["change"] == ("int8", "tinyint")
    assert plan.integer_types["stock"] == ("uint32", "bigint")
    assert cleaned.schema["shelf"].dataType == T.ShortType()
    assert [r["shelf"] for r in cleaned.orderBy("shelf").collect()] == [0, 31, 255]


def test_integer_column_with_null_stays_wide(spark):
    rows = [(k, None if k == 0 else k) for k in range(100)]
    _, _, plan = _clean(spark, rows, "id bigint, num_attempts bigint")
    assert plan.integer_types["num_attempts"] == ("int64", None)
    assert "num_attempts" not in plan.parsed


def test_column_exactly_ninety_percent_null_is_dropped(spark):
    rows = [(k, "note" if k % 10 == 3 else None) for k in range(40)]
    _, cleaned, plan = _clean(spark, rows, "row bigint, remark string")
    assert plan.dropped == ["remark"]
    assert cleaned.columns == ["row"] and cleaned.count() == 40


def test_a_quarter_null_keeps_rows(spark):
    rows = [(k, None if k % 4 == 0 else k / 2) for k in range(24)]
    _, cleaned, _ = _clean(spark, rows, "row bigint, weight double")
    assert cleaned.count() == 24


def test_exactly_five_percent_keeps_rows_and_four_percent_drops(spark):
    five = [(k, None if k < 5 else 1.0) for k in range(100)]
    four = [(k, None if k < 4 else 1.0) for k in range(100)]
    assert _clean(spark, five, "id bigint, score double")[1].count() == 100
    assert _clean(spark, four, "id bigint, score double")[1].count() == 96


def test_empty_table_keeps_its_columns(spark):
    df, cleaned, plan = _clean(spark, [], "id bigint, name string")
    assert cleaned.columns == ["id", "name"] and cleaned.count() == 0 and plan.dropped == []


def test_coercion_losses_count_unparseable_texts(spark):
    # Malformed timestamp texts, made up for the test.
    df = spark.createDataFrame([("2023-01-01 00:00:00",), ("0000-00-00 00:00:00",), (None,), ("",)], "d_date string")
    row = cleaning.coercion_losses(df, ["d_date", "absent"], "t").first()
    assert (row.table_name, row.column_name, row.lost_values) == ("t", "d_date", 2)


def test_null_profile_counts_raw_nulls(spark):
    df = spark.createDataFrame([("a", None), ("", None), ("n/a", 1)], "s string, n bigint")
    rows = {r.column_name: (r.null_count, r.null_pct) for r in cleaning.null_profile({"t": df}).collect()}
    assert rows["s"] == (0, 0.0)
    assert rows["n"][0] == 2


def test_clean_and_write_writes_each_table_and_summarises(spark, scratch):
    t1 = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, status string")
    t2 = spark.createDataFrame([(3, "x"), (4, None)], "id bigint, status string")
    results, failures = cleaning.clean_and_write({"orders": t1, "customers": t2}, scratch)
    assert failures == {}
    assert sorted(os.listdir(scratch)) == ["customers_cleaned", "orders_cleaned"]
    summary = {r.dataset: r for r in cleaning.cleaning_summary(spark, results).collect()}
    assert summary["orders"].final_rows == 2 and summary["orders"].rows_dropped == 0
    assert summary["customers"].final_cols == 2
    assert summary["orders"].data_size_mb > 0
    back = cleaning.read_cleaned(spark, scratch, "orders")
    assert back.count() == 2


def test_a_failing_table_is_skipped(spark, scratch):
    good = spark.createDataFrame([(1,)], "id bigint")
    bad = spark.createDataFrame([(1,)], "id bigint").select(
        F.raise_error(F.lit("made-up failure for the test")).cast("int").alias("id")
    )
    results, failures = cleaning.clean_and_write({"good": good, "bad": bad}, scratch)
    assert list(results) == ["good"] and list(failures) == ["bad"]


def test_clean_directory_cleans_each_csv_and_fails_on_an_empty_folder(spark, scratch):
    import pytest

    src = os.path.join(scratch, "raw")
    os.makedirs(src)
    with open(os.path.join(src, "harbours.csv"), "w") as fh:
        fh.write("harbour,depth,crane\nKiel,9.5,yes\nBari,,no\nCork,12,no\n")
    with open(os.path.join(src, "ships.csv"), "w") as fh:
        fh.write("ship,tons\nAda,800\n")
    with open(os.path.join(src, "notes.txt"), "w") as fh:
        fh.write("not a table\n")
    summary, results, failures = cleaning.clean_directory(spark, src, os.path.join(scratch, "out"))
    assert sorted(results) == ["harbours", "ships"] and failures == {}
    assert sorted(os.listdir(os.path.join(scratch, "out"))) == ["harbours_cleaned", "ships_cleaned"]
    assert {r.dataset: (r.final_rows, r.final_cols) for r in summary.collect()} == {"harbours": (3, 3), "ships": (1, 2)}
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        cleaning.clean_directory(spark, empty, os.path.join(scratch, "out2"))
    with pytest.raises(FileNotFoundError):
        cleaning.clean_directory(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out3"))


def test_nan_counts_as_missing_and_deletes_no_rows(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 5 = 0, 1.5D, double('NaN')) as size")
    cleaned, plan = cleaning.clean_table(df)
    assert cleaned.count() == 1000
    assert plan.null_fractions["size"] == 0.8
    assert cleaned.where("size is null").count() == 800


def test_folder_with_plain_dates_keeps_them_as_midnight(spark, scratch):
    df = spark.createDataFrame([(i, f"2023-01-{i:02d}") for i in range(1, 29)], "id int, start_date string")
    df.coalesce(1).write.parquet(os.path.join(scratch, "in", "plan.parquet"))
    _, results, failures = cleaning.clean_directory(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"), "parquet")
    assert not failures
    rows = cleaning.read_cleaned(spark, os.path.join(scratch, "out"), "plan")
    assert rows.count() == 28 and str(rows.agg(F.min("start_date")).first()[0]) == "2023-01-01 00:00:00"


def test_type_profile_names_stored_and_cleaned_types(spark):
    rows = [("a", "2023-01-01 00:00:00", 7, None), ("b", "n/a", 300, None), ("a", None, 9, None)]
    tables = {"t": spark.createDataFrame(rows, "kind string, created_date string, size bigint, note string")}
    profiles = cleaning.profile_tables(tables)
    plans = {name: cleaning.plan_cleaning(p) for name, p in profiles.items()}
    got = {r[1]: tuple(r)[2:] for r in cleaning.type_profile(spark, profiles, plans).collect()}
    assert set(got) == {"kind", "created_date", "size", "note"}
    assert got["created_date"][:2] == ("string", "timestamp")


def test_narrow_integers_takes_the_smallest_width_that_fits(spark):
    rows = [(-128, 128, 32767, 40000, None, 2**40), (127, 0, -32768, 1, None, 0)]
    got = {r[1]: tuple(r)[2:] for r in cleaning.narrow_integers({"t": spark.createDataFrame(rows, "a bigint, b bigint, c bigint, d bigint, e bigint, f bigint")}).collect()}
    assert [str(got[c][-1]) for c in "abcdf"] == ["int8", "uint8", "int16", "uint16", "int64"]


def test_drop_sparse_columns_at_nine_tenths(spark):
    rows = [(1 if i < 1 else None, 1 if i < 2 else None, i) for i in range(10)]
    got = cleaning.drop_sparse_columns({"t": spark.createDataFrame(rows, "gone int, kept int, full int")}).collect()
    assert [r.column_name for r in got] == ["gone"]

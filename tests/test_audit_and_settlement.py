from decimal import Decimal

import pytest

from tardy.operators.audit import REFERENCES, dangling_rows, export_audit, repeated_rows
from tardy.operators.review_terms import late_review_terms
from tardy.operators.settlement import order_settlement
from tardy.operators.zip_reference import build_zip_reference
from tests import builders
from tests.builders import delayed_by


def test_repeated_rows_are_counted_beyond_the_first(spark):
    rows = [("a", None, 1.5), ("a", None, 1.5), ("a", None, 1.5), ("A", None, 1.5), ("a", 1, 1.5), (None, None, None), (None, None, None)]
    found = repeated_rows(spark.createDataFrame(rows, "x string, `y z` int, w double")).collect()
    assert sorted(map(tuple, found), key=str) == [("a", None, 1.5, 2), (None, None, None, 1)]


def test_dangling_rows_keep_their_copies(spark):
    table = spark.createDataFrame([("a",), ("b ",), ("b ",), (None,), ("B",)], "k string")
    target = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    assert sorted(r.k for r in dangling_rows(table, "k", target, "id").collect()) == ["B", "b ", "b "]


def test_audit_writes_failing_rows_apart(spark, scratch):
    zips = spark.createDataFrame([(1000,)], "geolocation_zip_code_prefix bigint")
    sellers = spark.createDataFrame([("s", 1000)], "seller_id string, seller_zip_code_prefix bigint")
    tables = {
        "shop_orders": builders.orders(spark, [delayed_by("a", 1)]), "order_items": builders.items(spark, [("a", "p", "s", 1.0), ("x", "q", "s", 1.0)]),
        "order_reviews": builders.reviews(spark, [("a", 1)]).limit(0), "order_payments": builders.payments(spark, [("a", 1.0)]).union(builders.payments(spark, [("a", 1.0)])),
        "shoppers": builders.shoppers(spark, ["c_a", "c_b"]), "products": builders.products(spark, [("p", "toys")]), "sellers": sellers, "geolocation": zips,
    }
    got = {(r.table_name, r.check_name): (r.rows_checked, r.rows_failed, r.failed_pct) for r in export_audit(spark, tables, scratch).collect()}
    assert len(got) == 8 + len(REFERENCES)
    failed = {k: v for k, v in got.items() if v[1]}
    assert failed == {("order_items", "order_id"): (2, 1, 50.0), ("order_items", "product_id"): (2, 1, 50.0), ("order_payments", "repeated row"): (2, 1, 50.0), ("shoppers", "customer_zip_code_prefix"): (2, 1, 50.0)}
    assert got["order_reviews", "order_id"] == (0, 0, None)
    assert sorted((r.order_id, r.check_name, r.times) for r in spark.read.parquet(f"{scratch}/order_items").collect()) == [("x", "order_id", 1), ("x", "product_id", 1)]


def test_settlement_is_exact_and_ignores_copies(spark):
    orders = builders.orders(spark, [delayed_by(o, 0) for o in "abcd"])
    items = builders.items(spark, [("a", "p", "s", 0.1, 0.2), ("a", "p", "s", 0.1, 0.2), ("b", "p", "s", 5.0), ("c", "p", "s", 1.0), ("x", "p", "s", 1.0)])
    payments = builders.payments(spark, [("a", 0.6), ("b", 4.99), ("d", 3.0), ("x", 2.0)])
    got = {r.order_id: tuple(r)[1:] for r in order_settlement(orders, items.union(items), payments.union(payments)).collect()}
    money = lambda *x: tuple(Decimal(v) for v in x)
    assert got == {
        "a": ("delivered", 2, 1, *money("0.60", "0.60", "0.00"), "settled"),
        "b": ("delivered", 1, 1, *money("5.00", "4.99", "-0.01"), "underpaid"),
        "c": ("delivered", 1, 0, *money("1.00", "0.00", "-1.00"), "unpaid"),
        "d": ("delivered", 0, 1, *money("0.00", "3.00", "3.00"), "no lines"),
        "x": (None, 1, 1, *money("1.00", "2.00", "1.00"), "overpaid"),
    }


def test_terms_are_runs_of_letters_and_count_once_per_review(spark):
    # Review messages made up for the test.
    orders = builders.orders(spark, [delayed_by("a", 1), delayed_by("b", 0), delayed_by("c", None)])
    texts = [("r1", "a", "Não NÃO chegou2hoje 😀"), ("r2", "b", "chegou!"), ("r3", "b", "123"), ("r4", "c", "secret"), ("r5", "a", None)]
    reviews = spark.createDataFrame(texts + texts[:1], "review_id string, order_id string, review_comment_message string")
    got = {r.term: tuple(r)[1:] for r in late_review_terms(orders, reviews).collect()}
    assert {t: v[:2] for t, v in got.items()} == {"não": (1, 0), "chegou": (1, 1), "hoje": (1, 0)}
    assert got["chegou"][2] == pytest.approx(0.5 / (2 / 3 * 1 / 3 * 1.5) ** 0.5)


def test_zip_prefixes_get_one_point_city_and_state(spark, scratch):
    rows = [(1, -10.0, -50.0, "São  Paulo ", "SP"), (1, -10.0, -50.0, "sao paulo", "SP"), (1, -12.0, -52.0, "Aça", "SP"), (1, 48.0, 2.0, "aca", "RJ"), (2, 50.0, 0.0, "x", "SP")]
    points = spark.createDataFrame(rows, "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string")
    sellers = spark.createDataFrame([("s", 3)], "seller_id string, seller_zip_code_prefix bigint")
    got = sorted(map(tuple, build_zip_reference(points, builders.shoppers(spark, ["c"]), sellers, scratch).collect()))
    assert got == [(1, -11.0, -51.0, "aca", "SP", 2, 1), (2, None, None, "x", "SP", 0, 1), (3, None, None, None, None, 0, 0), (1000, None, None, None, None, 0, 0)]
    assert spark.read.parquet(f"{scratch}/outliers").count() == 2
    assert sorted(r.table_name for r in spark.read.parquet(f"{scratch}/prefixes_without_point").collect()) == ["sellers", "shoppers"]


def test_few_failing_rows_are_found_without_shuffling_whole_rows(spark, capsys):
    table = spark.createDataFrame([("a", "long text"), ("b", "long text"), ("b", "long text")], "k string, note string")
    for found in (repeated_rows(table), dangling_rows(table, "k", spark.createDataFrame([("a",)], "k string"), "k")):
        found.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

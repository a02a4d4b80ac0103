import numpy as np
import pytest

from tardy.operators.fair_lateness import seller_adjusted_lateness
from tardy.operators.products import risky_product_cause
from tardy.operators.routes import delivery_promise_backtest
from tests import builders
from tests.builders import day, delayed_by


def test_a_route_promises_what_nine_in_ten_past_deliveries_kept(spark):
    # Ten past deliveries took 1 to 10 days; two later ones took 9 and 12, and both were estimated at 11.
    past = [(f"p{n}", day(1), day(1 + n), day(12)) for n in range(1, 11)]
    later = [("t1", day(40), day(49), day(51)), ("t2", day(40), day(52), day(51))]
    # Bought before the cut-off but delivered after it: neither past nor test.
    between = [("b", day(1), day(45), day(12))]
    orders = builders.orders(spark, past + later + between)
    items = builders.items(spark, [(o[0], "x", "s", 1.0) for o in past + later + between + past[:3]])
    shoppers = builders.shoppers(spark, [f"c_{o[0]}" for o in past + later + between])
    sellers = spark.createDataFrame([("s", 1, "some city", "RJ")], "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string")
    got = [tuple(r) for r in delivery_promise_backtest(orders, items, shoppers, sellers, cutoff=day(32)).collect()]
    assert got == [("RJ", "SP", 10, 9, 2, 11.0, 50.0, 50.0)]
    (untested,) = delivery_promise_backtest(orders, items, shoppers, sellers, cutoff=day(60)).collect()
    assert tuple(untested)[4:] == (0, None, None, None)
    assert delivery_promise_backtest(orders, items, shoppers, sellers, cutoff=day(1)).count() == 0


def test_on_time_reviews_tell_the_cause(spark):
    orders = builders.orders(spark, [delayed_by("a", 3), delayed_by("b", 0), delayed_by("c", -2), delayed_by("d", 3), delayed_by("e", 0)])
    # The two cheap products sell too little to be listed.
    items = builders.items(spark, [("a", "delivered late", "s", 90.0), ("b", "delivered late", "s", 90.0), ("c", "bad", "s", 80.0), ("d", "only late", "s", 70.0), ("e", "cheap", "s", 1.0), ("e", "cheaper", "s", 0.5)])
    reviews = builders.reviews(spark, [("a", 1), ("b", 3), ("c", 2), ("d", 1), ("e", 5)])
    products = builders.products(spark, [(p, "toys") for p in ("delivered late", "bad", "only late", "cheap", "cheaper")])
    got = {r.product_id: (r.review_rows, r.on_time_rows, r.on_time_review_score, r.cause) for r in risky_product_cause(orders, items, products, reviews).collect()}
    # Reviews count as good from the mean over products on, (2 + 2 + 1 + 5 + 5) / 5 = 3.
    assert got == {"delivered late": (2, 1, 3.0, "delivery"), "bad": (1, 1, 2.0, "product"), "only late": (1, 0, None, "unclear")}


def test_adjusted_lateness_equals_the_least_squares_solution(spark):
    rng = np.random.default_rng(5)
    rows = [(f"o{i}", int(rng.integers(0, 4)), int(rng.integers(0, 12) ** 2 // 12), int(rng.random() < 0.3)) for i in range(300)]
    orders = builders.orders(spark, [(o, f"2023-0{m + 1}-01 00:00:00", f"2023-0{m + 1}-{12 if late else 9} 00:00:00".replace("-9 ", "-09 "), f"2023-0{m + 1}-10 00:00:00") for o, m, _, late in rows] + [delayed_by("open", None)])
    items = builders.items(spark, [(o, "p", f"s{s}", 1.0) for o, _, s, _ in rows + rows[:50]] + [("open", "p", "s0", 1.0)])
    # Every third order has no shopper row.
    known = [i % 3 > 0 for i in range(len(rows))]
    shoppers = builders.shoppers(spark, [f"c_{r[0]}" for r, k in zip(rows, known) if k])
    got = {r.seller_id: r for r in seller_adjusted_lateness(orders, items, shoppers).collect()}

    sellers = sorted({r[2] for r in rows})
    design = np.zeros((len(rows) + len(sellers), len(sellers) + 8))
    y = np.zeros(len(design))
    for i, (_, month, seller, late) in enumerate(rows):
        design[i, sellers.index(seller)] = design[i, len(sellers) + 2 * month + known[i]] = 1
        y[i] = late
    for j in range(len(sellers)):
        design[len(rows) + j, j] = 10**0.5
    solution = np.linalg.lstsq(design, y, rcond=None)[0]
    assert len(got) == len(sellers)
    for j, s in enumerate(sellers):
        own = [late for _, _, seller, late in rows if seller == s]
        assert got[f"s{s}"].orders == len(own)
        assert got[f"s{s}"].late_pct == pytest.approx(100 * np.mean(own))
        assert got[f"s{s}"].adjusted_late_pct == pytest.approx(100 * (y.sum() / len(rows) + solution[j]), abs=1e-4)
    assert seller_adjusted_lateness(orders.limit(0), items, shoppers).count() == 0

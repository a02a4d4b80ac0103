import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tardy.operators.forecast import known_outcomes, late_delivery_forecast, late_records
from tardy.operators.facts import order_timings
from tests import builders
from tests.builders import day

CUTOFF = day(60)


def market(spark):
    """Orders of two sellers, one of which is mostly late; made up for the test."""
    rng = random.Random(4)
    orders, items = [], []
    for i in range(600):
        bought, slow = rng.randint(1, 90), i % 2
        late = rng.random() < (0.8 if slow else 0.05)
        orders.append((f"o{i}", day(bought), day(bought + (12 if late else 5)), day(bought + 8)))
        items.append((f"o{i}", "p", "slow" if slow else "fast", 10.0))
    orders.append(("no lines", day(70), None, day(80)))
    sellers = spark.createDataFrame([("slow", "SP"), ("fast", "RJ")], "seller_id string, seller_state string")
    return builders.orders(spark, orders), builders.items(spark, items), builders.shoppers(spark, [f"c_o{i}" for i in range(0, 600, 2)]), builders.products(spark, [("p", "toys")]), sellers


def test_forecast_tells_slow_sellers_and_sees_nothing_after_the_cutoff(spark):
    orders, *rest = market(spark)
    got = {r.order_id: r for r in late_delivery_forecast(orders, *rest, cutoff=CUTOFF).collect()}
    later = {r.order_id for r in orders.where(F.col("order_purchase_timestamp") >= CUTOFF).collect()}
    assert set(got) == later and all(0 <= r.late_probability <= 1 for r in got.values())
    slow = [r.late_probability for o, r in got.items() if o[1:].isdigit() and int(o[1:]) % 2]
    fast = [r.late_probability for o, r in got.items() if o[1:].isdigit() and not int(o[1:]) % 2]
    assert min(slow) > 0.5 > 0.3 > max(fast)

    new = F.col("order_purchase_timestamp") >= CUTOFF
    changed = orders.withColumns({c: F.when(~new, F.col(c)) for c in ("order_status", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")})
    again = {r.order_id: r.late_probability for r in late_delivery_forecast(changed, *rest, cutoff=CUTOFF).collect()}
    assert again == {o: r.late_probability for o, r in got.items()}


def test_forecast_runs_in_a_session_that_has_observed_a_write(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    orders, *rest = market(spark)
    late_delivery_forecast(orders, *rest, cutoff=CUTOFF).write.format("noop").mode("overwrite").save()


def test_without_known_outcomes_every_order_is_a_toss_up(spark):
    orders, *rest = market(spark)
    got = late_delivery_forecast(orders, *rest, cutoff=day(1)).collect()
    assert len(got) == 601 and {r.late_probability for r in got} == {0.5}


def test_an_outcome_is_known_once_delivered_and_due(spark):
    rows = [("due", day(1), day(3), day(20)), ("early", day(50), day(52), day(70)), ("open", day(50), day(61), day(55)), ("new", day(61), day(62), day(63))]
    known = known_outcomes(order_timings(builders.orders(spark, rows)), F.lit(CUTOFF).cast("timestamp_ntz")).collect()
    assert [(r.order_id, str(r.known_month)) for r in known] == [("due", "2023-02-01")]


def test_records_carry_on_through_months_without_news(spark):
    rows = [("s", "2023-02-01", True), ("s", "2023-02-01", False), ("s", "2023-05-01", True), ("t", "2023-07-01", False)]
    outcomes = spark.createDataFrame(rows, "seller string, known_month string, is_delayed boolean").withColumn("known_month", F.to_date("known_month"))
    got = sorted((r.seller, r.month.month, r.deliveries, r.late) for r in late_records(outcomes, "seller", F.lit("2023-06-01").cast("date")).collect())
    assert got == [("s", 2, 2, 1), ("s", 3, 2, 1), ("s", 4, 2, 1), ("s", 5, 3, 2), ("s", 6, 3, 2), ("t", 6, 1, 0)]

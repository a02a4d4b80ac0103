"""Overdue alerts are raised, completed and withdrawn as events arrive in any order, also across a restart."""

from __future__ import annotations

from datetime import datetime

from tardy.streaming import overdue
from tests.builders import day


def _write(spark, folder, rows):
    """Append one file of events made up for the test: (order, event, time[, estimate])."""
    text = "order_id string, event string, event_time string, order_status string, estimated_delivery string"
    full = [(r[0], r[1], r[2], "shipped" if r[1] == overdue.PURCHASE else None, r[3] if len(r) > 3 else None) for r in rows]
    events = spark.createDataFrame(full, text)
    typed = events.selectExpr(*[f"CAST({f.split()[0]} AS {f.split()[1]}) AS {f.split()[0]}" for f in overdue.EVENT_SCHEMA.split(", ")])
    typed.coalesce(1).write.mode("append").parquet(folder)


def _alerts(spark, scratch):
    """Start the stream anew from its checkpoint, take all waiting files and read the alerts."""
    query = overdue.start_overdue_alerts(spark, f"{scratch}/events", f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    return {r.order_id: (r.delivered_at, r.days_late) for r in overdue.read_overdue_alerts(spark, f"{scratch}/out").collect()}


def test_alerts_follow_the_events(spark, scratch):
    folder = f"{scratch}/events"
    buy, get = overdue.PURCHASE, overdue.DELIVERY
    # Bought on day 1 at 10:00 and promised for day 5: 3 whole days, so overdue since day 5 at 10:00.
    _write(spark, folder, [(o, buy, day(1, "10:00:00"), day(5)) for o in ("open", "late", "on time", "slow news")] + [("no estimate", buy, day(1))])
    assert _alerts(spark, scratch) == {}
    _write(spark, folder, [("on time", get, day(5, "09:59:59"))])
    assert _alerts(spark, scratch) == {}
    # Another order's purchase moves the time on; no event of the overdue orders themselves is needed.
    _write(spark, folder, [("other", buy, day(5, "10:00:00"), day(30))])
    assert _alerts(spark, scratch) == {"open": (None, None), "late": (None, None), "slow news": (None, None)}
    # A late delivery completes its alert; one that arrives after newer events withdraws it.
    _write(spark, folder, [("late", get, day(7, "11:00:00")), ("slow news", get, day(4)), ("unknown", get, day(6))])
    expected = {"open": (None, None), "late": (datetime(2023, 1, 7, 11), 3)}
    assert _alerts(spark, scratch) == expected
    assert _alerts(spark, scratch) == expected
    # A purchase that arrives after its delivery counts too.
    _write(spark, folder, [("unknown", buy, day(1), day(3))])
    assert _alerts(spark, scratch) == expected | {"unknown": (datetime(2023, 1, 6), 3)}


def test_repeated_micro_batch_changes_nothing(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), f"{overdue.ALERT_SCHEMA}, newest_event timestamp_ntz")
    at = lambda d: datetime(2023, 1, d)
    out = f"{scratch}/out"
    first, second = rows(("a", "shipped", at(5), None, None, at(1))), rows(("b", "shipped", at(20), None, None, at(6)))
    for batch_id, batch in ((0, first), (0, first), (1, second), (1, second)):
        overdue.publish_alerts(batch, batch_id, out)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/alerts").select("order_id", "batch_id").collect()] == [("a", 1)]
    assert overdue.read_overdue_alerts(spark, out).count() == 1

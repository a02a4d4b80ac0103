"""The stored fact table follows newer exports and stays whole when a refresh stops part-way."""

from __future__ import annotations

import os

import pytest

from tardy.operators import fact_store, facts
from tests import builders as b
from tests.compare import assert_same_rows


def _facts(spark, orders, lines):
    return facts.order_facts(b.orders(spark, orders), b.shoppers(spark, ["c_a"]), b.items(spark, lines))


OLD = [("a", b.day(1), b.day(5), b.day(9)), ("b", b.day(40), None, b.day(50)), ("c", b.day(41), None, b.day(50)), ("gone", b.day(70), None, b.day(80))]
NEW = [OLD[0], ("b", b.day(40), b.day(55), b.day(50)), OLD[2], ("d", b.day(100), b.day(120), b.day(110))]
OLD_LINES = [("a", "p", "s", 1.0), ("a", "p", "s", 1.0), ("b", "p", "s", 1.0), ("c", "p", "s", 1.0)]


def _month_folders(spark, path):
    return fact_store._current(spark, path)[0]


def test_refresh_lists_changes_and_leaves_other_months(spark, scratch):
    path = os.path.join(scratch, "facts")
    fact_store.create_fact_store(_facts(spark, OLD, OLD_LINES), path)
    before = _month_folders(spark, path)
    # Order c gets a second, equal line: its rows change only in number.
    copied = b.items(spark, OLD_LINES).union(b.items(spark, OLD_LINES[3:]))
    new = facts.order_facts(b.orders(spark, NEW), b.shoppers(spark, ["c_a"]), copied)
    changes = sorted(map(tuple, fact_store.refresh_fact_store(new, path).collect()))
    assert changes == [("b", "changed", 1, True), ("c", "changed", 2, False), ("d", "new", 1, True), ("gone", "removed", 0, False)]
    assert_same_rows(fact_store.read_fact_store(spark, path), [tuple(r) for r in new.collect()], new.columns)
    after = _month_folders(spark, path)
    assert set(after) == {"2023-01", "2023-02", "2023-04"}
    assert after["2023-01"] == before["2023-01"] and after["2023-02"] != before["2023-02"]
    assert fact_store.refresh_fact_store(new, path).count() == 0
    assert _month_folders(spark, path) == after


def test_interrupted_refresh_leaves_the_old_table(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "facts")
    old, new = _facts(spark, OLD, OLD_LINES), _facts(spark, NEW, OLD_LINES)
    fact_store.create_fact_store(old, path)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(fact_store, "_commit", stop)
        with pytest.raises(InterruptedError):
            fact_store.refresh_fact_store(new, path)
    # A version that was begun but not finished has no success marker.
    os.makedirs(os.path.join(path, "versions", "version-000000002"))
    assert_same_rows(fact_store.read_fact_store(spark, path), [tuple(r) for r in old.collect()])
    assert fact_store.refresh_fact_store(new, path).count() == 3
    assert_same_rows(fact_store.read_fact_store(spark, path), [tuple(r) for r in new.collect()])


def test_empty_tables_and_other_columns(spark, scratch):
    path = os.path.join(scratch, "facts")
    new = _facts(spark, NEW, OLD_LINES)
    fact_store.create_fact_store(new.limit(0), path)
    assert fact_store.read_fact_store(spark, path).count() == 0
    assert {r.change for r in fact_store.refresh_fact_store(new, path).collect()} == {"new"}
    with pytest.raises(ValueError, match="other columns"):
        fact_store.refresh_fact_store(new.drop("price"), path)
    with pytest.raises(FileExistsError):
        fact_store.create_fact_store(new, path)

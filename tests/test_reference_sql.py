"""Every query with reference SQL matches it on the sf0.01 tables.

The SQL materialises the many-to-many joins and aggregates them directly,
while the Spark jobs use per-order weights, so agreement checks the
weighting as well as the measures.
"""

from __future__ import annotations

import pytest

from tardy.operators.sql import oracle_queries
from tardy.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sf001, name):
    columns, expected = duckdb_rows(sf001, oracle_queries()[name])
    actual = getattr(jobs, name)(spark, sf001)
    assert_same_rows(actual, expected, columns=columns)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    """The same comparison on a copy of the tables with extra nulls and repeated rows."""
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row copy of the tables")
    columns, expected = duckdb_rows(odd, oracle_queries()[name])
    actual = getattr(jobs, name)(spark, odd)
    assert_same_rows(actual, expected, columns=columns)

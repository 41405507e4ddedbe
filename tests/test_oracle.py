"""Each query that has reference SQL returns exactly that SQL's rows."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from yieldcast.plans import catalog
from yieldcast.plans.oracle import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_small(spark, sf0001, name):
    assert_same_rows(getattr(catalog, name)(spark, sf0001), sf0001, oracle_queries()[name])


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_odd_rows(spark, odd, name):
    assert_same_rows(getattr(catalog, name)(spark, odd), odd, oracle_queries()[name])

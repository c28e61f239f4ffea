"""Each analysis equals its reference SQL (run by DuckDB) on the snapshot tables."""

import pytest

from tests.compare import assert_same_bag
from zoneflow.plans import queries as Q
from zoneflow.plans.reference_sql import BY_QUERY


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_bag(getattr(Q, name)(spark, sf001), sf001, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_bag(getattr(Q, name)(spark, odd), odd, BY_QUERY[name])

"""Each job with reference SQL equals it on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from gridform import queries, sql
from tests.compare import assert_same

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf01, name):
    assert_same(getattr(queries, name)(spark, sf01), sql.load(name), sf01)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd, name):
    assert_same(getattr(queries, name)(spark, odd), sql.load(name), odd)

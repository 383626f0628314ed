"""Tests for each plan against its reference SQL on sample, edge-case and empty tables."""

import sys

import pytest

from lessontally.plans import all_plans
from tests.support import assert_matches_sql

PLANS = all_plans()
SQL_BY_PLAN = {
    name: getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in PLANS if SQL_BY_PLAN[name]])
def test_plan_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, SQL_BY_PLAN[name])


@pytest.mark.parametrize("name", [name for name in PLANS if not SQL_BY_PLAN[name]])
def test_plan_without_sql_handles_empty_tables(spark, empty_dir, name):
    rows = PLANS[name](spark, empty_dir).collect()
    if name == "approx_active_learners":
        assert [row.users for row in rows] == [0] * 273
    else:
        assert rows == []

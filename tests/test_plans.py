"""Tests that each plan with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import Future

import pytest

from tallyhouse.operators.slicing import MIN_HOT_ROWS_SETTING
from tallyhouse.plans.catalog import all_plans, get_reference_sql
from tests.comparison import compare_with_sql
from tests.frames import settings_of

PLANS_WITH_SQL = {
    name: (plan, get_reference_sql(plan))
    for name, plan in all_plans().items()
    if get_reference_sql(plan)
}


@pytest.fixture(scope="module")
def sample_outcomes(spark, sample_dir, request) -> dict[str, Future]:
    return compare_with_sql(spark, _get_selected_plans(request), sample_dir)


@pytest.fixture(scope="module")
def awkward_outcomes(spark, awkward_dir, request) -> dict[str, Future]:
    with settings_of(spark, {MIN_HOT_ROWS_SETTING: "32"}):
        return compare_with_sql(spark, _get_selected_plans(request), awkward_dir)


def _get_selected_plans(request: pytest.FixtureRequest) -> dict:
    """Return the plans whose tests are selected in this session, so that ``-k`` runs only those plans."""
    selected_names = {
        item.callspec.id for item in request.session.items if item.path == request.path
    }
    return {
        name: PLANS_WITH_SQL[name] for name in PLANS_WITH_SQL if name in selected_names
    }


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_sample_data(name, sample_outcomes):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_case_data_with_hot_keys(name, awkward_outcomes):
    awkward_outcomes[name].result()

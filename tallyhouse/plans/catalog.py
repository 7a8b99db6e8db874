"""Discover and run predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import to_utc
from tallyhouse.plans import (
    auditing,
    costing,
    estimates,
    inputs,
    integrity,
    ledger,
    quality,
    replenishment,
    summaries,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    inputs,
    summaries,
    ledger,
    costing,
    replenishment,
    auditing,
    integrity,
    quality,
    estimates,
)


def all_plans() -> dict[str, Plan]:
    """Discover the public functions in the plan modules that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function is not inputs.feed_lines
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and get_type_hints(function)["return"] is DataFrame
    }


def run_plan(
    name: str, spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Run the named plan. Calendar reports end before ``as_of``, and model predictions start from it."""
    plan = all_plans()[name]
    as_of_date = to_utc(as_of).date()
    two_years_ago = date(as_of_date.year - 2, as_of_date.month, 1)
    hints = get_type_hints(plan)
    time_params = {
        "as_of": as_of_date if hints.get("as_of") is date else as_of,
        "moment": as_of,
        "cut": as_of,
        "first_month": (
            as_of_date if plan is estimates.demand_forecast else two_years_ago
        ),
        "first_day": two_years_ago,
        "last_day": as_of_date - timedelta(days=1),
        "year": as_of_date.year - 1,
    }
    return plan(
        spark,
        data_dir,
        **{
            parameter: value
            for parameter, value in time_params.items()
            if parameter in hints
        },
    )


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)

"""Estimate each product's dead-stock risk from cleaned feed movements.

The baseline estimate uses only the product's own lines. A product becomes dead stock either because it was
discontinued, which is more likely the longer it is inactive relative to its movement rate, or because it has no
movements by chance. A logistic regression corrects the baseline using a backtest on the previous period. The
correction is regularized towards 0, so it shrinks with less training history and vanishes with none.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import days_before
from tallyhouse.session import checkpoint
from tallyhouse.settings import DEFAULTS, Settings

# Days added to every observation window, so that a single line gives a finite movement rate.
_PACE_PADDING_DAYS = 45
# Daily probability that a product is discontinued.
_STOP_RATE = 0.0004

_N_FEATURES = 3
_RIDGE_PENALTY = 20.0
_MAX_ITERATIONS = 20


def dead_stock_risk(
    movements: DataFrame, cutoff: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the ``risk`` that a product has no movements in the ``dead_stock_days`` starting at ``cutoff``.

    Only products that moved before ``cutoff`` are scored. Later lines are used only for ``went_dead``,
    the observed outcome for evaluating the prediction.
    """
    horizon = settings.dead_stock_days
    products = checkpoint(
        movements.withColumn("age", days_before(cutoff, "modified_date"))
        .groupBy("product_id")
        .agg(
            F.expr("max(modified_date) FILTER (WHERE age > 0) AS last_movement"),
            F.expr(f"count_if(age <= 0 AND age > -{horizon}) = 0 AS went_dead"),
            F.expr(f"double(count_if(age > 0 AND age <= {horizon}) = 0) AS label"),
            _aggregate_history(0).alias("now"),
            _aggregate_history(horizon).alias("past"),
        )
        .where("last_movement IS NOT NULL")
        .withColumns(
            {
                history_col: _build_features(history_col, horizon)
                for history_col in ("now", "past")
            }
        )
    )
    weights = _fit_correction(products.where("past IS NOT NULL"))
    return products.select(
        "product_id",
        "last_movement",
        "went_dead",
        _predict_risk("now", weights).alias("risk"),
    )


def _aggregate_history(days_back: int) -> Column:
    """Aggregate a product's history as of ``days_back`` days before the cutoff.

    The struct holds the line count, the padded days since the first line and the days since the last line.
    """
    history_filter = f"FILTER (WHERE age > {days_back})"
    span = f"max(age) {history_filter} - {days_back} + {_PACE_PADDING_DAYS}"
    return F.expr(
        f"struct(count(*) {history_filter} AS n, {span} AS span, min(age) {history_filter} - {days_back} AS silence)"
    )


def _build_features(history_col: str, horizon: int) -> Column:
    """Build the feature array: baseline log-odds, intercept and log of lines per horizon. Null if there are no lines."""
    n, span, idle_days = (f"{history_col}.{name}" for name in ("n", "span", "silence"))
    # Likelihood ratio of the inactivity (discontinued vs. active), summed over the possible discontinuation days.
    likelihood_ratio = (
        f"{span} / {n} * expm1(least({n} * ln({span} / ({span} - {idle_days})), 20))"
    )
    p_no_movement = f"pow({span} / ({span} + {horizon}), {n})"
    odds = f"({_STOP_RATE} * ({likelihood_ratio} + {span} / {n}) + {p_no_movement}) / (1 - {p_no_movement})"
    return F.expr(
        f"if({n} = 0, NULL, array(ln({odds}), 1, ln({n} / {span} * {horizon})))"
    )


def _predict_risk(features_col: str, weights: np.ndarray) -> Column:
    correction = " + ".join(
        f"{features_col}[{i}] * double({weight})" for i, weight in enumerate(weights)
    )
    return F.expr(f"1 / (1 + exp(-({features_col}[0] + {correction})))")


def _fit_correction(training_df: DataFrame) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, with one aggregation over the training set per iteration."""
    weights = np.zeros(_N_FEATURES)
    indices = range(_N_FEATURES)
    gradient_exprs = [f"sum((risk - label) * past[{i}])" for i in indices]
    hessian_exprs = [
        f"sum(risk * (1 - risk) * past[{i}] * past[{j}])"
        for i in indices
        for j in indices
    ]
    for _ in range(_MAX_ITERATIONS):
        row = (
            training_df.withColumn("risk", _predict_risk("past", weights))
            .selectExpr(*gradient_exprs, *hessian_exprs)
            .first()
        )
        gradient, *hessian = np.reshape(
            [value or 0.0 for value in row], (-1, _N_FEATURES)
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(_N_FEATURES),
            gradient + _RIDGE_PENALTY * weights,
        )
        weights -= step / max(np.abs(step).max() / 0.5, 1)
        if np.abs(step).max() < 0.01:
            break
    return weights

"""Fit seasonal baselines and forecast models on exported metric values."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from telemill.functions.times import epoch_ms
from telemill.layouts import Layout
from telemill.operators.baselines import get_default_definitions, fit_baselines
from telemill.operators.forecast import (
    compute_forecast_errors,
    predict,
    train_seasonal_models,
)
from telemill.operators.series import TIME_COLUMN, get_metric_points
from telemill.sinks import Load, Target, Warehouse
from telemill.sources.landing import Landing

log = logging.getLogger(__name__)

FITTED_BASELINES = "fitted_baselines"
FORECAST_MODELS = "forecast_models"
FORECASTS = "forecasts"


@dataclass(frozen=True)
class ForecastReport:
    """`error_ratio` is the error relative to predicting the training mean, averaged over series."""

    series: int
    error_ratio: float | None


def store_fitted_baselines(target: Target, landing: Landing, now: datetime) -> int:
    """Fit baselines on values before `now`, overwrite `FITTED_BASELINES` and return its row count."""
    definitions = get_default_definitions(landing.app_listing, landing.baseline_defs)
    baselines = fit_baselines(
        get_metric_points(landing.metric_docs), definitions, epoch_ms(now)
    )
    return _overwrite_table(target, FITTED_BASELINES, baselines)


def backtest_forecasts(
    warehouse: Warehouse, metric_docs: DataFrame, holdout_start: datetime
) -> ForecastReport:
    """Train on the points before `holdout_start` and evaluate the stored models on the rest."""
    points = get_metric_points(metric_docs)
    is_holdout = col(TIME_COLUMN) >= epoch_ms(holdout_start)
    _overwrite_table(
        warehouse, FORECAST_MODELS, train_seasonal_models(points.where(~is_holdout))
    )
    _overwrite_table(
        warehouse,
        FORECASTS,
        predict(points.where(is_holdout), warehouse.read(FORECAST_MODELS)),
    )
    errors = compute_forecast_errors(warehouse.read(FORECASTS))
    report = ForecastReport(*errors.agg(count("*"), avg("error_ratio")).first())
    log.info("held-out error ratio of %d series: %s", report.series, report.error_ratio)
    return report


def _overwrite_table(target: Target, table: str, df: DataFrame) -> int:
    return target.commit(Load.overwriting(table, Layout.like(df), df))[table]

"""Baseline forecasts, tuning, prediction intervals and a refit policy, for all series at once.

All inputs have one row per series and day, with a non-null value.
"""

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    flatten,
    inline,
    lit,
    max_by,
    pandas_udf,
    regr_slope,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from foldwise.functions.dates import period_start
from foldwise.functions.numeric import ceil_divide
from foldwise.operators.folds import FoldCalendar
from foldwise.operators.series import DAYS_PER_WEEK, SeriesSpec
from foldwise.operators.splits import SEED, TRAIN, VAL

BASELINES = ("naive", "seasonal_naive", "trend")
# Differences below this are treated as floating-point error.
TOLERANCE = 1e-9
MIN_RESIDUALS = 20
# Percentage in each tail of a 90% interval.
TAIL_PERCENT = 5
# With this many replicates the 5% quantile has a standard error of 0.35 percentage points.
REPLICATES = 4000
REFIT_THRESHOLD = 0.25
REFIT_HISTORY_TYPE = (
    "array<struct<week_start: date, week_mean: double, forecast: double,"
    " refit: boolean, n_fits: int>>"
)


def baseline_forecasts(df: DataFrame, series: SeriesSpec, period_col: str) -> DataFrame:
    """Add the three ``BASELINES``, fitted only on each series' rows from earlier periods.

    ``naive`` is the latest value, ``seasonal_naive`` the latest on the same weekday and ``trend``
    the least-squares line. Undefined forecasts default to ``naive``, which is null without history.
    """
    bounds = (Window.unboundedPreceding, -1)
    history = Window.partitionBy(series.key).orderBy(period_col).rangeBetween(*bounds)
    weekday_history = series.same_weekday().orderBy(period_col).rangeBetween(*bounds)
    latest = max_by(series.value, series.day)
    x = unix_date(series.day)
    slope = regr_slope(series.value, x).over(history)
    trend = avg(series.value).over(history) + slope * (x - avg(x).over(history))
    return df.withColumns(
        {
            "naive": latest.over(history),
            "seasonal_naive": coalesce(
                latest.over(weekday_history), latest.over(history)
            ),
            "trend": coalesce(trend, latest.over(history)),
        }
    )


def nested_tuning(
    df: DataFrame,
    series: SeriesSpec,
    calendar: FoldCalendar,
    forecast_cols: Mapping[int, str],
    tail: int,
) -> DataFrame:
    """Per fold and series, tune on the ``tail`` days before the cutoff, then score on validation.

    ``forecast_cols`` maps hyperparameter values to forecast columns; earlier entries win ties.
    Returns ``best``, ``tail_mae``, ``n_val`` and ``val_mae``, omitting series with no tuning data.
    """

    def mae(forecast_col: str, split: str) -> Column:
        return avg(
            when(col("split") == split, F.abs(col(series.value) - col(forecast_col)))
        )

    trials = [
        struct(
            lit(param_value).alias("best"),
            mae(forecast_col, TRAIN).alias("tail_mae"),
            mae(forecast_col, VAL).alias("val_mae"),
        )
        for param_value, forecast_col in forecast_cols.items()
    ]
    mae_threshold = array_min("trials.tail_mae") + TOLERANCE
    return (
        replace(calendar, window=tail)
        .assign(df, series.day)
        .groupBy("fold", series.key)
        .agg(
            array(*trials).alias("trials"), count_if(col("split") == VAL).alias("n_val")
        )
        .where(mae_threshold.isNotNull())
        .withColumn(
            "chosen",
            F.filter("trials", lambda trial: trial.tail_mae <= mae_threshold)[0],
        )
        .select(
            "fold",
            series.key,
            "chosen.best",
            "chosen.tail_mae",
            "n_val",
            "chosen.val_mae",
        )
    )


def residual_intervals(
    df: DataFrame,
    series: SeriesSpec,
    calendar: FoldCalendar,
    tail_percent: int = TAIL_PERCENT,
    min_residuals: int = MIN_RESIDUALS,
) -> DataFrame:
    """Compute prediction intervals for validation rows from residuals before the fold's cutoff.

    The bounds are ``forecast`` plus the residual percentiles ``tail_percent`` from either end.
    Residuals are sorted once per series and fold, not once per row. Rows with fewer than
    ``min_residuals`` prior residuals are dropped.
    """
    value = col(series.value)
    forecast = col("forecast")
    fold_window = Window.partitionBy(series.key).orderBy("fold")
    prior_folds = fold_window.rowsBetween(Window.unboundedPreceding, -1)

    def residual_percentile(percent: int) -> Column:
        position = ceil_divide(size("_known") * percent, 100)
        return element_at("_known", position.cast("int"))

    return (
        df.where(forecast.isNotNull())
        .groupBy(series.key, calendar.period(col(series.day)).alias("fold"))
        .agg(
            collect_list(struct(series.day, value, forecast)).alias("_rows"),
            collect_list(value - forecast).alias("_residuals"),
        )
        .withColumn(
            "_known", sort_array(flatten(collect_list("_residuals").over(prior_folds)))
        )
        .where(size("_known") >= min_residuals)
        .withColumns(
            {
                "_low": residual_percentile(tail_percent),
                "_high": residual_percentile(100 - tail_percent),
            }
        )
        .select(series.key, "fold", "_low", "_high", inline("_rows"))
        .where(calendar.validation_fold(col(series.day)).isNotNull())
        .select(
            series.key,
            series.day,
            "fold",
            value,
            forecast,
            (forecast + col("_low")).alias("lower_bound"),
            (forecast + col("_high")).alias("upper_bound"),
        )
        .withColumn("covered", value.between(col("lower_bound"), col("upper_bound")))
    )


def bootstrap_next_week(
    df: DataFrame,
    series: SeriesSpec,
    tail_percent: int = TAIL_PERCENT,
    min_residuals: int = MIN_RESIDUALS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Forecast next week's total for each series, with a bootstrap prediction interval.

    The forecast is seven times the mean of the last seven days. Each replicate sums seven resampled
    week-on-week residuals. Sampling is seeded per series, so reruns and retries are deterministic.
    """

    @pandas_udf("array<double>")
    def bootstrap_udf(seeds: pd.Series, residual_arrays: pd.Series) -> pd.Series:
        def bootstrap_quantiles(series_seed: int, residuals: np.ndarray) -> np.ndarray:
            draws = np.random.default_rng(abs(series_seed)).choice(
                residuals, (DAYS_PER_WEEK, replicates)
            )
            percentiles = [tail_percent, 100 - tail_percent]
            return np.percentile(draws.sum(axis=0), percentiles, method="inverted_cdf")

        return pd.Series(map(bootstrap_quantiles, seeds, residual_arrays), dtype=object)

    forecast = col("forecast")
    offsets = col("_tails")
    return (
        df.withColumns(
            {
                "_residual": col(series.value) - series.lag(DAYS_PER_WEEK),
                "_mean": series.mean(1 - DAYS_PER_WEEK, 0),
            }
        )
        .groupBy(series.key)
        .agg(
            count("_residual").alias("n_residuals"),
            (DAYS_PER_WEEK * max_by("_mean", series.day)).alias("forecast"),
            sort_array(collect_list("_residual")).alias("_residuals"),
        )
        .where(col("n_residuals") >= min_residuals)
        .withColumn(
            "_tails", bootstrap_udf(xxhash64(lit(seed), series.key), "_residuals")
        )
        .withColumns(
            {"lower_bound": forecast + offsets[0], "upper_bound": forecast + offsets[1]}
        )
        .drop("_residuals", "_tails")
    )


def replay_drift_refits(
    df: DataFrame, series: SeriesSpec, threshold: float = REFIT_THRESHOLD
) -> DataFrame:
    """Backtest a weekly level model, refitting only when its relative error exceeds ``threshold``.

    Each week depends on earlier refit decisions, so a series' weekly means are processed in order.
    """

    def append_week(acc: Column, week: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        level = when(previous.refit, previous.week_mean).otherwise(previous.forecast)
        has_drifted = (
            F.abs(week.week_mean - level) > threshold * F.abs(level) + TOLERANCE
        )
        refit = level.isNull() | has_drifted
        n_fits = coalesce(previous.n_fits, lit(0)) + refit.cast("int")
        state = struct(week.week_start, week.week_mean, level, refit, n_fits)
        return concat(acc, array(state).cast(REFIT_HISTORY_TYPE))

    history = aggregate("weeks", array().cast(REFIT_HISTORY_TYPE), append_week)
    return (
        df.repartition(series.key)
        .groupBy(series.key, period_start(col(series.day), "week").alias("week_start"))
        .agg(avg(series.value).alias("week_mean"))
        .groupBy(series.key)
        .agg(sort_array(collect_list(struct("week_start", "week_mean"))).alias("weeks"))
        .select(series.key, inline(history))
    )

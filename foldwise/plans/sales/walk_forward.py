"""Leak-free walk-forward validation: tune and refit per expanding fold, then score one holdout.

The development set is segmented at every fold's cutoff and at the start of every tuning window. One
pass computes the moments of each segment. Every fold's imputation, scaling, tuning and refit are
derived from the segments before its cutoff, so extra folds or hyperparameters need no extra passes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from foldwise.functions.constants import nested_literal
from foldwise.functions.numeric import total
from foldwise.models.moments import Moments, measure_moments
from foldwise.models.ridge import Ridge, RidgeModel, predict_by_group
from foldwise.operators.folds import HORIZON_DAYS, DateSpan, FoldCalendar
from foldwise.operators.forecasting import BASELINES, baseline_forecasts
from foldwise.operators.metrics import add_cross_fold_stats, regression_metrics
from foldwise.operators.reshape import unpivot_columns
from foldwise.plans.sales import features
from foldwise.plans.sales.features import ROW_KEY, SALES
from foldwise.plans.sales.folds import HOLDOUT_DAYS
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table, store_table
from foldwise.workspace import materialize, new_scratch_path

HOLDOUT_FOLD = -1
TUNING_WINDOW = timedelta(HORIZON_DAYS)
PENALTIES = (1.0, 30.0, 1_000.0, 30_000.0)
MODEL_FEATURES = features.BASE_FEATURES + features.NOTICE_FEATURES


class DataLeakageError(RuntimeError):
    """Raised when a fold's training data includes rows on or after its cutoff."""


@dataclass(frozen=True)
class SegmentStats:
    """Summary statistics for the rows between two consecutive date boundaries."""

    first_day: date
    last_day: date
    rows: int
    sales: float
    moments: Moments


@dataclass(frozen=True)
class FoldModel:
    """A fold's tuned model. ``mean_sales`` is the fallback level for a series with no history."""

    cutoff: date
    model: RidgeModel
    penalty: float
    mean_sales: float
    n_train: int
    last_train_day: date | None


def walk_forward(
    daily_sales: DataFrame,
    notices: DataFrame,
    output_dir: str,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return one-day-ahead forecasts for every fold and for the holdout (fold -1).

    Writes the forecasts, and reports each fold's training set, selected penalty and errors, along
    with the errors of the three baselines.
    """
    day = col(SALES.day)
    span = DateSpan.of(daily_sales, SALES.day)
    holdout_start = span.start_of_last(HOLDOUT_DAYS)
    calendar = FoldCalendar.covering(span.without_last(HOLDOUT_DAYS))
    cutoffs = dict(enumerate(calendar.cutoffs)) | {HOLDOUT_FOLD: holdout_start}

    observed = features.get_observed_sales(daily_sales, ["sales", "holiday", "price"])
    with_notices = features.with_notice_features(
        features.join_notices_as_of(observed, notices)
    )
    is_holdout = day >= holdout_start
    feature_table = materialize(features.with_base_features(with_notices)).withColumns(
        {
            "fold": when(is_holdout, HOLDOUT_FOLD).otherwise(
                calendar.validation_fold(day)
            ),
            "period": when(is_holdout, calendar.count + 1).otherwise(
                calendar.period(day)
            ),
        }
    )

    segments = compute_segment_stats(
        feature_table.where(~is_holdout), list(cutoffs.values())
    )
    models = {
        fold: fit_fold(segments, cutoff, penalties) for fold, cutoff in cutoffs.items()
    }

    # Score the holdout only after model selection is complete.
    scored = baseline_forecasts(
        _forecast(feature_table, models), SALES, "period"
    ).dropna(subset="fold")
    forecasts = store_table(scored.drop("period"), f"{output_dir}/forecasts")
    _write_reports(forecasts, models, Reports(daily_sales.sparkSession, output_dir))
    return forecasts.drop(*BASELINES)


def compute_segment_stats(
    development: DataFrame, cutoffs: Sequence[date]
) -> list[SegmentStats]:
    """Aggregate the development set by segment, split at every cutoff and tuning window start."""
    day = col(SALES.day)
    boundaries = {*cutoffs, *(cutoff - TUNING_WINDOW for cutoff in cutoffs)}
    segment_key = total(
        (day >= boundary).cast("int") for boundary in sorted(boundaries)
    )
    with_target = development.dropna(subset="uplift")
    moments = measure_moments(with_target, [*MODEL_FEATURES, "uplift"], segment_key)
    summaries = development.groupBy(segment_key).agg(
        F.min(day), F.max(day), count("*"), F.sum("sales")
    )
    return [
        SegmentStats(*summary, moments.get(segment_id, _merge_moments([])))
        for segment_id, *summary in sorted(summaries.collect())
    ]


def fit_fold(
    segments: Sequence[SegmentStats], cutoff: date, penalties: Sequence[float]
) -> FoldModel:
    """Select a penalty on the tuning window, then refit on all data before ``cutoff``."""
    train = [segment for segment in segments if segment.first_day < cutoff]
    last_day = max((segment.last_day for segment in train), default=None)
    if last_day is not None and last_day >= cutoff:
        raise DataLeakageError(
            f"Training rows reach {last_day}, but the fold starts on {cutoff}"
        )

    inner_train = _merge_moments(
        [s for s in train if s.first_day < cutoff - TUNING_WINDOW]
    )
    inner_val = _merge_moments(
        [s for s in train if s.first_day >= cutoff - TUNING_WINDOW]
    )

    def compute_validation_mse(penalty: float) -> float:
        return (
            Ridge(penalty)
            .solve(inner_train, MODEL_FEATURES)
            .mean_squared_error(inner_val)
        )

    penalty = (
        min(penalties, key=compute_validation_mse) if inner_val.rows else penalties[0]
    )
    n_train = sum(segment.rows for segment in train)
    mean_sales = sum(segment.sales for segment in train) / max(n_train, 1)
    model = Ridge(penalty).solve(_merge_moments(train), MODEL_FEATURES)
    return FoldModel(cutoff, model, penalty, mean_sales, n_train, last_day)


def _merge_moments(segments: Sequence[SegmentStats]) -> Moments:
    empty_moments = Moments.empty(len(MODEL_FEATURES) + 1)
    return reduce(
        Moments.merge, (segment.moments for segment in segments), empty_moments
    )


def _forecast(feature_table: DataFrame, models: Mapping[int, FoldModel]) -> DataFrame:
    fold = col("fold")
    mean_sales = nested_literal(
        {k: fold_model.mean_sales for k, fold_model in models.items()},
        "map<string, double>",
    )
    predicted_uplift = predict_by_group(
        {k: fold_model.model for k, fold_model in models.items()}, fold
    )
    return feature_table.withColumn(
        "level", coalesce("level", mean_sales[fold.cast("string")])
    ).select(
        *ROW_KEY,
        "fold",
        "sales",
        features.uplift_to_sales(predicted_uplift).alias("forecast"),
        "period",
    )


def _write_reports(
    forecasts: DataFrame, models: Mapping[int, FoldModel], reports: Reports
) -> None:
    reports.write_values(
        "folds",
        [
            {
                "fold": fold,
                "cutoff": fold_model.cutoff,
                "n_train": fold_model.n_train,
                "last_train_day": fold_model.last_train_day,
                "penalty": fold_model.penalty,
            }
            for fold, fold_model in models.items()
        ],
    )
    methods = {"model": col("forecast")} | {name: col(name) for name in BASELINES}
    unpivoted = unpivot_columns(
        forecasts, methods, "method", "forecast", keep=["fold", "sales"]
    )
    errors = materialize(
        regression_metrics(unpivoted, "sales", "forecast", ["fold", "method"])
    )
    reports.write(
        fold_errors=add_cross_fold_stats(
            errors.where(col("fold") != HOLDOUT_FOLD), ["method"]
        ),
        holdout_errors=errors.where(col("fold") == HOLDOUT_FOLD),
    )


def sales_walk_forward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward forecasts from a model that is tuned and refitted in every fold."""
    daily_sales = load_table(spark, data_dir, "daily_sales")
    notices = load_table(spark, data_dir, "sales_notices")
    return walk_forward(
        daily_sales, notices, new_scratch_path(spark, "sales-walk-forward")
    )

"""Backtests of simple sales forecasts over walk-forward folds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, coalesce, col, count, try_divide, when

from foldwise.operators import forecasting
from foldwise.operators.folds import HORIZON_DAYS, FoldCalendar
from foldwise.operators.forecasting import BASELINES, TOLERANCE
from foldwise.operators.metrics import add_cross_fold_stats, regression_metrics
from foldwise.operators.reshape import unpivot_columns
from foldwise.operators.series import DAYS_PER_WEEK
from foldwise.plans.sales.features import ROW_KEY, SALES, get_observed_sales
from foldwise.plans.sales.folds import load_sales
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table
from foldwise.workspace import materialize, new_scratch_path

# Candidate lookback lengths, in weeks, for the same-weekday mean.
LOOKBACK_WEEKS_GRID = (1, 2, 4, 8)
# Seven-day windows as (start, end) day offsets; only the first is free of leakage.
WINDOW_ALIGNMENTS = {
    "past_only": (-7, -1),
    "includes_today": (-6, 0),
    "centred": (-3, 3),
}


def fold_baselines(observed: DataFrame, calendar: FoldCalendar) -> DataFrame:
    """Return validation rows that have history, with per-fold baselines and ``weekday_model``.

    ``weekday_model`` is the same-weekday mean over the last period before the cutoff.
    """
    day = col(SALES.day)
    prior_period_window = SALES.same_weekday().orderBy("period").rangeBetween(-1, -1)
    with_period = observed.withColumn("period", calendar.period(day))
    return (
        forecasting.baseline_forecasts(with_period, SALES, "period")
        .withColumn(
            "weekday_model", coalesce(avg("sales").over(prior_period_window), "naive")
        )
        .withColumn("fold", calendar.validation_fold(day))
        .dropna(subset=["fold", "naive"])
    )


def compare_with_baselines(forecasts: DataFrame, model_col: str) -> DataFrame:
    """Compare the model's MAE with each baseline's per fold, and flag where the model is better."""
    sales = col("sales")
    return (
        unpivot_columns(
            forecasts,
            BASELINES,
            "baseline",
            "forecast",
            keep=["fold", "sales", model_col],
        )
        .groupBy("fold", "baseline")
        .agg(
            count("*").alias("n"),
            avg(F.abs(sales - col("forecast"))).alias("baseline_mae"),
            avg(F.abs(sales - col(model_col))).alias("model_mae"),
        )
        .withColumn("beats", col("model_mae") < col("baseline_mae") - TOLERANCE)
        .withColumn(
            "beats_always", bool_and("beats").over(Window.partitionBy("baseline"))
        )
    )


def leakage_inflation(observed: DataFrame) -> DataFrame:
    """Evaluate a seven-day mean per window alignment, with its MAE ratio to ``past_only``."""
    means = {name: SALES.mean(*offsets) for name, offsets in WINDOW_ALIGNMENTS.items()}
    scored = observed.withColumns(means).where(col("past_only").isNotNull())
    forecasts = unpivot_columns(
        scored, list(means), "variant", "forecast", keep=["sales"]
    )
    past_only_mae = F.max(when(col("variant") == "past_only", col("mae"))).over(
        Window.partitionBy()
    )
    metrics = regression_metrics(forecasts, "sales", "forecast", ["variant"]).drop("r2")
    return metrics.withColumn("mae_ratio", try_divide("mae", past_only_mae))


def _load_observed_sales_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FoldCalendar]:
    daily_sales, span = load_sales(spark, data_dir)
    return get_observed_sales(daily_sales), FoldCalendar.covering(span)


def sales_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold MAE and RMSE of a seven-day moving average, with their mean and variance."""
    observed, calendar = _load_observed_sales_and_calendar(spark, data_dir)
    scored = observed.withColumns(
        {
            "forecast": SALES.mean(-DAYS_PER_WEEK, -1),
            "fold": calendar.validation_fold(col(SALES.day)),
        }
    ).dropna(subset="fold")
    return add_cross_fold_stats(
        regression_metrics(scored, "sales", "forecast", ["fold"]).drop("r2")
    )


def sales_nested_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the lookback per fold and series on the days just before the cutoff, and evaluate it."""
    observed, calendar = _load_observed_sales_and_calendar(spark, data_dir)
    candidate_cols = {weeks: f"mean_of_{weeks}" for weeks in LOOKBACK_WEEKS_GRID}
    forecasts = {
        name: SALES.weekday_mean(weeks) for weeks, name in candidate_cols.items()
    }
    # Repartition by series once so the weekday windows and per-fold aggregation share a shuffle.
    scored = observed.repartition(SALES.key).withColumns(forecasts).dropna()
    tuned = forecasting.nested_tuning(
        scored, SALES, calendar, candidate_cols, tail=HORIZON_DAYS
    )
    return tuned.withColumnRenamed("best", "best_weeks")


def sales_leakage_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much same-day or future leakage understates the error of a seven-day mean."""
    return leakage_inflation(
        get_observed_sales(load_table(spark, data_dir, "daily_sales"))
    )


def sales_baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive, seasonal-naive and linear-trend forecasts for every series and fold."""
    forecasts = fold_baselines(*_load_observed_sales_and_calendar(spark, data_dir))
    return forecasts.select(*ROW_KEY, "fold", "sales", *BASELINES)


def sales_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a four-week weekday average beats each baseline, per fold and in all folds."""
    forecasts = fold_baselines(*_load_observed_sales_and_calendar(spark, data_dir))
    return compare_with_baselines(forecasts, "weekday_model")


def sales_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 90% seasonal-naive prediction intervals from past residuals; report coverage by fold."""
    observed, calendar = _load_observed_sales_and_calendar(spark, data_dir)
    forecasts = observed.withColumn("forecast", SALES.lag(DAYS_PER_WEEK))
    intervals = materialize(forecasting.residual_intervals(forecasts, SALES, calendar))
    coverage = intervals.groupBy("fold").agg(
        count("*").alias("n"), avg(col("covered").cast("double")).alias("coverage")
    )
    Reports(spark, new_scratch_path(spark, "sales-intervals")).write(coverage=coverage)
    return intervals


def sales_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap interval for each series' total sales over the next week."""
    observed = get_observed_sales(load_table(spark, data_dir, "daily_sales"))
    return forecasting.bootstrap_next_week(observed, SALES)


def sales_drift_triggered_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate refitting each series' level whenever its weekly forecast error exceeds 25%."""
    observed = get_observed_sales(load_table(spark, data_dir, "daily_sales"))
    return forecasting.replay_drift_refits(observed, SALES)

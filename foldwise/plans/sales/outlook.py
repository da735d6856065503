"""Forecast future sales with prediction intervals, and backtest on the most recent weeks.

A series' forecast is its level, the mean of its last four weeks, times its weekday effect. The
interval is calibrated by making the same forecasts one horizon earlier: their residuals, scaled by
each series' spread, are pooled over all series, and their quantiles give the bounds.
"""

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_diff,
    explode,
    floor,
    hypot,
    lit,
    median,
    sequence,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from foldwise.functions.numeric import clip, total
from foldwise.operators.distribution import Distribution
from foldwise.operators.folds import HORIZON_DAYS, DateSpan
from foldwise.operators.forecasting import BASELINES, MIN_RESIDUALS, baseline_forecasts
from foldwise.operators.metrics import regression_metrics
from foldwise.operators.reshape import unpivot_columns
from foldwise.operators.series import DAYS_PER_WEEK
from foldwise.parallel import map_concurrently
from foldwise.plans.sales.features import (
    LEVEL_WINDOW_DAYS,
    ROW_KEY,
    SALES,
    SEASON_WEEKS,
    get_observed_sales,
)
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table, store_table
from foldwise.workspace import new_scratch_path, materialize_parquet

INTERVAL_LEVEL = 0.9
# Pseudo-count of average days used to shrink each weekday effect towards zero.
PRIOR_DAYS = 2


def forecast_sales(
    daily_sales: DataFrame,
    output_dir: str,
    horizon: int = HORIZON_DAYS,
    level: float = INTERVAL_LEVEL,
) -> DataFrame:
    """Forecast ``horizon`` days from the table's last day, and from ``horizon`` days before it.

    Every series with sales in the four weeks up to an origin gets one row per forecast day.
    The earlier origin is a backtest: its interval coverage and errors are reported, along with the
    errors of three baselines. The later origin's forecasts overwrite the ``forecasts`` table.
    """
    if horizon < 1 or not 0 < level < 1:
        raise ValueError(
            "The horizon must be at least a day, and the level between 0 and 1"
        )
    spark = daily_sales.sparkSession
    last_day = DateSpan.of(daily_sales, SALES.day).last
    observed = materialize_parquet(get_observed_sales(daily_sales), "sales-days")
    backtest_origin = last_day - timedelta(horizon)
    backtest, future = map_concurrently(
        spark,
        lambda origin: _forecast_with_intervals(observed, origin, horizon, level),
        [backtest_origin, last_day],
    )

    periods = observed.withColumn(
        "period", (col(SALES.day) > backtest_origin).cast("int")
    )
    baselines = baseline_forecasts(periods, SALES, "period").where(col("period") == 1)
    comparison = baselines.drop("sales").join(backtest, list(ROW_KEY))
    unpivoted = unpivot_columns(
        comparison, ["forecast", *BASELINES], "model", "value", keep=["sales"]
    )
    is_covered = col("sales").between(col("lower_bound"), col("upper_bound"))
    Reports(spark, output_dir, mode="overwrite").write(
        errors=regression_metrics(unpivoted, "sales", "value", ["model"]),
        intervals=backtest.agg(avg(is_covered.cast("int")).alias("coverage")),
    )

    backtest, future = (
        df.withColumnRenamed(SALES.day, "forecast_date") for df in (backtest, future)
    )
    store_table(future.drop("sales"), f"{output_dir}/forecasts", mode="overwrite")
    return backtest.unionByName(future)


def _forecast_with_intervals(
    observed: DataFrame, origin: date, horizon: int, level: float
) -> DataFrame:
    """Materialize forecasts and bounds for one origin. Later rows only supply actual ``sales``."""
    forecast = col("forecast")
    spread = col("spread")
    calibration = _point_forecasts(observed, origin - timedelta(horizon), horizon)
    probabilities = {"low": (1 - level) / 2, "high": (1 + level) / 2}
    quantiles = (
        Distribution.of(calibration, (col("sales") - forecast) / spread)
        .quantiles(probabilities)
        .first()
    )
    if quantiles is not None and quantiles.n >= MIN_RESIDUALS:
        low = min(quantiles.low, 0)
        high = max(quantiles.high, 0)
    else:
        low, high = map(NormalDist().inv_cdf, probabilities.values())
    forecasts = _point_forecasts(observed, origin, horizon).select(
        *ROW_KEY,
        lit(origin).alias("origin"),
        "sales",
        forecast,
        (forecast + low * spread).alias("lower_bound"),
        (forecast + high * spread).alias("upper_bound"),
    )
    return materialize_parquet(forecasts, "forecasts")


def _point_forecasts(observed: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Return each active series' ``forecast``, ``spread`` and actual ``sales`` over the horizon."""
    day, sales = col(SALES.day), col("sales")
    history = observed.where(
        day.between(origin - timedelta(SEASON_WEEKS * DAYS_PER_WEEK - 1), origin)
    )
    block_index = floor(date_diff(lit(origin), day) / LEVEL_WINDOW_DAYS)
    # Measure sales relative to their four-week median, clipped to limit the effect of outliers.
    block_median = median(sales).over(Window.partitionBy(SALES.key, block_index))
    block_scale = F.abs("typical") + 1
    uplift = col("uplift")
    effects = [
        zeroifnull(F.sum(weekday_uplift)) / (count(weekday_uplift) + PRIOR_DAYS)
        for weekday_uplift in (
            when(F.weekday(day) == weekday, uplift) for weekday in range(DAYS_PER_WEEK)
        )
    ]
    fitted = (
        history.repartition(SALES.key)
        .withColumn("typical", block_median)
        .withColumn("uplift", clip((sales - col("typical")) / block_scale, -1.0, 1.0))
        .groupBy(SALES.key)
        .agg(
            avg(when(block_index == 0, col("typical") + uplift * block_scale)).alias(
                "level"
            ),
            array(
                *(effect - total(effects) / DAYS_PER_WEEK for effect in effects)
            ).alias("effects"),
            stddev_pop(uplift).alias("unsteadiness"),
        )
        .where(col("level").isNotNull())
    )
    forecast_dates = sequence(
        lit(origin + timedelta(1)), lit(origin + timedelta(horizon))
    )
    scale = F.abs("level") + 1
    forecasts = fitted.withColumn(SALES.day, explode(forecast_dates)).select(
        *ROW_KEY,
        (col("level") + col("effects")[F.weekday(day)] * scale).alias("forecast"),
        hypot(col("unsteadiness") * scale, sqrt(scale)).alias("spread"),
    )
    actuals = observed.where(
        day.between(origin + timedelta(1), origin + timedelta(horizon))
    )
    return forecasts.join(actuals, list(ROW_KEY), "left")


def sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 28 days and backtest the last 28, with 90% prediction intervals."""
    daily_sales = load_table(spark, data_dir, "daily_sales")
    return forecast_sales(daily_sales, new_scratch_path(spark, "sales-outlook"))

"""One-day-ahead forecasts for the final 28 days, using models trained on all earlier days."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, sort_array, sqrt

from foldwise.functions.numeric import weighted_mean
from foldwise.models.quantiles import fit_quantiles
from foldwise.models.regressors import MLlibRegressor, Regressor, predict, random_forest
from foldwise.models.ridge import Ridge
from foldwise.operators.folds import DateSpan
from foldwise.operators.metrics import regression_metrics
from foldwise.operators.reshape import unpivot_columns
from foldwise.operators.series import DAYS_PER_WEEK
from foldwise.parallel import map_concurrently
from foldwise.plans.sales import features
from foldwise.plans.sales.features import BASE_FEATURES, ROW_KEY, SALES
from foldwise.plans.sales.folds import HOLDOUT_DAYS
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table
from foldwise.workspace import materialize, new_scratch_path

ENSEMBLE_MEMBERS = ("tree_forecast", "linear_forecast", "seasonal_forecast")
EQUAL_WEIGHTS = dict.fromkeys(ENSEMBLE_MEMBERS, 1.0)
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}


@dataclass(frozen=True)
class HoldoutSplit:
    """Training and holdout feature tables.

    All training rows have a non-null target. If a series starts in the holdout, its first day's
    level is imputed with the mean training sales so that it can still be forecast.
    """

    train: DataFrame
    holdout: DataFrame

    @classmethod
    def of(cls, daily_sales: DataFrame) -> "HoldoutSplit":
        """Build, materialize and split the features for all days with observed sales."""
        holdout_start = DateSpan.of(daily_sales, SALES.day).start_of_last(HOLDOUT_DAYS)
        is_holdout = col(SALES.day) >= holdout_start
        observed = features.get_observed_sales(daily_sales, ["sales", "holiday"])
        with_seasonal = observed.withColumn(
            "seasonal_forecast", SALES.lag(DAYS_PER_WEEK)
        )
        feature_table = materialize(features.with_base_features(with_seasonal))
        mean_sales = lit(feature_table.where(~is_holdout).agg(avg("sales")).first()[0])
        return cls(
            feature_table.where(~is_holdout).dropna(subset="uplift"),
            feature_table.where(is_holdout).withColumn(
                "level", coalesce("level", mean_sales)
            ),
        )


def forecast_ensemble(
    daily_sales: DataFrame,
    output_dir: str,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    tree_regressor: Regressor | None = None,
) -> DataFrame:
    """Forecast the holdout with an ensemble of random forest, ridge and seasonal-naive models.

    ``weights`` selects and weights the ``ENSEMBLE_MEMBERS``; null forecasts are excluded from a
    row's weighted mean. Reports error metrics for each member and for the ensemble.
    """
    spark = daily_sales.sparkSession
    split = HoldoutSplit.of(daily_sales)
    # MLlib stores two values per row and tree, which is manageable with 20 trees.
    forest = MLlibRegressor(
        random_forest(trees=20, depth=8, min_leaf_rows=20).estimator
    )
    regressors = {
        "tree_forecast": tree_regressor or forest,
        "linear_forecast": Ridge(),
    }
    models = map_concurrently(
        spark,
        lambda name: regressors[name].fit(split.train, BASE_FEATURES, "uplift"),
        regressors,
    )
    scored = split.holdout
    for name, model in zip(regressors, models):
        scored = predict(model, scored, name).withColumn(
            name, features.uplift_to_sales(col(name))
        )
    forecasts = materialize(
        scored.select(
            *ROW_KEY,
            "sales",
            *ENSEMBLE_MEMBERS,
            weighted_mean(weights).alias("ensemble")
        )
    )
    unpivoted = unpivot_columns(
        forecasts, [*ENSEMBLE_MEMBERS, "ensemble"], "member", "forecast", keep=["sales"]
    )
    metrics = regression_metrics(unpivoted, "sales", "forecast", ["member"])
    Reports(spark, output_dir).write(errors=metrics)
    return forecasts


def forecast_quantiles(daily_sales: DataFrame, output_dir: str) -> DataFrame:
    """Forecast the holdout's 5%, 50% and 95% sales quantiles; report interval coverage and width.

    A ridge model predicts the expected uplift. Quantile regressions then model its residuals,
    which have higher variance for low-volume series and on days with high expected uplift.
    """
    split = HoldoutSplit.of(daily_sales)
    model = Ridge().fit(split.train, BASE_FEATURES, "uplift")
    expected = col("expected")
    sales = col("sales")
    train = predict(model, split.train, "expected").select(
        "expected",
        "level",
        (features.sales_to_uplift(sales) - expected).alias("surprise"),
    )
    poisson_scale = 1 / sqrt(F.abs("level") + 1)
    residual_quantiles = fit_quantiles(
        materialize(train),
        [expected, poisson_scale],
        "surprise",
        list(QUANTILES.values()),
    )

    # Sort to fix crossing between independently fitted quantiles; this never increases their loss.
    sorted_quantiles = sort_array(
        array(*(features.uplift_to_sales(expected + q) for q in residual_quantiles))
    )
    forecasts = materialize(
        predict(model, split.holdout, "expected")
        .withColumn("quantiles", sorted_quantiles)
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .select(*ROW_KEY, "sales", *QUANTILES)
    )
    lower, upper = col("q05"), col("q95")
    interval_metrics = forecasts.agg(
        avg(sales.between(lower, upper).cast("double")).alias("coverage"),
        avg(upper - lower).alias("mean_width"),
    )
    Reports(daily_sales.sparkSession, output_dir).write(intervals=interval_metrics)
    return forecasts


def sales_forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tree, linear and seasonal forecasts for the last 28 days, and their unweighted mean."""
    daily_sales = load_table(spark, data_dir, "daily_sales")
    return forecast_ensemble(daily_sales, new_scratch_path(spark, "sales-ensemble"))


def sales_quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily median forecasts and 90% intervals per series for the last 28 days."""
    daily_sales = load_table(spark, data_dir, "daily_sales")
    return forecast_quantiles(daily_sales, new_scratch_path(spark, "sales-quantiles"))

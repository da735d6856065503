"""Train the production trip duration model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from foldwise.models.regressors import Regressor, boosted_trees, predict
from foldwise.operators.metrics import regression_metrics
from foldwise.operators.ordering import Ordered
from foldwise.operators.reshape import unpivot_columns
from foldwise.operators.splits import (
    TRAIN,
    VAL,
    filter_splits,
    split_ordered,
    split_date_ranges,
)
from foldwise.plans.trips.bundle import ModelBundle
from foldwise.plans.trips.features import (
    ALL_FEATURES,
    TARGET,
    DurationLimits,
    FillValues,
    drop_outliers,
    with_all_features,
    order_by_pickup,
    materialize_by_split,
    with_fallback_history,
)
from foldwise.plans.trips.profile import outlier_audit
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table, read_trips, table_path
from foldwise.workspace import materialize, new_scratch_path

MIN_LEAF_ROWS = 5


def fit_bundle(
    trips: DataFrame,
    regressor: Regressor | None = None,
    limits: DurationLimits = DurationLimits(),
) -> tuple[ModelBundle, DataFrame]:
    """Fit on the earliest 80% of non-outlier trips; return the bundle and materialized features.

    The default regressor is 300 boosted trees of depth 4 with at least five rows per leaf.
    """
    return fit_split(
        split_ordered(order_by_pickup(drop_outliers(trips, limits))), regressor
    )


def fit_split(
    split: Ordered, regressor: Regressor | None = None
) -> tuple[ModelBundle, DataFrame]:
    """Like :func:`fit_bundle`, for trips that are already ordered and split."""
    fill_values = FillValues.measure(filter_splits(split.rows, TRAIN))
    features_df = materialize_by_split(with_all_features(split, fill_values))
    regressor = regressor or boosted_trees(min_leaf_rows=MIN_LEAF_ROWS)
    model = regressor.fit(filter_splits(features_df, TRAIN), ALL_FEATURES, TARGET)
    return ModelBundle(model, ALL_FEATURES, fill_values), features_df


def train_duration_model(
    spark: SparkSession,
    trips_path: str,
    model_path: str,
    regressor: Regressor | None = None,
    limits: DurationLimits = DurationLimits(),
) -> DataFrame:
    """Read trips, fit, save the bundle with its reports, and return the validation predictions.

    The predictions come from the reloaded bundle and must match those of the in-memory bundle.
    """
    trips = read_trips(spark, trips_path)
    reports = Reports(spark, model_path)
    reports.write(outliers=outlier_audit(trips, limits))
    fitted, features_df = fit_bundle(trips, regressor, limits)
    fitted.save(spark, model_path)
    reloaded = ModelBundle.load(spark, model_path)

    predictions = predict(
        reloaded.model,
        predict(fitted.model, filter_splits(features_df, VAL), "as_fitted"),
    )
    scored = materialize(predictions.select("id", TARGET, "predicted", "as_fitted"))
    if not scored.where(col("predicted") != col("as_fitted")).isEmpty():
        raise RuntimeError(
            f"The bundle saved at {model_path} predicts differently once loaded"
        )
    reports.write(
        splits=split_date_ranges(features_df, "pickup_datetime"),
        validation=regression_metrics(scored, TARGET, "predicted"),
    )
    return scored.drop("as_fitted").withColumn(
        "global_mean", lit(reloaded.fill.mean_duration)
    )


def measure_training_serving_skew(
    trips: DataFrame, output_dir: str, regressor: Regressor | None = None
) -> DataFrame:
    """Score the validation trips with actual history features and with the serving-time fallback.

    The report contains metrics for both variants and the degradation caused by the fallback.
    """
    bundle, features_df = fit_bundle(trips, regressor)
    scored_with_history = predict(
        bundle.model, filter_splits(features_df, VAL), "with_history"
    )
    fallback_df = with_fallback_history(scored_with_history, bundle.fill.mean_duration)
    variants = ["with_history", "without_history"]
    scored = materialize(
        predict(bundle.model, fallback_df, "without_history").select(
            "id", TARGET, *variants
        )
    )

    unpivoted = unpivot_columns(scored, variants, "variant", "predicted", keep=[TARGET])
    variant_window = Window.orderBy("variant")
    metrics = regression_metrics(
        unpivoted, TARGET, "predicted", ["variant"]
    ).withColumns(
        {
            f"{name}_gap": col(name) - lag(name).over(variant_window)
            for name in ("mae", "rmse", "r2")
        }
    )
    Reports(trips.sparkSession, output_dir).write(serving_gap=metrics)
    return scored


def train_standard_bundle(spark: SparkSession, data_dir: str) -> str:
    """Run the training job on the standard trip table and return the path of its bundle."""
    model_path = new_scratch_path(spark, "trip-model")
    train_duration_model(spark, table_path(data_dir, "trips"), model_path)
    return model_path


def trip_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the duration model; return its validation predictions."""
    model_path = new_scratch_path(spark, "trip-model")
    return train_duration_model(spark, table_path(data_dir, "trips"), model_path)


def trip_serving_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation trips with and without history features to estimate production error."""
    trips = load_table(spark, data_dir, "trips")
    return measure_training_serving_skew(
        trips, new_scratch_path(spark, "trip-serving-gap")
    )

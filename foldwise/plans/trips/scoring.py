"""Predict trip durations with a saved bundle and export them in pickup order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions.numeric import whole_seconds
from foldwise.models.regressors import predict
from foldwise.operators.metrics import regression_metrics
from foldwise.operators.ordering import number_rows
from foldwise.plans.trips import features
from foldwise.plans.trips.bundle import ModelBundle
from foldwise.plans.trips.features import PICKUP_ORDER, TARGET
from foldwise.plans.trips.training import train_standard_bundle
from foldwise.reporting import Reports
from foldwise.sources.exports import export_in_order, read_export
from foldwise.sources.tables import load_table, read_trips, table_path
from foldwise.workspace import materialize, new_scratch_path

PREDICTION = "trip_duration_predicted"
PREVIEW_ROWS = 5
EXPORTED_MODEL = "router"


def score_unlabelled(trips: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Score each trip independently using fallback history; supports streaming DataFrames."""
    features_df = features.with_base_features(trips)
    features_df = features.with_fallback_history(features_df, bundle.fill.mean_duration)
    return _predict_seconds(features_df, bundle, PICKUP_ORDER)


def score_trips(trips: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Score deduplicated trips and materialize the result in pickup order, numbered by ``seq``.

    For labelled trips, history features use the durations of earlier trips, including outliers.
    """
    if TARGET not in trips.columns:
        scored = score_unlabelled(trips, bundle).dropDuplicates(["id"])
        return number_rows(scored, PICKUP_ORDER).rows.select("id", "seq", PREDICTION)
    history = features.with_history(features.order_by_pickup(trips), bundle.fill)
    features_df = features.with_calendar_features(history)
    scored = _predict_seconds(features_df, bundle, ("id", "seq", TARGET))
    # A sort reads its input twice, so materialize the predictions before it as well as after.
    return materialize(materialize(scored).orderBy("seq")).select(
        "id", "seq", PREDICTION, TARGET
    )


def export_predictions(sorted_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows presorted by ``seq`` to CSV, report the first five, and read the export back.

    The export is a published snapshot, so a rerun overwrites it.
    """
    spark = sorted_df.sparkSession
    path = f"{output_dir}/predictions"
    export_df = sorted_df.drop("seq")
    export_in_order(export_df, path, mode="overwrite")
    preview = sorted_df.where(col("seq") < PREVIEW_ROWS)
    Reports(spark, output_dir, mode="overwrite").write(preview=preview)
    return read_export(spark, path, export_df.schema)


def predict_durations(
    spark: SparkSession, trips_path: str, model_path: str, output_dir: str
) -> DataFrame:
    """Score a table or CSV of trips with a saved bundle and export the predictions.

    For labelled input, also report regression metrics, including outliers.
    """
    bundle = ModelBundle.load(spark, model_path)
    scored = score_trips(read_trips(spark, trips_path, need_duration=False), bundle)
    if TARGET in scored.columns:
        metrics = regression_metrics(scored, TARGET, PREDICTION)
        Reports(spark, output_dir, mode="overwrite").write(errors=metrics)
    export_predictions(scored, output_dir)
    return scored


def export_estimates(
    trips: DataFrame, estimates: DataFrame, model_name: str, output_dir: str
) -> DataFrame:
    """Export an external model's estimates as predictions; return exported rows with ``seq``."""
    model_estimates = (
        estimates.where((col("model") == model_name) & col("estimate").isNotNull())
        .select("id", whole_seconds(col("estimate")).alias(PREDICTION))
        .dropDuplicates(["id"])
    )
    joined = (
        trips.select(*PICKUP_ORDER, TARGET)
        .dropDuplicates(["id"])
        .join(model_estimates, "id")
    )
    sorted_df = number_rows(joined, PICKUP_ORDER).rows.select(
        "id", "seq", PREDICTION, TARGET
    )
    return sorted_df.select("id", "seq").join(
        export_predictions(sorted_df, output_dir), "id"
    )


def _predict_seconds(
    features_df: DataFrame, bundle: ModelBundle, keep_cols: tuple[str, ...]
) -> DataFrame:
    scored = predict(bundle.model, features_df.select(*keep_cols, *bundle.features))
    return scored.select(*keep_cols, whole_seconds(col("predicted")).alias(PREDICTION))


def _train_and_predict(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    model_path = train_standard_bundle(spark, data_dir)
    output_dir = new_scratch_path(spark, "trip-predictions")
    return predict_durations(
        spark, table_path(data_dir, table_name), model_path, output_dir
    )


def trip_predict_unlabelled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bundle, then score and export the new, unlabelled trips."""
    return _train_and_predict(spark, data_dir, "new_trips")


def trip_predict_labelled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bundle, then score, evaluate and export all completed trips."""
    return _train_and_predict(spark, data_dir, "trips")


def trip_prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the router model's estimates as whole seconds, in pickup order."""
    trips, estimates = (
        load_table(spark, data_dir, name) for name in ("trips", "trip_estimates")
    )
    return export_estimates(
        trips, estimates, EXPORTED_MODEL, new_scratch_path(spark, "trip-estimates")
    )

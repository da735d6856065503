"""Champion/challenger promotion of the duration model, evaluated on a chronological holdout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, struct

from foldwise.models.regressors import Regressor, predict
from foldwise.operators.forecasting import BASELINES, baseline_forecasts
from foldwise.operators.joins import join_lookup
from foldwise.operators.metrics import regression_metrics
from foldwise.operators.reshape import unpivot_columns
from foldwise.operators.series import SeriesSpec
from foldwise.operators.splits import VAL, filter_splits, split_ordered
from foldwise.plans.trips import features
from foldwise.plans.trips.bundle import ModelBundle
from foldwise.plans.trips.features import TARGET, DurationLimits
from foldwise.plans.trips.training import fit_split
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table, read_trips, table_path
from foldwise.workspace import new_scratch_path, materialize_parquet

CANDIDATES = ("in_service", "refit", *BASELINES)
# Relative tolerance for treating errors as equal, since summation order affects rounding.
ROUNDING_TOLERANCE = 1e-12
# Percentage of trips used to train the initial champion in the standard job.
CHAMPION_TRAIN_PERCENT = 60

DAILY_DURATION_SERIES = SeriesSpec(
    key="everything", day="pickup_date", value="mean_duration"
)


def promote_if_better(
    spark: SparkSession,
    trips_path: str,
    model_path: str,
    output_dir: str,
    regressor: Regressor | None = None,
    limits: DurationLimits = DurationLimits(),
) -> DataFrame:
    """Train a challenger on the earliest 80% of non-outlier trips and promote it if it is better.

    The challenger is deployed to ``model_path`` if its validation MAE is strictly below that of
    the champion and all three baselines. The decision is reported with metrics for all five.
    Returns the validation trips with the five predictions, the ``promoted`` flag, and the
    ``deployed`` prediction from the bundle in production after the decision.
    """
    champion = ModelBundle.load(spark, model_path)
    trips = features.drop_outliers(read_trips(spark, trips_path), limits)
    split = split_ordered(features.order_by_pickup(trips))
    challenger, _ = fit_split(split, regressor)

    # Keep nulls in the history features, since each bundle imputes them with its own fill values.
    history = features.with_calendar_features(features.with_nullable_history(split))
    val_df = materialize_parquet(
        _with_baselines(filter_splits(history, VAL), split.rows), "later-trips"
    )
    scored = _predict(challenger, _predict(champion, val_df, "in_service"), "refit")
    unpivoted = unpivot_columns(
        scored, CANDIDATES, "candidate", "predicted", keep=[TARGET]
    )
    metrics = regression_metrics(
        unpivoted, TARGET, "predicted", ["candidate"]
    ).collect()
    mae = {row.candidate: row.mae for row in metrics}
    promoted = mae.pop("refit") < min(mae.values()) * (1 - ROUNDING_TOLERANCE)

    decision = [row.asDict() | {"promoted": promoted} for row in sorted(metrics)]
    Reports(spark, output_dir).write_values("decision", decision)
    if promoted:
        challenger.deploy(spark, model_path)
    return _predict(ModelBundle.load(spark, model_path), scored, "deployed").select(
        "id", TARGET, *CANDIDATES, lit(promoted).alias("promoted"), "deployed"
    )


def _predict(bundle: ModelBundle, trips: DataFrame, output_col: str) -> DataFrame:
    imputed = features.fill_history_nulls(
        trips.withColumn("_trip", struct("*")), bundle.fill
    )
    return predict(bundle.model, imputed, output_col).select("_trip.*", output_col)


def _with_baselines(val_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """Add baseline forecasts by pickup date, based on the training set's daily mean durations."""
    pickup_date = col("pickup_datetime").cast("date").alias(DAILY_DURATION_SERIES.day)
    daily_means = (
        split_df.groupBy(pickup_date, (col("split") == VAL).cast("int").alias("period"))
        .agg(avg(TARGET).alias(DAILY_DURATION_SERIES.value))
        .withColumn(DAILY_DURATION_SERIES.key, lit(True))
    )
    forecasts = baseline_forecasts(daily_means, DAILY_DURATION_SERIES, "period").where(
        col("period") == 1
    )
    daily_baselines = materialize_parquet(
        forecasts.select(DAILY_DURATION_SERIES.day, *BASELINES), "daily-baselines"
    )
    return join_lookup(
        val_df.select("*", pickup_date), daily_baselines, [DAILY_DURATION_SERIES.day]
    )


def trip_model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a champion trained on the earliest 60% of trips, then evaluate a challenger."""
    model_path = new_scratch_path(spark, "trip-model")
    output_dir = new_scratch_path(spark, "trip-promotion")
    ordered = features.order_by_pickup(
        features.drop_outliers(load_table(spark, data_dir, "trips"))
    )
    champion, _ = fit_split(split_ordered(ordered, CHAMPION_TRAIN_PERCENT))
    champion.save(spark, model_path)
    return promote_if_better(
        spark, table_path(data_dir, "trips"), model_path, output_dir
    )

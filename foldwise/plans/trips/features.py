"""Trip feature engineering shared by training, batch scoring and stream scoring."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    hour,
    lit,
    month,
    stddev_samp,
    try_divide,
    weekday,
)

from foldwise.functions import dates
from foldwise.functions.geo import haversine_km
from foldwise.operators.history import (
    Expanding,
    HistoryFeature,
    Lag,
    Rolling,
    add_history,
)
from foldwise.operators.ordering import Ordered, number_rows
from foldwise.operators.scaling import Scaler
from foldwise.operators.splits import (
    TRAIN,
    chronological_split,
    filter_splits,
    split_ordered,
    split_date_ranges,
)
from foldwise.reporting import Reports
from foldwise.sources.files import write_records
from foldwise.sources.tables import load_table, store_table
from foldwise.workspace import materialize, new_scratch_path, materialize_parquet

TARGET = "trip_duration"
PICKUP_ORDER = ("pickup_datetime", "id")
COORDINATES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)

# Default duration bounds, in seconds. Trips outside them are treated as meter errors.
MIN_DURATION = 60
MAX_DURATION = 7200
# Fallback used when the mean training duration is unavailable.
DEFAULT_MEAN_DURATION = 800.0

# The base features that cannot be derived from the pickup time.
MEASURES = ("vendor_id", "passenger_count", "distance_km", "store_flag")
MODEL_INPUTS = (*MEASURES, TARGET)

# The model's features, in input order.
BASE_FEATURES = (
    "vendor_id",
    "passenger_count",
    "distance_km",
    "hour",
    "dayofweek",
    "month",
    "is_weekend",
    "is_rush_hour",
    "store_flag",
    "dist_x_hour",
)
RECENT_HISTORY = (
    Lag("global_lag1", TARGET, rows=1),
    Lag("global_lag2", TARGET, rows=2),
    Rolling("global_roll3_mean", TARGET, avg, rows=3),
    Rolling("global_roll5_std", TARGET, stddev_samp, rows=5, min_values=2),
    Rolling("global_roll10_mean", TARGET, avg, rows=10, min_values=3),
)
GROUP_HISTORY = (
    Expanding("vendor_expand_mean", TARGET, by="vendor_id"),
    Expanding("vendor_expand_std", TARGET, by="vendor_id", statistic="std"),
    Expanding("hour_slot_mean", TARGET, by="hour_slot"),
    Expanding("dow_mean", TARGET, by="dayofweek"),
    Expanding("vendor_speed_mean", "speed_proxy", by="vendor_id"),
)
HISTORY = RECENT_HISTORY + GROUP_HISTORY
HISTORY_FEATURES = tuple(feature.name for feature in HISTORY)
ALL_FEATURES = BASE_FEATURES + HISTORY_FEATURES
STDDEV_FEATURES = ("global_roll5_std", "vendor_expand_std")
SPEED_FEATURE = "vendor_speed_mean"
FEATURE_LISTS = {
    "features": ALL_FEATURES,
    "base_features": BASE_FEATURES,
    "history_features": HISTORY_FEATURES,
}


@dataclass(frozen=True)
class DurationLimits:
    """Minimum and maximum plausible trip duration, in seconds."""

    shortest: int = MIN_DURATION
    longest: int = MAX_DURATION


@dataclass(frozen=True)
class FillValues:
    """Values used to impute history features when there is insufficient history."""

    mean_duration: float | None
    mean_speed: float | None

    @classmethod
    def measure(cls, trips: DataFrame) -> "FillValues":
        """Compute mean duration and speed. Pass only training trips to avoid data leakage."""
        return cls(*trips.agg(avg(TARGET), avg(speed())).first())


def has_plausible_duration(limits: DurationLimits = DurationLimits()) -> Column:
    """Return true for durations within ``limits``, by default one minute to two hours."""
    return col(TARGET).between(limits.shortest, limits.longest)


def distance_km() -> Column:
    """Return the great-circle distance from pickup to drop-off."""
    return haversine_km(*map(col, COORDINATES))


def speed() -> Column:
    """Return the trip's speed in km per second, or null if its duration is 0."""
    return try_divide("distance_km", TARGET)


def drop_outliers(
    trips: DataFrame, limits: DurationLimits = DurationLimits()
) -> DataFrame:
    """Keep only the trips whose duration is within ``limits``."""
    return trips.where(has_plausible_duration(limits))


def with_measures(trips: DataFrame) -> DataFrame:
    """Add ``distance_km`` and ``store_flag`` (1 if ``store_and_fwd_flag`` is exactly ``Y``)."""
    store_flag = col("store_and_fwd_flag").eqNullSafe("Y").cast("int")
    return trips.withColumns({"distance_km": distance_km(), "store_flag": store_flag})


def with_calendar_features(trips: DataFrame) -> DataFrame:
    """Add the base features derived from the pickup time and the distance."""
    pickup = col("pickup_datetime")
    return trips.withColumns(
        {
            "hour": hour(pickup),
            "dayofweek": weekday(pickup),
            "month": month(pickup),
            "is_weekend": dates.is_weekend(pickup),
            "is_rush_hour": dates.is_rush_hour(pickup),
            "dist_x_hour": col("distance_km") * hour(pickup),
        }
    )


def with_base_features(trips: DataFrame) -> DataFrame:
    """Add all ``BASE_FEATURES`` to raw trips."""
    return with_calendar_features(with_measures(trips))


def with_history_inputs(trips: DataFrame) -> DataFrame:
    """Add the grouping keys and the speed column required by ``GROUP_HISTORY``."""
    pickup = col("pickup_datetime")
    return trips.withColumns(
        {
            "hour_slot": dates.hour_slot(pickup),
            "dayofweek": weekday(pickup),
            "speed_proxy": speed(),
        }
    )


def deduplicate_trips(
    trips: DataFrame, columns: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Deduplicate raw trips by id, selecting only the id, pickup time and ``columns``."""
    return (
        with_measures(trips)
        .select("id", "pickup_datetime", *columns)
        .dropDuplicates(["id"])
    )


def order_by_pickup(trips: DataFrame, columns: Sequence[str] = MODEL_INPUTS) -> Ordered:
    """Deduplicate trips and assign row numbers ordered by pickup time and id."""
    return number_rows(deduplicate_trips(trips, columns), PICKUP_ORDER)


def split_trips(trips: DataFrame, columns: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Drop outliers, deduplicate, materialize and split 80/20 by time into train and validation."""
    clean_trips = materialize(deduplicate_trips(drop_outliers(trips), columns))
    return chronological_split(clean_trips, *PICKUP_ORDER)


def with_history(
    ordered: Ordered, fill: FillValues, features: Sequence[HistoryFeature] = HISTORY
) -> DataFrame:
    """Add statistics of earlier trips, imputed from ``fill`` where history is insufficient.

    Trips are ordered by pickup time, so features may leak the duration of a trip in progress. See
    ``compute_completed_history`` for the point-in-time correct version.
    """
    return fill_history_nulls(with_nullable_history(ordered, features), fill, features)


def with_nullable_history(
    ordered: Ordered, features: Sequence[HistoryFeature] = HISTORY
) -> DataFrame:
    """Add statistics of earlier trips, leaving nulls where history is insufficient."""
    if any(isinstance(feature, Expanding) for feature in features):
        ordered = ordered.transform(with_history_inputs)
    return add_history(ordered, features)


def fill_history_nulls(
    trips: DataFrame, fill: FillValues, features: Sequence[HistoryFeature] = HISTORY
) -> DataFrame:
    """Impute the nulls left by :func:`with_nullable_history`."""
    defaults = _history_defaults(fill.mean_duration, lit(fill.mean_speed))
    return trips.withColumns(
        {
            feature.name: coalesce(feature.name, defaults[feature.name])
            for feature in features
        }
    )


def with_fallback_history(trips: DataFrame, mean_duration: float) -> DataFrame:
    """Set the history features to fallback values, for use when no durations are known yet.

    Lags and means are set to the mean duration, standard deviations to 0, and speed to the trip's
    distance divided by that mean. The transformation is stateless, so ``trips`` may be a stream.
    """
    return trips.withColumns(
        _history_defaults(mean_duration, col("distance_km") / mean_duration)
    )


def with_all_features(ordered: Ordered, fill: FillValues) -> DataFrame:
    """Build all twenty features for ordered trips that have a ``split`` column."""
    feature_table = with_calendar_features(with_history(ordered, fill))
    return feature_table.select("id", "pickup_datetime", "split", *ALL_FEATURES, TARGET)


def build_feature_table(
    trips: DataFrame, limits: DurationLimits = DurationLimits()
) -> tuple[DataFrame, FillValues]:
    """Split raw trips and add all twenty features, imputing from the training set only."""
    ordered = split_ordered(order_by_pickup(drop_outliers(trips, limits)))
    fill = FillValues.measure(filter_splits(ordered.rows, TRAIN))
    return with_all_features(ordered, fill), fill


def materialize_by_split(feature_table: DataFrame) -> DataFrame:
    """Materialize features as Parquet partitioned by split, for partition and column pruning."""
    return materialize_parquet(feature_table, "trip-features", partition="split")


def store_feature_table(trips: DataFrame, output_dir: str) -> DataFrame:
    """Write the feature table along with its fill values and feature lists."""
    feature_table, fill = build_feature_table(trips)
    write_records(
        trips.sparkSession, [FEATURE_LISTS | asdict(fill)], f"{output_dir}/settings"
    )
    return store_table(feature_table.drop("pickup_datetime"), f"{output_dir}/features")


def standardise_trips(trips: DataFrame, output_dir: str) -> DataFrame:
    """Standardise the base features using training set statistics, and save the scaler."""
    feature_table = with_calendar_features(split_trips(trips))
    scaler = Scaler.fit(filter_splits(feature_table, TRAIN), BASE_FEATURES)
    scaler.save(trips.sparkSession, f"{output_dir}/scaler")
    return scaler.transform(feature_table).select("id", "split", *BASE_FEATURES)


def _history_defaults(
    mean_duration: float | None, default_speed: Column
) -> dict[str, Column]:
    defaults = dict.fromkeys(HISTORY_FEATURES, lit(mean_duration))
    defaults |= dict.fromkeys(STDDEV_FEATURES, lit(0)) | {SPEED_FEATURE: default_speed}
    return {name: value.cast("double") for name, value in defaults.items()}


def trip_base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, calendar and flag features for every trip row."""
    trips = with_history_inputs(
        with_base_features(load_table(spark, data_dir, "trips"))
    )
    return trips.select("id", *BASE_FEATURES, "hour_slot", "speed_proxy")


def trip_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-outlier trip's chronological row number and 80/20 split assignment."""
    trips = drop_outliers(load_table(spark, data_dir, "trips"))
    assignments = split_ordered(order_by_pickup(trips, columns=())).rows
    reports = Reports(spark, new_scratch_path(spark, "trip-split"))
    reports.write(splits=split_date_ranges(assignments, "pickup_datetime"))
    return assignments.select("id", "pickup_datetime", "seq", "split")


def trip_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and pickup date range of the 80/20 train and validation splits."""
    assignments = split_trips(load_table(spark, data_dir, "trips"), columns=())
    return split_date_ranges(assignments, "pickup_datetime")


def trip_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics over the preceding ten trips, across all vendors."""
    ordered = order_by_pickup(
        drop_outliers(load_table(spark, data_dir, "trips")), [TARGET]
    )
    fill = FillValues(ordered.rows.agg(avg(TARGET)).first()[0], mean_speed=None)
    history = with_history(ordered, fill, RECENT_HISTORY)
    return history.select("id", *(feature.name for feature in RECENT_HISTORY))


def trip_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expanding statistics of earlier trips by vendor, three-hour slot and weekday."""
    trips = drop_outliers(load_table(spark, data_dir, "trips"))
    ordered = order_by_pickup(trips, ["vendor_id", "distance_km", TARGET])
    history = with_history(ordered, FillValues.measure(ordered.rows), GROUP_HISTORY)
    return history.select("id", *(feature.name for feature in GROUP_HISTORY))


def trip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the model-ready table of ten base and ten history features."""
    trips = load_table(spark, data_dir, "trips")
    return store_feature_table(trips, new_scratch_path(spark, "trip-features"))


def trip_unlabelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twenty features for unlabelled trips, imputing history from the training mean."""
    train = filter_splits(
        split_trips(load_table(spark, data_dir, "trips"), [TARGET]), TRAIN
    )
    mean_duration = train.agg(avg(TARGET)).first()[0] or DEFAULT_MEAN_DURATION
    new_trips = with_base_features(load_table(spark, data_dir, "new_trips"))
    return with_fallback_history(new_trips, mean_duration).select("id", *ALL_FEATURES)


def trip_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base features as z-scores based on training set statistics."""
    return standardise_trips(
        load_table(spark, data_dir, "trips"), new_scratch_path(spark, "trip-scaler")
    )

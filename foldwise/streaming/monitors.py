"""Daily monitoring tables for prediction errors and feature drift, with alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldwise.operators.drift import DriftBaseline
from foldwise.plans.trips.evaluation import pair_estimates
from foldwise.plans.trips.features import TARGET, distance_km
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.tables import load_table
from foldwise.streaming.runtime import (
    deduplicate_by_id,
    start,
    stream_table,
    deduplicate_within_batches,
)
from foldwise.workspace import new_scratch_path

ALERT_MAE_SECONDS = 300
# Floating-point sums vary slightly with arrival order, so round to keep alerts deterministic.
ALERT_DECIMALS = 6
MONITORED_FEATURES = ("distance_km",)

ERROR_KEYS = ("model", "pickup_date")
ERROR_COLUMNS = (
    "model string, pickup_date date, n bigint, mae double, rmse double, alert boolean,"
    " absolute_error double, squared_error double, batch_id bigint"
)
DRIFT_COLUMNS = "pickup_date date, n bigint, psi double, alert boolean"


def error_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of error metrics per model and pickup date."""
    schema = StructType.fromDDL(ERROR_COLUMNS)
    return KeyedTable(spark, f"{output_dir}/daily_errors", schema, ERROR_KEYS)


def drift_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of trip distance drift (PSI) per pickup date."""
    schema = StructType.fromDDL(DRIFT_COLUMNS)
    return KeyedTable(spark, f"{output_dir}/daily_drift", schema, ["pickup_date"])


def add_daily_errors(table: KeyedTable, residuals: DataFrame, batch_id: int) -> None:
    """Add a micro-batch of residuals to the daily error totals.

    Each row stores the ID of the last batch applied to it, which makes replays idempotent.
    """
    residual = col("residual")
    sums = {
        "n": count("*"),
        "absolute_error": F.sum(F.abs(residual)),
        "squared_error": F.sum(residual * residual),
    }
    stored_totals = table.read().select(
        *ERROR_KEYS, struct(*sums, "batch_id").alias("stored")
    )
    mae = col("absolute_error") / col("n")
    table.upsert(
        residuals.groupBy(*ERROR_KEYS)
        .agg(*(expr.alias(name) for name, expr in sums.items()))
        .join(stored_totals, list(ERROR_KEYS), "left")
        .where(col("stored").isNull() | (col("stored.batch_id") < batch_id))
        .withColumns(
            {name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in sums}
        )
        .withColumns(
            {
                "mae": mae,
                "rmse": sqrt(col("squared_error") / col("n")),
                "alert": F.round(mae, ALERT_DECIMALS) > ALERT_MAE_SECONDS,
                "batch_id": lit(batch_id).cast("bigint"),
            }
        )
    )


def start_error_monitor(
    trips: DataFrame, estimates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Join estimates with completed trips, regardless of arrival order, and update daily errors."""
    table = error_table(trips.sparkSession, output_dir)
    actuals = deduplicate_within_batches(
        trips.select("id", "pickup_datetime", TARGET), ["id"]
    )
    residuals = pair_estimates(
        actuals, deduplicate_within_batches(estimates, ["id", "model"])
    ).select(
        "model", col("pickup_datetime").cast("date").alias("pickup_date"), "residual"
    )
    writer = residuals.writeStream.foreachBatch(
        lambda batch, batch_id: add_daily_errors(table, batch, batch_id)
    )
    return start(trips.sparkSession, writer, output_dir, interval)


def save_distance_baseline(trips: DataFrame, baseline_path: str) -> None:
    """Save the deciles and bin proportions of historical trip distances as the drift baseline."""
    baseline = DriftBaseline.fit(
        _select_distances(trips).dropDuplicates(["id"]), MONITORED_FEATURES
    )
    baseline.save(trips.sparkSession, baseline_path)


def start_drift_monitor(
    new_trips: DataFrame,
    baseline_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Compare daily distance distributions with a saved baseline and upsert the changed dates."""
    spark = new_trips.sparkSession
    table = drift_table(spark, output_dir)
    writer = (
        DriftBaseline.load(spark, baseline_path)
        .compare(deduplicate_by_id(_select_distances(new_trips)), ["pickup_date"])
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: table.upsert(batch))
    )
    return start(spark, writer, output_dir, interval)


def _select_distances(trips: DataFrame) -> DataFrame:
    pickup_date = col("pickup_datetime").cast("date").alias("pickup_date")
    return trips.select("id", pickup_date, distance_km().alias("distance_km"))


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily model errors from streamed trips and estimates, flagging MAE above 300 s."""
    output_dir = new_scratch_path(spark, "error-monitor")
    trips, estimates = (
        stream_table(spark, data_dir, name) for name in ("trips", "trip_estimates")
    )
    start_error_monitor(trips, estimates, output_dir).awaitTermination()
    return (
        error_table(spark, output_dir)
        .read()
        .select(*ERROR_KEYS, "n", "mae", "rmse", "alert")
    )


def stream_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Population Stability Index of streamed versus historical trip distances."""
    output_dir = new_scratch_path(spark, "drift-monitor")
    baseline_path = f"{output_dir}/baseline"
    save_distance_baseline(load_table(spark, data_dir, "trips"), baseline_path)
    new_trips = stream_table(spark, data_dir, "new_trips")
    start_drift_monitor(new_trips, baseline_path, output_dir).awaitTermination()
    return drift_table(spark, output_dir).read().drop("pickup_month")

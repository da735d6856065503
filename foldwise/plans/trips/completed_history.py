"""Leakage audit and point-in-time history for overlapping trips.

History features ordered by pickup time can leak the durations of trips still in progress. This
module measures how often that happens and builds a vendor history from completed trips only.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    make_dt_interval,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from foldwise.operators.history import Rolling, add_history
from foldwise.operators.reshape import unpivot_columns
from foldwise.plans.trips.features import (
    RECENT_HISTORY,
    TARGET,
    drop_outliers,
    order_by_pickup,
)
from foldwise.sources.tables import load_table
from foldwise.workspace import materialize

# Start events sort before end events on ties, so history only has trips that ended strictly earlier.
EVENT_ORDER = ("vendor_id", "at", "is_end", "id")


def trip_end_time() -> Column:
    """Return pickup time plus duration, since recorded drop-off times can be an hour off."""
    return col("pickup_datetime") + make_dt_interval(secs=col(TARGET))


def audit_history_leakage(trips: DataFrame) -> DataFrame:
    """Count how many of each lag and rolling feature's ``n`` values use a trip in progress."""
    ordered = order_by_pickup(
        trips.withColumn("ended_at", trip_end_time()), ["ended_at"]
    )
    end_features = [replace(feature, column="ended_at") for feature in RECENT_HISTORY]
    max_end_features = [
        replace(feature, statistic=F.max) if isinstance(feature, Rolling) else feature
        for feature in end_features
    ]
    history = add_history(ordered, max_end_features)
    feature_names = [feature.name for feature in RECENT_HISTORY]
    is_leaked = col("known_after") >= col("pickup_datetime")
    return (
        unpivot_columns(
            history, feature_names, "feature", "known_after", keep=["pickup_datetime"]
        )
        .groupBy("feature")
        .agg(count("known_after").alias("n"), count_if(is_leaked).alias("leaked"))
        .withColumn("leaked_share", try_divide("leaked", "n"))
    )


def compute_completed_history(trips: DataFrame) -> DataFrame:
    """Return the vendor's completed trip count, mean duration and last duration as of each pickup.

    Each trip is exploded into a start and an end event, and each start takes the running totals of
    its vendor's preceding ends. To avoid skew, events are range-partitioned so that a large vendor
    spans many tasks; an offset row seeds each partition with the totals of the preceding ones.
    """
    pickup = col("pickup_datetime")
    duration = col(TARGET)
    start = struct(pickup.alias("at"), lit(False).alias("is_end"))
    end = struct(trip_end_time().alias("at"), lit(True).alias("is_end"))
    trip_events = when(col("vendor_id").isNull(), array(start)).otherwise(
        array(start, end)
    )
    events = materialize(
        trips.select("id", "vendor_id", "pickup_datetime", TARGET)
        .dropDuplicates(["id"])
        .select("id", "vendor_id", TARGET, inline(trip_events))
        .repartitionByRange(*EVENT_ORDER)
        .withColumn("stretch", spark_partition_id())
    ).withColumns(
        {
            "trips": col("is_end").cast("bigint"),
            "seconds": when(col("is_end"), duration),
            "latest": when(col("is_end"), struct("at", "id", TARGET)),
        }
    )

    aggregates = {
        "trips": F.sum("trips"),
        "seconds": F.sum("seconds"),
        "latest": F.max("latest"),
    }
    vendor_window = Window.partitionBy("vendor_id").orderBy("stretch")
    preceding_window = vendor_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        events.groupBy("vendor_id", "stretch")
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {name: agg.over(preceding_window) for name, agg in aggregates.items()}
        )
    )
    cumulative_window = (
        Window.partitionBy("vendor_id", "stretch")
        .orderBy(col("at").asc_nulls_first(), "is_end")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(partition_offsets, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(cumulative_window) for name, agg in aggregates.items()}
        )
        .where(~col("is_end"))
        .select(
            "id",
            col("trips").alias("n_known"),
            try_divide("seconds", "trips").alias("known_mean"),
            col("latest")[TARGET].alias("last_duration"),
        )
    )


def trip_history_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each lag and rolling feature uses a trip that was still in progress."""
    return audit_history_leakage(drop_outliers(load_table(spark, data_dir, "trips")))


def trip_completed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leak-free vendor history for every trip, excluding duration outliers."""
    return compute_completed_history(
        drop_outliers(load_table(spark, data_dir, "trips"))
    )

"""Incrementally update the history feature table with late-arriving trips."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, lit, minute, struct, unix_date, when
from pyspark.sql.types import StructType

from foldwise.operators.history import Rolling, add_history
from foldwise.operators.ordering import number_rows
from foldwise.plans.trips.features import (
    PICKUP_ORDER,
    RECENT_HISTORY,
    TARGET,
    drop_outliers,
)
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.tables import load_table
from foldwise.workspace import materialize, new_scratch_path

TRACKED_FEATURE_NAMES = ("global_lag1", "global_lag2", "global_roll10_mean")
TRACKED_HISTORY = tuple(
    feature for feature in RECENT_HISTORY if feature.name in TRACKED_FEATURE_NAMES
)
# A trip depends on this many preceding rows and affects the same number of following rows.
MAX_LOOKBACK_ROWS = max(feature.rows for feature in TRACKED_HISTORY)

# Late trips are grouped into at most this many time ranges, which are used to prune the scan.
MAX_TIME_RANGES = 128
# Search radii for a range's neighbouring trips. The next is tried only where too few are found.
SEARCH_MINUTES = (24 * 60, 2**40)

HISTORY_TABLE_COLUMNS = (
    "id string, pickup_datetime timestamp_ntz, pickup_minute bigint, trip_duration bigint,"
    " global_lag1 bigint, global_lag2 bigint, global_roll10_mean double, merge_action string"
)


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history feature table, with one row per trip, sorted by pickup minute."""
    keys = ["pickup_minute", "id"]
    return KeyedTable(
        spark, path, StructType.fromDDL(HISTORY_TABLE_COLUMNS), keys, sorted_by=keys
    )


def initialize_history(trips: DataFrame, table: KeyedTable) -> None:
    """Populate an empty table with trip history features, excluding outliers."""
    if table.segments():
        raise FileExistsError(f"{table.path} already holds a history")
    history = add_history(
        number_rows(_prepare_trips(trips), PICKUP_ORDER), TRACKED_HISTORY
    )
    table.upsert(history.withColumn("merge_action", lit("unchanged")))


def merge_late_trips(late_trips: DataFrame, table: KeyedTable) -> None:
    """Insert late-arriving trips and recompute features for the trips that follow them.

    Reads only the time ranges containing late trips, plus ten trips on either side. Upserts only
    new or changed rows, marked ``inserted`` or ``updated``: at most eleven per late trip.
    The merge is therefore idempotent.
    """
    incoming = materialize(_prepare_trips(late_trips))
    minutes = np.sort(
        incoming.select("pickup_minute").distinct().toArrow()["pickup_minute"]
    )
    if not len(minutes):
        return
    largest_gap_indices = np.sort(np.argsort(-np.diff(minutes))[: MAX_TIME_RANGES - 1])
    time_ranges = np.array(
        [chunk[[0, -1]] for chunk in np.split(minutes, largest_gap_indices + 1)]
    )
    history = table.read()
    existing = history.where(
        _in_time_ranges(_expand_time_ranges(time_ranges, history))
    ).select(
        *incoming.columns,
        "merge_action",
        struct(*TRACKED_FEATURE_NAMES).alias("before"),
    )

    new_trips = incoming.join(existing, "id", "left_anti").withColumn(
        "is_new", lit(True)
    )
    combined = number_rows(
        existing.unionByName(new_trips, allowMissingColumns=True), PICKUP_ORDER
    )
    is_new = col("is_new")
    is_late_arrival = is_new | (col("merge_action") == "inserted")
    table.upsert(
        add_history(
            combined,
            [
                *TRACKED_HISTORY,
                Rolling("follows_new", "is_new", F.max, MAX_LOOKBACK_ROWS),
            ],
        )
        # Other rows only provide window context: their own preceding rows may not have been read.
        .where(is_new | col("follows_new"))
        .where(~struct(*TRACKED_FEATURE_NAMES).eqNullSafe(col("before")))
        .withColumn(
            "merge_action", when(is_late_arrival, "inserted").otherwise("updated")
        )
    )


def _prepare_trips(trips: DataFrame) -> DataFrame:
    pickup = col("pickup_datetime")
    epoch_hours = unix_date(pickup.cast("date")).cast("bigint") * 24 + hour(pickup)
    return (
        drop_outliers(trips)
        .select(
            "id",
            pickup,
            (epoch_hours * 60 + minute(pickup)).alias("pickup_minute"),
            TARGET,
        )
        .dropDuplicates(["id"])
    )


def _expand_time_ranges(time_ranges: np.ndarray, history: DataFrame) -> np.ndarray:
    """Expand (start, end) minute ranges by ``MAX_LOOKBACK_ROWS`` existing trips on either side."""
    expanded = time_ranges.copy()
    unresolved = np.ones(time_ranges.shape, bool)
    for radius in SEARCH_MINUTES:
        search_bounds = time_ranges + [-radius, radius]
        search_ranges = np.sort(
            np.stack([time_ranges[unresolved], search_bounds[unresolved]], axis=1)
        )
        counts = (
            history.where(_in_time_ranges(search_ranges))
            .groupBy("pickup_minute")
            .count()
            .toArrow()
        )
        minutes = np.sort(
            np.repeat(
                counts["pickup_minute"], np.minimum(counts["count"], MAX_LOOKBACK_ROWS)
            )
        )
        for index, side in np.argwhere(unresolved):
            boundary = time_ranges[index, side]
            neighbours = (
                minutes[minutes > boundary]
                if side
                else minutes[minutes < boundary][::-1]
            )
            resolved = (
                len(neighbours) >= MAX_LOOKBACK_ROWS
                and abs(neighbours[MAX_LOOKBACK_ROWS - 1] - boundary) <= radius
            )
            expanded[index, side] = (
                neighbours[MAX_LOOKBACK_ROWS - 1]
                if resolved
                else search_bounds[index, side]
            )
            unresolved[index, side] = not resolved
        if not unresolved.any():
            break
    return expanded


def _in_time_ranges(time_ranges: Sequence[Sequence[int]]) -> Column:
    """Build a predicate matching any of the time ranges, as a balanced OR tree to limit depth."""

    def build_predicate(ranges: Sequence[Sequence[int]]) -> str:
        if len(ranges) == 1:
            return "pickup_minute BETWEEN {} AND {}".format(*ranges[0])
        return f"({build_predicate(ranges[::2])} OR {build_predicate(ranges[1::2])})"

    return expr(build_predicate(time_ranges))


def trip_history_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history from on-time trips, then merge in store-and-forward trips."""
    trips = load_table(spark, data_dir, "trips")
    is_late_arrival = col("store_and_fwd_flag").eqNullSafe("Y")
    table = history_table(spark, new_scratch_path(spark, "trip-history"))
    initialize_history(trips.where(~is_late_arrival), table)
    merge_late_trips(trips.where(is_late_arrival), table)
    return table.read().select("id", *TRACKED_FEATURE_NAMES, "merge_action")

"""Streaming upserts that maintain running trip statistics and the latest sales notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldwise.operators.reshape import unpivot_columns
from foldwise.plans.trips import features
from foldwise.plans.trips.features import TARGET
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.schemas import TABLES
from foldwise.streaming.runtime import deduplicate_by_id, start, stream_table
from foldwise.workspace import new_scratch_path

# Maps each aggregation dimension to its source column.
DIMENSIONS = {"vendor": "vendor_id", "hour_slot": "hour_slot", "dayofweek": "dayofweek"}
GROUP_KEYS = ("dimension", "group_value")
STATISTICS_COLUMNS = (
    "dimension string, group_value bigint, n bigint,"
    " mean_duration double, std_duration double, mean_speed double"
)
NOTICE_KEYS = ("series_id", "valid_from")
NOTICE_ORDER_COLUMNS = ("known_at", "notice_id")


def statistics_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of duration and speed statistics per vendor, three-hour slot and weekday."""
    schema = StructType.fromDDL(STATISTICS_COLUMNS)
    return KeyedTable(spark, f"{output_dir}/statistics", schema, GROUP_KEYS)


def notice_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table holding the latest notice per series and effective date.

    Notices are ordered by publication time, regardless of arrival order.
    """
    schema = TABLES["sales_notices"]
    return KeyedTable(
        spark, f"{output_dir}/notices", schema, NOTICE_KEYS, NOTICE_ORDER_COLUMNS
    )


def start_trip_statistics(
    trips: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Drop outliers and duplicates, aggregate trips by dimension and upsert the changed groups."""
    table = statistics_table(trips.sparkSession, output_dir)
    enriched = features.with_history_inputs(
        features.with_measures(features.drop_outliers(trips))
    )
    deduplicated = deduplicate_by_id(
        enriched.select("id", *DIMENSIONS.values(), TARGET, "speed_proxy")
    )
    dimension_columns = {
        name: col(column).cast("bigint") for name, column in DIMENSIONS.items()
    }
    writer = (
        unpivot_columns(
            deduplicated, dimension_columns, *GROUP_KEYS, keep=[TARGET, "speed_proxy"]
        )
        .where(col("group_value").isNotNull())
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("n"),
            avg(TARGET).alias("mean_duration"),
            coalesce(stddev_samp(TARGET), lit(0.0)).alias("std_duration"),
            avg("speed_proxy").alias("mean_speed"),
        )
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: table.upsert(batch))
    )
    return start(trips.sparkSession, writer, output_dir, interval)


def start_notice_upsert(
    notices: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the notice table. The query keeps no other state."""
    table = notice_table(notices.sparkSession, output_dir)
    writer = notices.writeStream.foreachBatch(lambda batch, _: table.upsert(batch))
    return start(notices.sparkSession, writer, output_dir, interval)


def stream_trip_history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and return running duration statistics per vendor, time slot and weekday."""
    output_dir = new_scratch_path(spark, "trip-statistics")
    start_trip_statistics(
        stream_table(spark, data_dir, "trips"), output_dir
    ).awaitTermination()
    return statistics_table(spark, output_dir).read()


def stream_notice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notices and return the latest price, promotion and weather per series and date."""
    output_dir = new_scratch_path(spark, "latest-notices")
    notices = stream_table(spark, data_dir, "sales_notices")
    start_notice_upsert(notices, output_dir).awaitTermination()
    latest = notice_table(spark, output_dir).read()
    return latest.select(
        *NOTICE_KEYS, "notice_id", "known_at", "price", "promotion", "weather"
    )

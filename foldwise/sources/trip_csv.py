"""Load trip CSV files with varying column layouts and quarantine lines that fail to parse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    get,
    greatest,
    when,
)

from foldwise.functions.records import parse_field, split_record
from foldwise.operators.joins import join_lookup
from foldwise.parallel import ensure_parallelism
from foldwise.reporting import Reports
from foldwise.sources.lines import LINE_KEY, OK, store_parsed
from foldwise.sources.schemas import TRIPS
from foldwise.sources.tables import load_table
from foldwise.workspace import materialize, new_scratch_path


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after a file's header into typed trip columns and a ``status``.

    ``lines`` has ``file_name``, ``line_no`` and ``raw_line``. Fields are mapped to columns using
    the header on line 1 of each file. The status is the first match among ``malformed``,
    ``header`` (a repeated header), ``missing`` (no id or pickup time), ``bad_value`` and ``ok``.
    """
    # Index of each schema column in the header. Missing columns get -1, which yields null.
    positions = [
        (array_position("_names", name) - 1).cast("int") for name in TRIPS.names
    ]
    layouts = (
        lines.where(col("line_no") == 1)
        .withColumn("_names", split_record(col("raw_line")))
        .where(col("_names").isNotNull())
        .select(
            "file_name",
            col("raw_line").alias("_header"),
            array_size("_names").alias("_width"),
            array(*positions).alias("_positions"),
        )
    )

    raw_values = {name: col(f"_text_{name}") for name in TRIPS.names}
    field_count_matches = array_size("_fields") == col("_width")
    parse_failures = [
        raw_values[name].isNotNull() & col(name).isNull() for name in TRIPS.names
    ]
    status = (
        when(~field_count_matches.eqNullSafe(True), "malformed")
        .when(col("raw_line") == col("_header"), "header")
        .when(
            raw_values["id"].isNull() | raw_values["pickup_datetime"].isNull(),
            "missing",
        )
        .when(greatest(*parse_failures), "bad_value")
        .otherwise(OK)
    )
    return (
        join_lookup(
            ensure_parallelism(lines.where(col("line_no") != 1)),
            materialize(layouts),
            ["file_name"],
        )
        .withColumn("_fields", split_record(col("raw_line")))
        .withColumns(
            {
                f"_text_{name}": get("_fields", col("_positions")[index])
                for index, name in enumerate(TRIPS.names)
            }
        )
        .withColumns(
            {
                field.name: parse_field(raw_values[field.name], field.dataType)
                for field in TRIPS
            }
        )
        .select(*LINE_KEY, "raw_line", status.alias("status"), *TRIPS.names)
    )


def load_trip_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed and quarantine tables, and report line counts by status."""
    parsed = store_parsed(parse_trip_lines(lines), "raw_line", TRIPS.names, output_dir)
    Reports(lines.sparkSession, output_dir).write(
        line_status=parsed.groupBy("status").count()
    )
    return parsed


def trip_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each trip CSV line with its parse status and, if valid, its typed values."""
    lines = load_table(spark, data_dir, "trip_csv_lines")
    return load_trip_lines(lines, new_scratch_path(spark, "trip-load"))

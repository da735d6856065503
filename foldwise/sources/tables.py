"""Read Parquet or CSV inputs with their declared schemas and write result tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    nanvl,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from foldwise.sources import schemas
from foldwise.sources.files import exists

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class TweetCsv:
    """Format options for tweet CSV files.

    Without a ``header``, fields are mapped by position. ``multiline`` allows line breaks inside
    quoted fields, but makes files unsplittable, so each is read by a single task.
    """

    header: bool = False
    encoding: str = schemas.TWEET_CSV_ENCODING
    multiline: bool = False

    def reader_options(self) -> dict[str, bool | str]:
        return {
            "header": self.header,
            "encoding": self.encoding,
            "multiLine": self.multiline,
        }


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table and enforce the schema of the standard table ``name``."""
    return conform_to_schema(spark.read.parquet(path), schemas.TABLES[name])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def store_table(
    df: DataFrame,
    path: str,
    partition_column: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    output_df = (
        df if partition_column is None else df.hint("rebalance", partition_column)
    )
    output_df.write.parquet(path, mode, partitionBy=partition_column)
    return read_or_empty(df.sparkSession, path, df.schema)


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns by name, converting NaN to null.

    Columns in ``optional`` may be missing. Integer columns accept ``10.0``, which is how pandas
    writes integers in a column with nulls; ``10.5`` raises an error.
    """
    missing = [
        name for name in schema.names if name not in df.columns and name not in optional
    ]
    if missing:
        raise MissingColumnsError(
            f"Input lacks the columns {missing}; it has {df.columns}"
        )
    present = [field for field in schema if field.name in df.columns]
    typed_df = df.select(
        *(_cast(df.schema[field.name], field.dataType) for field in present)
    )
    double_columns = [name for name, dtype in typed_df.dtypes if dtype == "double"]
    return typed_df.withColumns(
        {name: nanvl(name, lit(None)) for name in double_columns}
    )


def read_trips(spark: SparkSession, path: str, need_duration: bool = True) -> DataFrame:
    """Read trips from a Parquet table, or from CSV with a header if the path has a CSV extension.

    Columns are resolved by name, so their order and a leading index column do not matter. All CSV
    files must share one layout and parse without errors; otherwise use ``sources.trip_csv``.
    """
    if is_csv(path):
        df = spark.read.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    else:
        df = spark.read.parquet(path)
    optional = ("dropoff_datetime",) if need_duration else schemas.TRIP_OUTCOME_COLUMNS
    return conform_to_schema(df, schemas.TRIPS, optional)


def read_tweets(
    spark: SparkSession, path: str, csv_format: TweetCsv = TweetCsv()
) -> DataFrame:
    """Read tweets from a Parquet table, or from CSV if the path has a CSV extension.

    Malformed CSV records fail the read; use ``sources.tweet_csv`` for files that contain them.
    """
    if is_csv(path):
        df = spark.read.csv(
            path, escape='"', mode="FAILFAST", **csv_format.reader_options()
        )
        if not csv_format.header:
            df = df.withColumnsRenamed(dict(zip(df.columns, schemas.TWEET_CSV_COLUMNS)))
    else:
        df = spark.read.parquet(path)
    return conform_to_schema(
        df, schemas.TWEETS, optional=("tweet_date", "tweet_query", "tweet_user")
    )


def _cast(field: StructField, target_type: DataType) -> Column:
    value = col(field.name)
    if isinstance(target_type, IntegralType) and isinstance(field.dataType, StringType):
        value = regexp_replace(value, r"(?<=\d)\.0*$", "")
    elif isinstance(target_type, IntegralType) and isinstance(
        field.dataType, FractionalType
    ):
        number = nanvl(value, lit(None))
        error_message = concat(lit(f"{field.name} must be whole, but is "), number)
        value = when(number != floor(number), raise_error(error_message)).otherwise(
            number
        )
    return value.cast(target_type).alias(field.name)


def is_csv(path: str) -> bool:
    """Return whether a path or glob pattern has a CSV extension."""
    return path.rstrip("/").lower().endswith(CSV_SUFFIXES)

"""Schemas of the standard tables. Timestamps are local times without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS = _schema(
    id=StringType(),
    vendor_id=LongType(),
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    store_and_fwd_flag=StringType(),
    trip_duration=LongType(),
)

# Columns that are only available after a trip has ended.
TRIP_OUTCOME_COLUMNS = ("dropoff_datetime", "trip_duration")

NEW_TRIPS = StructType(
    [field for field in TRIPS if field.name not in TRIP_OUTCOME_COLUMNS]
)

TWEETS = _schema(
    id=LongType(),
    polarity=IntegerType(),
    tweet_date=StringType(),
    tweet_query=StringType(),
    tweet_user=StringType(),
    text=StringType(),
)

# Column order and encoding of the tweet CSV files, which have no header.
TWEET_CSV_COLUMNS = (
    "polarity",
    "id",
    "tweet_date",
    "tweet_query",
    "tweet_user",
    "text",
)
TWEET_CSV_ENCODING = "ISO-8859-1"

TABLES = {
    "trips": TRIPS,
    "new_trips": NEW_TRIPS,
    "trip_csv_lines": _schema(
        file_name=StringType(), line_no=LongType(), raw_line=StringType()
    ),
    "trip_estimates": _schema(
        id=StringType(), model=StringType(), estimate=DoubleType()
    ),
    "tweets": TWEETS,
    "tweet_csv_lines": _schema(
        file_name=StringType(), line_no=LongType(), raw_bytes=BinaryType()
    ),
    "tweet_embeddings": _schema(id=LongType(), embedding=ArrayType(FloatType())),
    "tweet_scores": _schema(
        id=LongType(),
        model=StringType(),
        holdout=StringType(),
        logits=ArrayType(DoubleType()),
    ),
    "lexicon": _schema(kind=StringType(), term=StringType(), replacement=StringType()),
    "daily_sales": _schema(
        series_id=LongType(),
        sales_date=DateType(),
        category=StringType(),
        sales=DoubleType(),
        price=DoubleType(),
        promotion=IntegerType(),
        holiday=IntegerType(),
        weather=StringType(),
    ),
    "sales_notices": _schema(
        notice_id=LongType(),
        series_id=LongType(),
        valid_from=DateType(),
        known_at=TimestampNTZType(),
        price=DoubleType(),
        promotion=IntegerType(),
        weather=StringType(),
    ),
    "logit_points": _schema(id=LongType(), x=DoubleType(), y=IntegerType()),
}

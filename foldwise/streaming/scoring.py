"""Streaming jobs that score trips and tweets with saved models, deduplicated by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from foldwise.functions.sentiment import polarity_to_label
from foldwise.models.classifiers import Logistic
from foldwise.plans.trips.bundle import ModelBundle
from foldwise.plans.trips.scoring import PREDICTION, score_unlabelled
from foldwise.plans.trips.training import train_standard_bundle
from foldwise.plans.tweets.bundle import SentimentBundle
from foldwise.plans.tweets.features import load_lexicon
from foldwise.sources.tables import load_table, read_or_empty
from foldwise.streaming.runtime import deduplicate_by_id, start, stream_table
from foldwise.workspace import new_scratch_path

TRIP_PREDICTION_COLUMNS = f"id string, pickup_date date, {PREDICTION} bigint"
TWEET_PREDICTION_COLUMNS = (
    "id bigint, label int, predicted_label int,"
    " prob_negative double, prob_neutral double, prob_positive double"
)


def start_trip_scoring(
    new_trips_df: DataFrame,
    model_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new trip's predicted duration to the ``predictions`` table."""
    spark = new_trips_df.sparkSession
    scored_df = score_unlabelled(
        new_trips_df, ModelBundle.load(spark, model_path)
    ).select("id", col("pickup_datetime").cast("date").alias("pickup_date"), PREDICTION)
    writer = deduplicate_by_id(scored_df).writeStream.format("parquet")
    return start(
        spark, writer.option("path", f"{output_dir}/predictions"), output_dir, interval
    )


def start_tweet_scoring(
    tweets_df: DataFrame, model_path: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each new tweet's predicted class and probabilities to the ``predictions`` table."""
    spark = tweets_df.sparkSession
    bundle = SentimentBundle.load(spark, model_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each micro-batch overwrites its own partition, which makes replays idempotent.
        partition_path = f"{output_dir}/predictions/batch_id={batch_id}"
        bundle.score(batch_df).write.parquet(partition_path, mode="overwrite")

    label = polarity_to_label(col("polarity")).alias("label")
    deduplicated_df = deduplicate_by_id(
        tweets_df.where(col("text").isNotNull()).select("id", label, "text")
    )
    return start(
        spark,
        deduplicated_df.writeStream.foreachBatch(score_batch),
        output_dir,
        interval,
    )


def trip_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far by :func:`start_trip_scoring`."""
    schema = StructType.fromDDL(TRIP_PREDICTION_COLUMNS)
    return read_or_empty(spark, f"{output_dir}/predictions", schema)


def tweet_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far by :func:`start_tweet_scoring`."""
    schema = StructType.fromDDL(TWEET_PREDICTION_COLUMNS)
    return read_or_empty(spark, f"{output_dir}/predictions", schema)


def stream_trip_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the duration model, then score the new trips as a stream."""
    model_path = train_standard_bundle(spark, data_dir)
    output_dir = new_scratch_path(spark, "trip-stream")
    new_trips_df = stream_table(spark, data_dir, "new_trips")
    start_trip_scoring(new_trips_df, model_path, output_dir).awaitTermination()
    return trip_predictions(spark, output_dir)


def stream_tweet_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic sentiment model, then score all tweets as a stream."""
    model_path = new_scratch_path(spark, "tweet-model")
    output_dir = new_scratch_path(spark, "tweet-stream")
    history_df = load_table(spark, data_dir, "tweets")
    lexicon = load_lexicon(spark, data_dir)
    SentimentBundle.fit(history_df, lexicon, {"logistic": Logistic()}).save(
        spark, model_path
    )
    tweets_df = stream_table(spark, data_dir, "tweets")
    start_tweet_scoring(tweets_df, model_path, output_dir).awaitTermination()
    return tweet_predictions(spark, output_dir)

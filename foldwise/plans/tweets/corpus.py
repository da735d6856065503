"""Load, split and profile the labelled tweet corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from foldwise.functions.sentiment import (
    POLARITIES,
    SENTIMENTS,
    polarity_to_label,
    sentiment_of,
)
from foldwise.models.classifiers import class_balance
from foldwise.operators.distribution import Distribution
from foldwise.operators.reshape import fill_missing_keys
from foldwise.operators.sketches import distinct_counts, frequent_items
from foldwise.operators.splits import split_sizes, stratified_split
from foldwise.operators.terms import LONGEST_NGRAM, ngrams, top_words
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table
from foldwise.workspace import new_scratch_path, materialize_parquet

LENGTH_BINS = 40
TOP_WORDS = 20
MIN_NGRAM_SUPPORT = 0.001
NGRAM_SKETCH_ERROR = 0.0001


def filter_labelled_rows(tweets: DataFrame) -> DataFrame:
    """Select ``id``, ``label`` and ``text`` from rows with a valid polarity and non-null text."""
    valid_tweets = tweets.where(
        col("polarity").isin(*POLARITIES) & col("text").isNotNull()
    )
    return valid_tweets.select(
        "id", polarity_to_label(col("polarity")).alias("label"), "text"
    )


def get_labelled_tweets(tweets: DataFrame) -> DataFrame:
    """Return the valid labelled tweets, deduplicated by ``id``."""
    return filter_labelled_rows(tweets).dropDuplicates(["id"])


def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled tweets from the standard table."""
    return get_labelled_tweets(load_table(spark, data_dir, "tweets"))


def materialize_labelled(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the labelled tweets' ``id``, ``label`` and extra ``columns`` for reuse."""
    return materialize_parquet(
        load_labelled(spark, data_dir).select("id", "label", *columns),
        "labelled-tweets",
    )


def compute_class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the count, proportion and balancing weight of each class."""
    sentiment = sentiment_of(col("label")).alias("sentiment")
    return class_balance(labelled).select(
        "label", sentiment, "n", "share", "class_weight"
    )


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Compute a ``char_count`` histogram with 40 equal-width bins per class."""
    return Distribution.of(lengths, col("char_count"), ["label"]).histogram(LENGTH_BINS)


def get_top_words_by_polarity(labelled: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the 20 most frequent raw words per non-neutral class, excluding stop words."""
    non_neutral = labelled.where(col("label") != SENTIMENTS.index("neutral"))
    return top_words(
        non_neutral, "text", "label", lexicon.where(col("kind") == "stop"), TOP_WORDS
    )


def tweet_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and balancing weights for the labelled tweets."""
    return compute_class_balance(load_labelled(spark, data_dir))


def tweet_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tweet length in each class."""
    valid_tweets = filter_labelled_rows(load_table(spark, data_dir, "tweets"))
    # Compute lengths before deduplicating to avoid shuffling the text column.
    lengths = valid_tweets.select("id", "label", length("text").alias("char_count"))
    return compute_length_histogram(lengths.dropDuplicates(["id"]))


def tweet_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in negative and in positive tweets."""
    return get_top_words_by_polarity(
        load_labelled(spark, data_dir), load_table(spark, data_dir, "lexicon")
    )


def tweet_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled tweets to a reproducible 70/15/15 split, stratified by class."""
    split = stratified_split(materialize_labelled(spark, data_dir))
    Reports(spark, new_scratch_path(spark, "tweet-split")).write(
        splits=split_sizes(split)
    )
    return split


def tweet_approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find n-grams with at least 0.1% support in a class, using approximate sketch counts."""
    terms = ngrams(load_labelled(spark, data_dir), "text", keep=["label"])
    frequent = frequent_items(
        terms, "term", ["label"], MIN_NGRAM_SUPPORT, NGRAM_SKETCH_ERROR
    )
    return frequent.withColumnRenamed("n", "label_total")


def tweet_approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 1-, 2- and 3-grams, for sizing the vocabulary cap."""
    terms = ngrams(load_labelled(spark, data_dir), "text")
    counts = distinct_counts(terms, "term", ["ngram_size"]).withColumnRenamed(
        "n", "occurrences"
    )
    return fill_missing_keys(counts, "ngram_size", range(1, LONGEST_NGRAM + 1)).fillna(
        0
    )

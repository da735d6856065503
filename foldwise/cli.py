"""Command line for the jobs. Cluster settings come from ``spark-submit`` or Spark's defaults."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from foldwise.models import logistic
from foldwise.models.regressors import boosted_trees, random_forest
from foldwise.models.ridge import Ridge
from foldwise.operators.folds import HORIZON_DAYS
from foldwise.plans.points.logistic import fit_and_evaluate
from foldwise.plans.sales import outlook
from foldwise.plans.sales.walk_forward import walk_forward
from foldwise.plans.trips.backtests import retrain_backtest
from foldwise.plans.trips.experiments import compare_regressors
from foldwise.plans.trips.features import MAX_DURATION, MIN_DURATION, DurationLimits
from foldwise.plans.trips.promotion import promote_if_better
from foldwise.plans.trips.scoring import predict_durations
from foldwise.plans.trips.training import train_duration_model
from foldwise.plans.tweets.prediction import predict_sentiment
from foldwise.plans.tweets.sentiment_job import run_sentiment_job
from foldwise.reporting import Reports
from foldwise.session import build_session
from foldwise.sources.lines import read_lines
from foldwise.sources.schemas import TWEET_CSV_ENCODING
from foldwise.sources.tables import TweetCsv, read_table, read_trips
from foldwise.sources.trip_csv import load_trip_lines
from foldwise.sources.tweet_csv import load_tweet_lines

REGRESSORS = {"ridge": Ridge, "forest": random_forest, "boosted": boosted_trees}

Command = Callable[[SparkSession, argparse.Namespace], None]


def load_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load untidy trip CSV files into a typed table and a quarantine."""
    lines = read_lines(spark, args.data).withColumn(
        "raw_line", col("raw_bytes").cast("string")
    )
    load_trip_lines(lines.drop("raw_bytes"), args.output)


def load_tweets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load untidy tweet CSV files into a typed table and a quarantine."""
    load_tweet_lines(read_lines(spark, args.data), args.output, args.encoding)


def train_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the trip duration model and save its bundle."""
    train_duration_model(
        spark, args.data, args.output, limits=_build_duration_limits(args)
    )


def promote_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refit the trip duration model, and put it into service if it does better."""
    promote_if_better(
        spark, args.data, args.model, args.output, limits=_build_duration_limits(args)
    )


def predict_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict trip durations with a saved bundle."""
    predict_durations(spark, args.data, args.model, args.output)


def compare_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile trips and rank six regressors."""
    compare_regressors(
        read_trips(spark, args.data), args.output, limits=_build_duration_limits(args)
    )


def backtest_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a weekly or monthly retraining schedule."""
    regressor = REGRESSORS[args.regressor]()
    retrain_backtest(read_trips(spark, args.data), regressor, args.period, args.output)


def classify_tweets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the sentiment ensemble and export its test predictions."""
    run_sentiment_job(
        spark,
        args.data,
        args.output,
        second_tier=args.embeddings is not None,
        embeddings_path=args.embeddings,
        lexicon_path=args.lexicon,
        csv_format=TweetCsv(args.header, args.encoding, args.multiline),
    )


def predict_tweets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify delivered tweets with a saved sentiment model."""
    predict_sentiment(spark, args.data, args.model, args.output, args.encoding)


def fit_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a one-feature logistic classifier by gradient descent."""
    points = read_table(spark, args.data, "logit_points")
    fit = fit_and_evaluate(points, args.rate, args.steps, args.threshold)
    Reports(spark, args.output).write(fit=fit)


def forecast_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the walk-forward sales backtest."""
    notices = read_table(spark, args.notices, "sales_notices")
    walk_forward(read_table(spark, args.data, "daily_sales"), notices, args.output)


def project_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the days beyond the data, with intervals."""
    daily_sales = read_table(spark, args.data, "daily_sales")
    outlook.forecast_sales(daily_sales, args.output, args.horizon, args.level)


def _build_duration_limits(args: argparse.Namespace) -> DurationLimits:
    return DurationLimits(args.min_seconds, args.max_seconds)


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per job; each takes ``--data`` and ``--output``."""
    parser = argparse.ArgumentParser(prog="foldwise")
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.add_argument("--data", required=True, help="input table or CSV files")
        options.add_argument(
            "--output", required=True, help="folder for results and reports"
        )
        options.set_defaults(command=command)
        return options

    def add_with_limits(command: Command) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument(
            "--min-seconds", type=int, default=MIN_DURATION, help="shortest trip"
        )
        options.add_argument(
            "--max-seconds", type=int, default=MAX_DURATION, help="longest trip"
        )
        return options

    add(load_trips)
    add(load_tweets).add_argument("--encoding", default=TWEET_CSV_ENCODING)
    add_with_limits(train_trips)
    add_with_limits(promote_trips).add_argument(
        "--model", required=True, help="bundle in service"
    )
    add(predict_trips).add_argument(
        "--model", required=True, help="output of train-trips"
    )
    add_with_limits(compare_trips)
    backtest = add(backtest_trips)
    backtest.add_argument("--regressor", choices=REGRESSORS, default="ridge")
    backtest.add_argument("--period", choices=("week", "month"), default="month")
    classify = add(classify_tweets)
    classify.add_argument(
        "--lexicon", help="table of word lists; built-in English by default"
    )
    classify.add_argument(
        "--embeddings", help="table of text embeddings; adds the second tier"
    )
    classify.add_argument(
        "--header", action="store_true", help="the CSV names its columns"
    )
    classify.add_argument("--encoding", default=TWEET_CSV_ENCODING)
    classify.add_argument(
        "--multiline", action="store_true", help="CSV texts have line breaks"
    )
    predict = add(predict_tweets)
    predict.add_argument(
        "--model", required=True, help="the model that classify-tweets saved"
    )
    predict.add_argument("--encoding", default=TWEET_CSV_ENCODING)
    descent = add(fit_points)
    descent.add_argument("--rate", type=float, default=logistic.LEARNING_RATE)
    descent.add_argument("--steps", type=int, default=logistic.STEPS)
    descent.add_argument("--threshold", type=float, default=logistic.THRESHOLD)
    add(forecast_sales).add_argument(
        "--notices", required=True, help="table of announcements"
    )
    project = add(project_sales)
    project.add_argument(
        "--horizon", type=int, default=HORIZON_DAYS, help="days to forecast"
    )
    project.add_argument("--level", type=float, default=outlook.INTERVAL_LEVEL)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name, logging its reports as they are written."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)

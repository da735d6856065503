"""Training and scoring for single-feature logistic regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from foldwise.models.logistic import (
    LEARNING_RATE,
    STEPS,
    THRESHOLD,
    LogisticModel,
    fit_logistic,
)
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table
from foldwise.workspace import new_scratch_path

# Default weights, used when the caller does not supply a model.
DEFAULT_MODEL = LogisticModel(w0=-0.6723, w1=2.0394)


def compute_fit_metrics(scored: DataFrame) -> DataFrame:
    """Compute ``n``, ``accuracy`` and mean ``log_loss`` over the points with a non-null loss."""
    return scored.where(col("loss").isNotNull()).agg(
        count("*").alias("n"),
        avg((col("predicted") == col("y")).cast("double")).alias("accuracy"),
        avg("loss").alias("log_loss"),
    )


def fit_and_evaluate(
    points: DataFrame,
    learning_rate: float = LEARNING_RATE,
    steps: int = STEPS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Fit a model and return one row of weights, accuracy and log loss (null for empty input)."""
    model = fit_logistic(points, learning_rate, steps)
    has_points = col("n") > 0
    return compute_fit_metrics(model.transform(points, threshold)).select(
        "n",
        when(has_points, model.w0).alias("w0"),
        when(has_points, model.w1).alias("w1"),
        "accuracy",
        "log_loss",
    )


def score_points(
    points: DataFrame,
    model: LogisticModel,
    output_dir: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each point's probability, prediction and loss; report accuracy and mean log loss."""
    scored = model.transform(points, threshold)
    Reports(points.sparkSession, output_dir).write(
        fit_quality=compute_fit_metrics(scored)
    )
    return scored.select("id", "p", "predicted", "loss")


def logistic_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 2,000 gradient steps at learning rate 0.2 and return weights, accuracy and log loss."""
    return fit_and_evaluate(load_table(spark, data_dir, "logit_points"))


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point with the default model."""
    points = load_table(spark, data_dir, "logit_points")
    return score_points(points, DEFAULT_MODEL, new_scratch_path(spark, "point-scores"))

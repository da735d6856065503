"""Evaluate, calibrate and ensemble logits produced by external classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from foldwise.functions.probability import (
    argmax,
    blend_probabilities,
    soft_vote,
    softmax,
)
from foldwise.functions.sentiment import (
    CLASSES,
    prediction_columns,
    probability_columns,
    sentiment_of,
)
from foldwise.models.calibration import calibrated_logits, fit_sigmoids
from foldwise.operators.metrics import (
    class_report,
    classification_metrics,
    confusion_matrix,
)
from foldwise.operators.selection import (
    best_alpha,
    compare_models,
    predicted_labels,
    search_blend,
)
from foldwise.operators.splits import TEST, VAL
from foldwise.plans.tweets.corpus import load_labelled
from foldwise.plans.tweets.export import export_predictions
from foldwise.reporting import Reports
from foldwise.sources.tables import load_table
from foldwise.workspace import materialize, new_scratch_path

VOTING_MODELS = ("lr", "svm", "gbm")
CHECKPOINTS = ("epoch1", "epoch2", "epoch3", "epoch4")
CALIBRATED_MODEL = "svm"
EVALUATION_KEYS = ("model", "holdout")


def holdout(df: DataFrame, name: str) -> DataFrame:
    """Filter rows to the named holdout set."""
    return df.where(col("holdout") == name)


def first_tier_soft_vote() -> Column:
    """Average the probability columns of the first-tier models."""
    return soft_vote([col(model) for model in VOTING_MODELS], CLASSES)


def join_predictions_with_labels(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join each model's deduplicated ``predicted_label`` with the tweet's true ``label``."""
    return (
        scores.where(col("logits").isNotNull())
        .select("id", *EVALUATION_KEYS, argmax(col("logits")).alias("predicted_label"))
        .distinct()
        .join(labelled.select("id", "label"), "id")
    )


def pivot_probabilities_by_model(
    scores: DataFrame, models: Sequence[str], by: Sequence[str] = ("id",)
) -> DataFrame:
    """Pivot to one probability column per model, keeping ``by`` keys scored by all ``models``."""

    def aggregate_probabilities(model: str) -> Column:
        model_probs = when(col("model") == model, col("probabilities"))
        class_probs = [F.max(model_probs[label]) for label in range(CLASSES)]
        return when(class_probs[0].isNotNull(), array(*class_probs)).alias(model)

    return (
        scores.where(col("model").isin(*models) & col("logits").isNotNull())
        .withColumn("probabilities", softmax(col("logits"), CLASSES))
        .groupBy(*by)
        .agg(*map(aggregate_probabilities, models))
        .dropna(subset=list(models))
    )


def build_tier_probabilities(
    scores: DataFrame, labelled: DataFrame
) -> tuple[DataFrame, str]:
    """Compute ``first_tier`` and ``second_tier`` for labelled tweets scored by all seven models.

    The first tier is the soft vote and the second is the checkpoint with the best validation
    macro-F1. Return the probabilities and the name of that checkpoint.
    """
    scored = materialize(
        pivot_probabilities_by_model(
            scores, VOTING_MODELS + CHECKPOINTS, by=["id", "holdout"]
        )
        .select(
            "id", "holdout", first_tier_soft_vote().alias("first_tier"), *CHECKPOINTS
        )
        .join(labelled, "id")
    )
    predictions = predicted_labels(holdout(scored, VAL), CHECKPOINTS)
    best_row = (
        compare_models(predictions, CHECKPOINTS, CLASSES).where("is_best").first()
    )
    checkpoint = CHECKPOINTS[0] if best_row is None else best_row.model
    return scored.withColumnRenamed(checkpoint, "second_tier"), checkpoint


def export_best_blend(
    scores: DataFrame, labelled: DataFrame, output_dir: str
) -> DataFrame:
    """Select the checkpoint and blend weight on validation data, then export test predictions."""
    scored, checkpoint = build_tier_probabilities(scores, labelled)
    alpha = best_alpha(holdout(scored, VAL), "first_tier", "second_tier", CLASSES)
    reports = Reports(scores.sparkSession, output_dir)
    reports.write_values("blend", [{"checkpoint": checkpoint, "alpha": alpha}])
    blended = holdout(scored, TEST).withColumn(
        "blend",
        blend_probabilities(col("first_tier"), col("second_tier"), lit(alpha), CLASSES),
    )
    return export_predictions(blended, "blend", output_dir)


def calibrate_margins(
    scores: DataFrame, labelled: DataFrame, model: str, output_dir: str
) -> DataFrame:
    """Fit a sigmoid per class to a model's validation margins and apply it to its test margins."""
    margins = [col(f"margin_{label}") for label in range(CLASSES)]
    model_scores = scores.where(
        (col("model") == model) & col("logits").isNotNull()
    ).select(
        "id",
        "holdout",
        *(col("logits")[k].alias(f"margin_{k}") for k in range(CLASSES)),
    )
    calibration_df = materialize(
        holdout(model_scores, VAL)
        .dropDuplicates(["id"])
        .join(labelled, "id")
        .select("label", posexplode(array(*margins)).alias("problem", "margin"))
        .withColumn("is_member", col("label") == col("problem"))
    )
    sigmoids = fit_sigmoids(calibration_df, CLASSES)
    Reports(scores.sparkSession, output_dir).write_values(
        "sigmoids",
        [
            {"label": label} | sigmoid._asdict()
            for label, sigmoid in enumerate(sigmoids)
        ],
    )
    calibrated = (
        holdout(model_scores, TEST)
        .dropDuplicates(["id"])
        .withColumn("logits", calibrated_logits(margins, sigmoids))
        .withColumn("probabilities", softmax(col("logits"), CLASSES))
        .select("id", *probability_columns(col("probabilities")))
    )
    return calibrated.limit(0) if calibration_df.isEmpty() else calibrated


def _load_scores_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "tweet_scores"), load_labelled(spark, data_dir)


def tweet_soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the first-tier probabilities for tweets scored by all three models."""
    scored = pivot_probabilities_by_model(
        load_table(spark, data_dir, "tweet_scores"), VOTING_MODELS
    )
    votes = scored.withColumn("vote", first_tier_soft_vote())
    return votes.select("id", *prediction_columns(col("vote")))


def tweet_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare second-tier checkpoints by validation macro-F1 and flag the best one."""
    scores, labelled = _load_scores_and_labels(spark, data_dir)
    candidates = holdout(scores, VAL).where(col("model").isin(*CHECKPOINTS))
    return compare_models(
        join_predictions_with_labels(candidates, labelled), CHECKPOINTS, CLASSES
    )


def tweet_blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation macro-F1 for 21 blends of the two tiers and flag the best one."""
    scores, labelled = _load_scores_and_labels(spark, data_dir)
    scored, _ = build_tier_probabilities(holdout(scores, VAL), labelled.drop("text"))
    return search_blend(scored, "first_tier", "second_tier", CLASSES)


def tweet_blend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return test predictions from the blend with the best validation score."""
    return export_best_blend(
        *_load_scores_and_labels(spark, data_dir),
        new_scratch_path(spark, "tweet-blend"),
    )


def tweet_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the external SVM's test margins to calibrated probabilities."""
    output_dir = new_scratch_path(spark, "tweet-calibration")
    return calibrate_margins(
        *_load_scores_and_labels(spark, data_dir), CALIBRATED_MODEL, output_dir
    )


def tweet_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model and holdout set."""
    return confusion_matrix(
        join_predictions_with_labels(*_load_scores_and_labels(spark, data_dir)),
        CLASSES,
        EVALUATION_KEYS,
    )


def tweet_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class support, precision, recall and F1 for each model and holdout set."""
    report = class_report(
        join_predictions_with_labels(*_load_scores_and_labels(spark, data_dir)),
        CLASSES,
        EVALUATION_KEYS,
    )
    sentiment = sentiment_of(col("label")).alias("sentiment")
    return report.select(
        *EVALUATION_KEYS,
        "label",
        sentiment,
        *report.drop(*EVALUATION_KEYS, "label").columns,
    )


def tweet_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy plus macro and weighted metrics for each model and holdout set."""
    return classification_metrics(
        join_predictions_with_labels(*_load_scores_and_labels(spark, data_dir)),
        CLASSES,
        EVALUATION_KEYS,
    )

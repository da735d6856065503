"""The three sentiment classes and their prediction output columns."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when

from foldwise.functions.probability import argmax

# Class names indexed by label, and the corresponding polarity codes in the source data.
SENTIMENTS = ("negative", "neutral", "positive")
POLARITIES = (0, 2, 4)
CLASSES = len(SENTIMENTS)
PROBABILITY_COLUMNS = tuple(f"prob_{name}" for name in SENTIMENTS)


def polarity_to_label(polarity: Column) -> Column:
    """Map polarity 0, 2 or 4 to label 0, 1 or 2, and anything else to null."""
    return when(polarity.isin(*POLARITIES), (polarity / 2).cast("int"))


def sentiment_of(label: Column) -> Column:
    """Return the sentiment class name for a label."""
    return get(lit(list(SENTIMENTS)), label)


def probability_columns(probabilities: Column) -> list[Column]:
    """Expand a probability array into one named column per class."""
    return [
        probabilities[label].alias(name)
        for label, name in enumerate(PROBABILITY_COLUMNS)
    ]


def prediction_columns(probabilities: Column) -> list[Column]:
    """Return ``predicted_label`` (argmax, lowest label on ties) and per-class probabilities."""
    return [
        argmax(probabilities).alias("predicted_label"),
        *probability_columns(probabilities),
    ]

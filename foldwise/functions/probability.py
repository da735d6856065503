"""Expressions that convert scores to probabilities and class labels.

Class probabilities are arrays indexed by label. The number of classes is known when the plan is
built, so the expressions are unrolled per class and remain eligible for codegen.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from foldwise.functions.numeric import total

# Added to both probabilities before taking their logarithm.
LOG_LOSS_EPSILON = 1e-12


def sigmoid(score: Column) -> Column:
    """Compute ``1 / (1 + exp(-score))``; extreme scores saturate to exactly 0 or 1."""
    return 1 / (1 + exp(-score))


def softplus(score: Column) -> Column:
    """Compute ``ln(1 + exp(score))`` without overflow."""
    return greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))


def log_loss(label: Column, probability: Column) -> Column:
    """Compute binary cross-entropy; null for labels other than 0 or 1."""
    likelihood = when(label == 1, probability).when(label == 0, 1 - probability)
    return -log(likelihood + LOG_LOSS_EPSILON)


def softmax(logits: Column, num_classes: int) -> Column:
    """Compute a numerically stable softmax; null logits yield null probabilities."""
    exp_logits = [
        exp(logits[label] - array_max(logits)) for label in range(num_classes)
    ]
    return array(*(value / total(exp_logits) for value in exp_logits))


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def soft_vote(model_probs: Sequence[Column], num_classes: int) -> Column:
    """Return the unweighted element-wise mean of several probability arrays."""
    sums = (
        total(probs[label] for probs in model_probs) for label in range(num_classes)
    )
    return array(*(value / len(model_probs) for value in sums))


def blend_probabilities(
    first: Column, second: Column, alpha: Column, num_classes: int
) -> Column:
    """Blend two probability arrays as ``alpha * second + (1 - alpha) * first``."""
    return array(
        *(alpha * second[k] + (1 - alpha) * first[k] for k in range(num_classes))
    )

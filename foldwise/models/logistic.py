"""Single-feature logistic regression by full-batch gradient descent, in one pass over the data.

Every step needs the mean of a smooth function of ``x``, so thousands of steps would need thousands
of scans. Instead, the table is aggregated once into log-spaced bins of ``x``, each 0.4% wide, and
each bin is approximated by two weighted points with the same count, mean and variance. This
reproduces each gradient to about nine digits. The number of bins does not depend on the row count:
it is under 2,400 for each order of magnitude that ``x`` spans.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    signum,
    stddev_pop,
)

from foldwise.functions.probability import log_loss, sigmoid

LEARNING_RATE = 0.2
STEPS = 2000
THRESHOLD = 0.5
CELLS_PER_LOG_UNIT = 256


@dataclass(frozen=True)
class LogisticModel:
    """Single-feature logistic model: ``p = 1 / (1 + exp(-(w0 + w1 * x)))``."""

    w0: float
    w1: float

    def transform(self, df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the probability ``p``, the ``predicted`` class and the log ``loss`` for a 0/1 ``y``."""
        p = col("p")
        return df.withColumn("p", sigmoid(self.w0 + self.w1 * col("x"))).withColumns(
            {"predicted": (p >= threshold).cast("int"), "loss": log_loss(col("y"), p)}
        )


def fit_logistic(
    df: DataFrame, learning_rate: float = LEARNING_RATE, steps: int = STEPS
) -> LogisticModel:
    """Run ``steps`` gradient steps from zero weights on rows with a non-null ``x`` and 0/1 ``y``."""
    x, y, sample_weights = _weighted_points(df)
    w0 = w1 = 0.0
    with np.errstate(over="ignore"):
        for _ in range(steps):
            error = sample_weights * (1 / (1 + np.exp(-(w0 + w1 * x))) - y)
            w0, w1 = (
                w0 - learning_rate * error.sum(),
                w1 - learning_rate * (error * x).sum(),
            )
    return LogisticModel(float(w0), float(w1))


def _weighted_points(df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two points per bin and class, each weighted by the fraction of rows it represents."""
    x = col("x")
    magnitude = exp(floor(log(F.abs(x)) * CELLS_PER_LOG_UNIT) / CELLS_PER_LOG_UNIT)
    # Scale x by its bin's magnitude so the variance of very large values does not overflow.
    scaled_x = x / col("unit")
    bin_stats = (
        df.where(x.isNotNull() & col("y").isin(0, 1))
        .withColumns({"unit": coalesce(magnitude, lit(1.0)), "sign": signum(x)})
        .groupBy("y", "sign", "unit")
        .agg(
            count("*").alias("rows"),
            avg(scaled_x).alias("mean"),
            stddev_pop(scaled_x).alias("deviation"),
        )
        .toArrow()
    )
    y, scale, counts, mean, stddev = (
        bin_stats[name].to_numpy()
        for name in ("y", "unit", "rows", "mean", "deviation")
    )
    x_values = np.concatenate([scale * (mean - stddev), scale * (mean + stddev)])
    return (
        x_values,
        np.tile(y, 2).astype(float),
        np.tile(counts / (2 * counts.sum()), 2),
    )

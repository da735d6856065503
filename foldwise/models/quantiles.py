"""Linear quantile regression on a small number of features.

The pinball loss is not differentiable at zero, so it is smoothed with a narrow logistic kernel (He,
Pan, Tan and Zhou, 2023). Newton's method then fits all quantile levels together in a few passes.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, posexplode

from foldwise.functions.numeric import total
from foldwise.functions.probability import sigmoid, softplus
from foldwise.models.newton import minimise

# Kernel bandwidth as a fraction of the target's mean absolute value.
BANDWIDTH = 0.05


def fit_quantiles(
    df: DataFrame,
    features: Sequence[Column],
    residual_col: str,
    levels: Sequence[float],
) -> list[Column]:
    """Fit quantiles of a roughly centred ``residual_col`` and return one expression per level.

    ``df`` should be materialized, and ``features`` must not be null. An intercept is added.
    """
    predictors = [lit(1.0), *features]
    mean_abs_residual = df.agg(avg(F.abs(residual_col))).first()[0]
    if not mean_abs_residual:
        return [lit(0.0) for _ in levels]
    level = col("_level")
    bandwidth = BANDWIDTH * mean_abs_residual

    def smoothed_pinball_loss(prediction: Column) -> tuple[Column, Column, Column]:
        scaled_error = (prediction - col(residual_col)) / bandwidth
        loss = bandwidth * (softplus(scaled_error) - level * scaled_error)
        cdf = sigmoid(scaled_error)
        return loss, cdf - level, cdf * (1 - cdf) / bandwidth

    initial_weights = [
        [NormalDist(0, mean_abs_residual).inv_cdf(q)] + [0.0] * len(features)
        for q in levels
    ]
    exploded_df = df.select(
        "*", posexplode(lit(list(levels))).alias("problem", "_level")
    )
    return [
        total(weight * value for weight, value in zip(weights, predictors))
        for weights in minimise(
            exploded_df, predictors, smoothed_pinball_loss, initial_weights
        )
    ]

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from foldwise.functions.probability import argmax
from foldwise.models.batch_scoring import batch_logits
from foldwise.models.batches import FAN_IN, reduce_batches
from foldwise.models.quantiles import fit_quantiles
from foldwise.plans.points.logistic import fit_and_evaluate, logistic_fit_job
from tests.tables import read_rows


def create_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.Table.from_pandas(pd.DataFrame(columns)))


def expit(scores):
    return np.exp(-np.logaddexp(0, -scores))


def test_reduce_batches_tree_reduces_many_partitions(spark):
    df = spark.range(1000, numPartitions=FAN_IN + 3)
    assert reduce_batches(df, lambda batch: batch.num_rows, lambda a, b: a + b) == 1000
    assert reduce_batches(df.limit(0), len, max) is None


def test_gradient_descent_matches_expected_fit_on_seeded_data(spark):
    rng = np.random.RandomState(42)
    x = 2 * rng.standard_normal(200)
    y = (rng.random_sample(200) < expit(1.7 * x - 0.4)).astype(int)
    result = fit_and_evaluate(create_df_from_columns(spark, x=x, y=y)).first()
    assert result == pytest.approx((200, -0.6723, 2.0394, 0.86, 0.3081), abs=5e-5)


@pytest.mark.parametrize(
    ("rate", "steps", "threshold"), [(0.2, 2000, 0.5), (0.05, 3, 0.6)]
)
def test_single_pass_fit_matches_full_batch_gradient_descent(
    spark, medium_data, rate, steps, threshold
):
    points_pdf = pd.DataFrame(read_rows(medium_data, "logit_points"))
    x, y = points_pdf.dropna()[["x", "y"]].to_numpy().T
    inputs = np.stack([np.ones_like(x), x])
    weights = np.zeros(2)
    for _ in range(steps):
        weights -= rate * inputs @ (expit(weights @ inputs) - y) / len(y)
    p = expit(weights @ inputs)
    loss = -np.log(np.where(y == 1, p, 1 - p) + 1e-12).mean()

    result = fit_and_evaluate(
        create_df_from_columns(spark, **points_pdf), rate, steps, threshold
    ).first()
    assert result == pytest.approx(
        (len(y), *weights, np.mean((p >= threshold) == y), loss), 1e-8
    )


def test_gradient_descent_handles_extreme_values_and_empty_input(
    spark, awkward_data, empty_data
):
    assert np.isfinite(logistic_fit_job(spark, awkward_data).first()).all()
    assert logistic_fit_job(spark, empty_data).collect() == [
        (0, None, None, None, None)
    ]


def test_quantile_regression_fits_heteroscedastic_residuals(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(1, 3, 20_000)
    df = create_df_from_columns(spark, x=x, residual=x * rng.normal(size=len(x)))
    quantile_exprs = fit_quantiles(df, [col("x")], "residual", [0.05, 0.5, 0.95])
    predictions = create_df_from_columns(spark, x=[3.0]).select(*quantile_exprs).first()
    assert predictions == pytest.approx((-4.93, 0, 4.93), abs=0.2)


def test_batch_scoring_skips_null_vectors(spark):
    vectors_df = spark.createDataFrame(
        [([1.0, 2.0],), (None,), ([3.0, 5.0],)], "v array<float>"
    )
    weights = np.array([[1, 0, 1], [0, 1, 1]])
    logits = batch_logits(col("v"), lambda: lambda batch: batch @ weights)
    for df in (vectors_df, vectors_df.coalesce(1)):
        assert [row[0] for row in df.select(logits).collect()] == [
            [1, 2, 3],
            None,
            [3, 5, 8],
        ]


def accuracy(scorer, df):
    is_correct = argmax(col("probabilities")) == col("label")
    return scorer.transform(df).agg(avg(is_correct.cast("int"))).first()[0]

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from foldwise.operators import metrics
from foldwise.operators.drift import DriftBaseline
from foldwise.operators.folds import DateSpan, FoldCalendar
from foldwise.operators.joins import join_lookup
from foldwise.operators.sketches import approximate_percentiles
from foldwise.operators.splits import audit_split, filter_splits, stratified_split
from tests.compare import assert_same_rows, to_pandas
from tests.tables import FIRST_SALES_DAY, make_sale, create_table_df


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_broadcast_join(spark, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(600).withColumn("key", join_key)
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (None, "null"), (4, "rare")], ["key", "name"]
    )
    salted_df = join_lookup(df, lookup_df, ["key"], how, max_broadcast_bytes=0)
    assert "_salt" in get_executed_plan(salted_df)
    assert_same_rows(
        to_pandas(salted_df), to_pandas(join_lookup(df, lookup_df, ["key"], how))
    )
    assert to_pandas(salted_df).name.value_counts().to_dict() == {
        "hot": 200,
        "null": 200,
        "rare": 1,
    }


def test_percentile_sketch_stays_within_error_bound_on_large_input(spark):
    result = approximate_percentiles(
        spark.range(3_000_000), "id", [], range(1, 100)
    ).collect()
    assert len(result) == 99
    assert all(abs(row.value - row.pct * row.n / 100) < 0.001 * row.n for row in result)


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    label = when(col("id") < 1, 0).when(col("id") < 4, 1).otherwise(2)
    df = spark.range(200_004).withColumn("label", label)
    split_df = stratified_split(df)
    split_counts = {
        row[:2]: row[2] for row in split_df.groupBy("label", "split").count().collect()
    }
    assert split_counts == {
        (0, "test"): 1,
        (1, "train"): 2,
        (1, "test"): 1,
        (2, "train"): 140_000,
        (2, "val"): 30_000,
        (2, "test"): 30_000,
    }
    assert split_df.exceptAll(stratified_split(df.repartition(3))).isEmpty()


@pytest.mark.parametrize("rolling", [False, True])
def test_non_contiguous_folds_have_no_leakage(spark, rolling):
    sales_df = create_table_df(
        spark, "daily_sales", [make_sale(1, day, 1.0) for day in range(40)]
    )
    span = DateSpan.of(sales_df, "sales_date")
    calendar = FoldCalendar.covering(
        span, initial=10, horizon=4, step=7, rolling=rolling
    )
    assert calendar.cutoffs == [
        FIRST_SALES_DAY + timedelta(day) for day in (10, 17, 24, 31)
    ]

    folds_df = calendar.assign(sales_df, "sales_date")
    audit_rows = (
        audit_split(folds_df, "sales_date", "split", ["fold"]).orderBy("fold").collect()
    )
    assert [row.n_train for row in audit_rows] == (
        [10] * 4 if rolling else [10, 17, 24, 31]
    )
    assert {(row.n_val, row.has_leak) for row in audit_rows} == {(4, False)}
    for split, select_rows in (
        ("train", calendar.training_rows),
        ("val", calendar.validation_rows),
    ):
        expected_df = (
            filter_splits(folds_df, split).where("fold = 2").select(*sales_df.columns)
        )
        assert sorted(select_rows(sales_df, "sales_date", 2).collect()) == sorted(
            expected_df.collect()
        )


def test_ungrouped_audit_counts_tied_timestamps_as_leakage(spark):
    df = spark.createDataFrame(
        [(1, "train"), (2, "val"), (2, "train"), (3, "train")], ["t", "s"]
    )
    assert audit_split(df, "t", "s").collect() == [(3, 1, 2, 2, True)]


def test_psi_is_zero_without_drift_and_alerts_on_distribution_shift(spark):
    baseline_df = spark.range(100).select(
        col("id").alias("x"), lit("same").alias("period")
    )
    shifted_df = baseline_df.select(col("x") + 50, lit("moved"))
    drift_df = DriftBaseline.fit(baseline_df, ["x"]).compare(
        baseline_df.union(shifted_df), ["period"]
    )
    by_period = {row.period: row for row in drift_df.collect()}
    assert (
        by_period["same"].psi,
        by_period["same"].alert,
        by_period["moved"].alert,
    ) == (0, False, True)


def test_r2_penalizes_constant_bias(spark):
    df = spark.createDataFrame(
        [(1, 11.0), (2, 12.0), (3, 13.0), (50, None)], ["y", "p"]
    )
    assert metrics.regression_metrics(df, "y", "p").first() == pytest.approx(
        (3, 10, 10, -149)
    )


@pytest.mark.parametrize(
    ("labels", "predicted", "accuracy", "macro_f1"),
    [
        ("001122", "020222", 0.5, (0.5 + 0 + 2 / 3) / 3),
        ("0022", "0222", 0.75, (2 / 3 + 0.8) / 2),
    ],
)
def test_macro_f1_averages_over_observed_labels(
    spark, labels, predicted, accuracy, macro_f1
):
    pairs = list(zip(map(int, labels), map(int, predicted)))
    df = spark.createDataFrame(pairs, "label int, predicted_label int")
    result = metrics.classification_metrics(df, 3).first()
    assert (result.accuracy, result.macro_f1) == pytest.approx((accuracy, macro_f1))

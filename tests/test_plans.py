"""Test the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from foldwise import workspace
from foldwise.operators.history import add_history
from foldwise.parallel import MAX_ROWS_PER_FIT_TASK, choose_fit_partition_count
from foldwise.plans.sales import backtests, folds
from foldwise.plans.sales import features as sales_features
from foldwise.plans.trips import features as trip_features
from foldwise.plans.tweets import corpus
from foldwise.sources.tables import load_table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    """Return the key columns of each shuffle, in plan order."""
    assert "SinglePartition" not in plan
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_history_features_shuffle_trips_once(spark, small_data, plan_of):
    ordered = trip_features.order_by_pickup(load_table(spark, small_data, "trips"))
    ordered = ordered.transform(trip_features.with_history_inputs)
    plan = plan_of(add_history(ordered, trip_features.HISTORY))
    *aggregate_shuffle_keys, trip_shuffle_key = extract_shuffle_keys(plan)
    assert (
        trip_shuffle_key == "_block"
        and len(aggregate_shuffle_keys) == 2
        and "Join" not in plan
    )


def test_top_terms_limit_is_applied_before_label_shuffle(spark, small_data, plan_of):
    plan = plan_of(corpus.tweet_top_terms(spark, small_data))
    assert "row_number(), 20, Partial" in plan and "In(polarity, [0,2,4])" in plan


@pytest.mark.parametrize(
    "query",
    [
        sales_features.sales_past_only_features,
        folds.sales_expanding_folds,
        backtests.sales_baseline_forecasts,
        backtests.sales_nested_tuning,
        backtests.sales_bootstrap_intervals,
        backtests.sales_drift_triggered_refit,
    ],
)
def test_sales_queries_shuffle_by_series_once_after_deduplication(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert (
        extract_shuffle_keys(plan) == ["series_id, sales_date", "series_id"]
        and "Join" not in plan
    )


def test_fit_partition_count_scales_with_row_count(spark):
    assert choose_fit_partition_count(0) == choose_fit_partition_count(100) == 1
    assert choose_fit_partition_count(10**12) * MAX_ROWS_PER_FIT_TASK == 10**12


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_falls_back_to_warehouse_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    assert workspace.ensure_checkpoint_dir(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )

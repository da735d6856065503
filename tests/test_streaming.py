"""Streaming tests that feed out-of-order rows in batches, with an injected failure and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import greatest, lit
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.tables import load_table
from foldwise.streaming import live_tables, monitors, runtime, sql
from tests.compare import assert_matches_sql, run_sql
from tests.tables import read_rows, write_table

NUM_BATCHES = 3


@pytest.fixture
def deliver(spark, awkward_data, tmp_path):
    """Provide a function that writes a batch to a table's source directory and returns its stream."""

    def add_batch(table_name, batch_index):
        rows = read_rows(awkward_data, table_name)
        random.Random(table_name).shuffle(rows)
        write_table(
            tmp_path / table_name / str(batch_index),
            table_name,
            rows[batch_index::NUM_BATCHES],
        )
        return runtime.read_stream(spark, f"{tmp_path / table_name}/*", table_name)

    return add_batch


@pytest.fixture
def run_with_failure(monkeypatch):
    """Provide a function that runs all batches, failing the second after its upsert to force a replay."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    def run_batches(start_query):
        start_query(0).awaitTermination()
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query(1).awaitTermination()
        start_query(2).awaitTermination()

    return run_batches


def assert_table_matches(table, query, data_dir):
    columns = run_sql(query, data_dir).column_names
    assert_matches_sql(table.read().select(*columns), query, data_dir)


def test_deduplicates_within_batches_before_shuffle(spark):
    df = spark.range(9000, numPartitions=2).select(
        greatest("id", lit(8990)).alias("id")
    )
    assert runtime.deduplicate_within_batches(df, ["id"]).count() == 11


def test_trip_statistics(spark, awkward_data, tmp_path, deliver, run_with_failure):
    output_dir = str(tmp_path / "output")
    run_with_failure(
        lambda n: live_tables.start_trip_statistics(deliver("trips", n), output_dir)
    )
    table = live_tables.statistics_table(spark, output_dir)
    assert_table_matches(table, sql.STREAM_TRIP_HISTORY_STATE, awkward_data)
    assert not runtime.STATE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_notice_upsert(spark, awkward_data, tmp_path, deliver, run_with_failure):
    output_dir = str(tmp_path / "output")
    run_with_failure(
        lambda n: live_tables.start_notice_upsert(
            deliver("sales_notices", n), output_dir
        )
    )
    table = live_tables.notice_table(spark, output_dir)
    assert_table_matches(table, sql.STREAM_NOTICE_UPSERT, awkward_data)


def test_error_monitor(spark, awkward_data, tmp_path, deliver, run_with_failure):
    output_dir = str(tmp_path / "output")

    def start_query(batch_index):
        trips_df = deliver("trips", batch_index)
        estimates_df = deliver("trip_estimates", batch_index)
        return monitors.start_error_monitor(trips_df, estimates_df, output_dir)

    run_with_failure(start_query)
    table = monitors.error_table(spark, output_dir)
    assert_table_matches(table, sql.STREAM_ERROR_MONITOR, awkward_data)


def test_drift_monitor(spark, awkward_data, tmp_path, deliver, run_with_failure):
    output_dir = str(tmp_path / "output")
    baseline_path = str(tmp_path / "baseline")
    monitors.save_distance_baseline(
        load_table(spark, awkward_data, "trips"), baseline_path
    )
    run_with_failure(
        lambda n: monitors.start_drift_monitor(
            deliver("new_trips", n), baseline_path, output_dir
        )
    )
    table = monitors.drift_table(spark, output_dir)
    assert_table_matches(table, sql.STREAM_FEATURE_DRIFT, awkward_data)


def test_drift_monitor_emits_no_rows_for_empty_baseline(
    spark, empty_data, tmp_path, deliver
):
    output_dir = str(tmp_path / "output")
    baseline_path = str(tmp_path / "baseline")
    monitors.save_distance_baseline(
        load_table(spark, empty_data, "trips"), baseline_path
    )
    monitors.start_drift_monitor(
        deliver("new_trips", 0), baseline_path, output_dir
    ).awaitTermination()
    assert monitors.drift_table(spark, output_dir).read().isEmpty()

"""End-to-end tests for the trip jobs. The regressor is an argument, so tests use one with few trees."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from foldwise.plans.trips import late_arrivals, scoring, sql
from foldwise.plans.trips.features import (
    ALL_FEATURES,
    build_feature_table,
)
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.tables import load_table
from tests.compare import assert_matches_sql, run_sql
from tests.tables import (
    generate_trips,
    read_rows,
    create_table_df,
    make_trip,
    write_table,
)


@pytest.fixture(scope="module")
def data_dir(awkward_data, tmp_path_factory):
    """Write the edge-case trips, excluding two dominant outliers: 5,000 km, and 2 h for 1 km."""
    filtered_dir = tmp_path_factory.mktemp("trips")
    for table_name in ("trips", "new_trips"):
        rows = read_rows(awkward_data, table_name)
        write_table(
            filtered_dir,
            table_name,
            (r for r in rows if r["id"] not in ("nowhere", "limit7200")),
        )
    return str(filtered_dir)


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    return load_table(spark, data_dir, "trips")


@pytest.fixture(scope="module")
def expected(data_dir):
    """Return the feature table computed by the reference SQL, indexed by trip ID."""
    return run_sql(sql.TRIP_FEATURE_TABLE, data_dir).to_pandas().set_index("id")


@pytest.fixture(scope="module")
def mean_error(expected):
    """Return the validation MAE of a baseline that always predicts the training mean."""
    train, val = (
        expected.trip_duration[expected.split == split] for split in ("train", "val")
    )
    return (val - train.mean()).abs().mean()


def read_exported_csv(output_dir: Path) -> pd.DataFrame:
    files = sorted((output_dir / "predictions").glob("*.csv"))
    return pd.concat(map(pd.read_csv, files), ignore_index=True)


def ids_in_pickup_order(rows):
    return [
        trip_id
        for _, trip_id in sorted({(row["pickup_datetime"], row["id"]) for row in rows})
    ]


def test_rerun_overwrites_export(spark, tmp_path):
    trips_df = create_table_df(
        spark, "trips", [make_trip("a", 2, None), make_trip("b", 1, 90)]
    )
    for estimates in ({"a": 5.9, "b": 7.0}, {"a": -1.0}):
        rows = [
            {"id": trip_id, "model": "m", "estimate": estimate}
            for trip_id, estimate in estimates.items()
        ]
        scoring.export_estimates(
            trips_df, create_table_df(spark, "trip_estimates", rows), "m", str(tmp_path)
        )
    assert read_exported_csv(tmp_path).iloc[:, :2].values.tolist() == [["a", 0]]


@pytest.mark.parametrize("late_positions", [[0], [30, 31], [59], []])
def test_late_merge_is_restartable_and_idempotent(
    spark, tmp_path, monkeypatch, late_positions
):
    durations = [row["trip_duration"] for row in generate_trips(random.Random(3), 60)]
    rows = [
        make_trip(
            f"t{n}",
            3000 * n,
            duration,
            store_and_fwd_flag="Y" if n in late_positions else "N",
        )
        for n, duration in enumerate(durations)
    ]
    write_table(tmp_path, "trips", rows)
    trips_df = load_table(spark, str(tmp_path), "trips")
    late_df = trips_df.where("store_and_fwd_flag = 'Y'")
    history_table = late_arrivals.history_table(spark, str(tmp_path / "history"))
    late_arrivals.initialize_history(trips_df.exceptAll(late_df), history_table)

    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(KeyedTable, "_commit", lambda *_: None)
        late_arrivals.merge_late_trips(late_df, history_table)
    late_arrivals.merge_late_trips(late_df, history_table)
    segments = history_table.segments()
    late_arrivals.merge_late_trips(late_df, history_table)
    assert history_table.segments() == segments
    result = history_table.read().select(
        "id", *late_arrivals.TRACKED_FEATURE_NAMES, "merge_action"
    )
    assert_matches_sql(result, sql.TRIP_HISTORY_LATE_MERGE, str(tmp_path))


def test_late_merge_cost_scales_with_late_trip_count(spark, tmp_path, monkeypatch):
    late_positions = set(random.Random(4).sample(range(20_000), 100))
    rows = [
        make_trip(
            f"t{n}",
            n,
            60 + n % 997,
            store_and_fwd_flag="Y" if n in late_positions else "N",
        )
        for n in range(20_000)
    ]
    write_table(tmp_path, "trips", rows)
    trips_df = load_table(spark, str(tmp_path), "trips")
    history_table = late_arrivals.history_table(spark, str(tmp_path / "history"))
    late_arrivals.initialize_history(
        trips_df.where("store_and_fwd_flag = 'N'"), history_table
    )

    sorted_row_counts = []
    original_add_history = late_arrivals.add_history

    def add_history_spy(ordered, features):
        sorted_row_counts.append(ordered.count)
        return original_add_history(ordered, features)

    monkeypatch.setattr(late_arrivals, "add_history", add_history_spy)
    late_arrivals.merge_late_trips(
        trips_df.where("store_and_fwd_flag = 'Y'"), history_table
    )
    assert (
        sorted_row_counts[0] <= 21 * 100
        and 100 < history_table.segments()[-1].rows <= 11 * 100
    )
    result = history_table.read().select(
        "id", *late_arrivals.TRACKED_FEATURE_NAMES, "merge_action"
    )
    assert_matches_sql(result, sql.TRIP_HISTORY_LATE_MERGE, str(tmp_path))

import logging

import pytest

from foldwise.cli import main
from foldwise.sources.tables import table_path


@pytest.fixture(autouse=True)
def restore_log_level():
    yield
    logging.getLogger("foldwise").setLevel(logging.NOTSET)


def test_load_trips_writes_valid_rows_and_logs_report(spark, tmp_path, caplog):
    # Synthetic trips, including one malformed record.
    (tmp_path / "a.csv").write_text(
        "id,pickup_datetime\nx,2024-03-14 09:05:00\ny,soon\n"
    )
    (tmp_path / "b.csv").write_text("pickup_datetime,id\n2024-03-14 09:06:00,z\n")
    main(
        ["load-trips", "--data", f"{tmp_path}/*.csv", "--output", str(tmp_path / "out")]
    )

    loaded_df = spark.read.parquet(str(tmp_path / "out" / "loaded"))
    assert sorted(row.id for row in loaded_df.collect()) == ["x", "z"]
    assert "{'status': 'bad_value', 'count': 1}" in caplog.text


def test_backtest_writes_period_errors_report(spark, small_data, tmp_path):
    main(
        [
            "backtest-trips",
            "--data",
            table_path(small_data, "trips"),
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.json(str(tmp_path / "reports" / "period_errors")).count() == 5


def test_job_name_is_required():
    with pytest.raises(SystemExit):
        main([])

"""Helpers for comparing Spark results with expected tables, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.sources.schemas import TABLES
from foldwise.sources.tables import table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    exact_cols = [name for name in expected.columns if expected[name].dtype.kind != "f"]
    sort_cols = exact_cols + [
        name for name in expected.columns if name not in exact_cols
    ]
    left, right = (
        pdf.sort_values(sort_cols, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left[exact_cols], right[exact_cols], check_dtype=False, check_exact=True
    )
    pd.testing.assert_frame_equal(
        left, right, check_dtype=False, rtol=tolerance, atol=tolerance
    )


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pandas(), expected.to_pandas())

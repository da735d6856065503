"""DataFrame reshaping helpers, mainly used to cover many runs in a single aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def unpivot_columns(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each row into one row per entry of ``values`` (named expressions or column names)."""
    if not isinstance(values, Mapping):
        values = {column: col(column) for column in values}
    entries = [
        struct(lit(key).alias(name_col), expr.alias(value_col))
        for key, expr in values.items()
    ]
    return df.select(*keep, inline(array(*entries)))


def fill_missing_keys(
    summary_df: DataFrame, key: str, expected_keys: Iterable[str | int]
) -> DataFrame:
    """Reindex a small aggregated result to ``expected_keys``, with nulls for missing groups."""
    single_row_df = summary_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(explode(lit(list(expected_keys))).alias(key)).join(
        summary_df, key, "left"
    )

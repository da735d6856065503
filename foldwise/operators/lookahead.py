"""Look-ahead leakage detection by rebuilding features from point-in-time data."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructType

from foldwise.operators.reshape import unpivot_columns, union_tables
from foldwise.parallel import map_concurrently
from foldwise.sources.tables import empty_table
from foldwise.workspace import materialize, materialize_parquet

# Tolerance for numeric comparisons: absolute for magnitudes up to 1, relative above that.
TOLERANCE = 1e-9
AUDIT_SCHEMA = "cutoff date, feature string, n bigint, n_changed bigint"


def audit_lookahead(
    materialized_df: DataFrame,
    build_features: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    date_col: str,
    cutoffs: Sequence[date],
    outcome_cols: Sequence[str],
) -> DataFrame:
    """Count the values that depend on future data, per feature and non-empty cutoff date.

    ``build_features`` may be any function that maps the input to ``keys``, ``date_col`` and one
    column per feature; ``keys`` and ``date_col`` uniquely identify a row. Features for each cutoff
    date are computed twice: from the full table, and from a start-of-day snapshot with later rows
    removed and that day's ``outcome_cols`` set to null. ``n_changed`` counts how many of the ``n``
    rows differ, and ``has_leak`` is true if any do.
    """
    spark = materialized_df.sparkSession
    row_key = [*keys, date_col]
    full_df = materialize_parquet(
        build_features(materialized_df).where(col(date_col).isin(list(cutoffs))),
        "features-at-cutoffs",
    )
    features = [field for field in full_df.schema if field.name not in row_key]

    def select_features(df: DataFrame, cutoff: date, alias: str) -> DataFrame:
        feature_struct = struct(*(feature.name for feature in features)).alias(alias)
        return df.where(col(date_col) == cutoff).select(*row_key, feature_struct)

    def audit_cutoff(cutoff: date) -> DataFrame:
        masked_cols = {
            name: when(col(date_col) < cutoff, col(name)) for name in outcome_cols
        }
        as_of_df = build_features(
            materialized_df.where(col(date_col) <= cutoff).withColumns(masked_cols)
        )
        joined_df = select_features(full_df, cutoff, "_informed").join(
            select_features(as_of_df, cutoff, "_rebuilt"), row_key, "left"
        )
        changed = {
            f.name: _differs(f.name, isinstance(f.dataType, NumericType))
            for f in features
        }
        return materialize(
            unpivot_columns(joined_df, changed, "feature", "changed", keep=[date_col])
            .groupBy(col(date_col).alias("cutoff"), "feature")
            .agg(count("*").alias("n"), count_if("changed").alias("n_changed"))
        )

    empty_df = empty_table(spark, StructType.fromDDL(AUDIT_SCHEMA))
    audit_dfs = map_concurrently(spark, audit_cutoff, sorted(set(cutoffs)))
    return union_tables([empty_df, *audit_dfs]).withColumn(
        "has_leak", col("n_changed") > 0
    )


def _differs(feature: str, is_numeric: bool) -> Column:
    full_value = col("_informed")[feature]
    as_of_value = col("_rebuilt")[feature]
    unequal = ~full_value.eqNullSafe(as_of_value)
    if not is_numeric:
        return unequal
    tolerance = TOLERANCE * greatest(F.abs(full_value), lit(1))
    return unequal & coalesce(F.abs(full_value - as_of_value) > tolerance, lit(True))

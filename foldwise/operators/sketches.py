"""Single-pass approximate percentiles, frequent items and distinct counts in bounded memory.

Only fixed-size sketches are shuffled, never the raw values. Each function also returns ``n``, the
exact number of non-null values in a group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch tracking m items has a count error below 3.5 / m of the total count.
FREQUENT_SKETCH_ERROR = 3.5
# 2^16 HyperLogLog registers give a distinct count with a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16
# Partial sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def approximate_percentiles(
    df: DataFrame, column: str, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of an integer column, returning one ``value`` per group and ``pct``."""
    sketches = _aggregate_sketches(
        df,
        column,
        by,
        build=kll_sketch_agg_bigint(column, QUANTILE_SKETCH_SIZE),
        merge=kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE),
    )
    values = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), values.alias("value"))
    return sketches.select(*by, "n", inline(pairs))


def frequent_items(
    df: DataFrame, column: str, by: Sequence[str], min_support: float, max_error: float
) -> DataFrame:
    """Return the values whose relative frequency in their group is at least ``min_support``.

    ``approx_count`` is accurate to within ``max_error`` times the group size, so values less than
    ``2 * max_error`` below the threshold may appear as false positives.
    """
    max_items_tracked = lit(math.ceil(FREQUENT_SKETCH_ERROR / max_error))
    top_k = lit(math.ceil(1 / (min_support - 2 * max_error)))
    sketches = _aggregate_sketches(
        df,
        column,
        by,
        build=call_function("approx_top_k_accumulate", col(column), max_items_tracked),
        merge=call_function("approx_top_k_combine", col("sketch"), max_items_tracked),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    item_counts = sketches.select(
        *by, inline(estimates).alias(column, "approx_count"), "n"
    )
    return item_counts.where(
        col("approx_count") >= (min_support - max_error) * col("n")
    )


def distinct_counts(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct values per group as ``approx_distinct``."""
    sketches = _aggregate_sketches(
        df,
        column,
        by,
        build=hll_sketch_agg(column, DISTINCT_SKETCH_BITS),
        merge=hll_union_agg("sketch"),
    )
    return sketches.select(
        *by, "n", hll_sketch_estimate("sketch").alias("approx_distinct")
    )


def _aggregate_sketches(
    df: DataFrame, column: str, by: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    return (
        df.where(col(column).isNotNull())
        .select(
            *by, column, (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
        )
        .groupBy(*by, "_merge_group")
        .agg(build.alias("sketch"), count("*").alias("n"))
        .groupBy(*by)
        .agg(merge.alias("sketch"), F.sum("n").alias("n"))
    )

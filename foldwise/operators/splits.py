"""Reproducible train, validation and test splits, and a temporal leakage audit."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    lit,
    md5,
    row_number,
    struct,
    substring,
    when,
)

from foldwise.functions.constants import nested_literal
from foldwise.functions.numeric import integer_divide
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import Ordered, number_rows
from foldwise.workspace import materialize

TRAIN, VAL, TEST = "train", "val", "test"
TRAIN_PERCENT = 80
STRATIFIED_SHARES = {TRAIN: 70, VAL: 15, TEST: 15}
SEED = 42


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose ``split`` is one of the given names."""
    return df.where(col("split").isin(*splits))


def split_ordered(ordered: Ordered, train_percent: int = TRAIN_PERCENT) -> Ordered:
    """Add ``split``: train for the first ``train_percent`` of rows (rounded down), otherwise val."""
    train_count = ordered.count * train_percent // 100
    split = when(col("seq") < train_count, TRAIN).otherwise(VAL)
    return ordered.transform(lambda df: df.withColumn("split", split))


def chronological_split(
    df: DataFrame, time_col: str, key_col: str, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Split by ``time_col`` and ``key_col`` like :func:`split_ordered`, without a global sort.

    Daily counts locate the day containing the split boundary, and only that day's rows are
    numbered. ``df`` is read several times, so it should be materialized.
    """
    day = col(time_col).cast("date")
    daily_counts = dict(df.groupBy(day).count().collect())
    offset = sum(daily_counts.values()) * train_percent // 100
    for candidate_day, row_count in sorted(daily_counts.items()):
        if offset < row_count:
            numbered = number_rows(
                df.where(day == candidate_day).select(time_col, key_col),
                [time_col, key_col],
            )
            first_val = numbered.rows.where(col("seq") == offset).select(
                struct(time_col, key_col)
            )
            is_train = struct(time_col, key_col) < materialize(first_val).scalar()
            return df.withColumn("split", when(is_train, TRAIN).otherwise(VAL))
        offset -= row_count
    return df.withColumn("split", lit(TRAIN))


def stratified_split(
    df: DataFrame,
    weights: Mapping[str, int] | Mapping[int, int] = STRATIFIED_SHARES,
    seed: int = SEED,
    key_col: str = "id",
    label_col: str = "label",
    output_col: str = "split",
) -> DataFrame:
    """Assign each class's rows to splits in the exact proportions given by ``weights``.

    ``key_col`` must be unique and ``label_col`` should have low cardinality. Rows are ordered by
    the MD5 of ``"<seed>:<key>"`` and each boundary position is rounded down, so the result does not
    depend on the order or partitioning of the input.

    No class is fully sorted or shuffled: rows are assigned by comparing their sort key with the
    last key of each split. Finding those boundaries scans the keys and labels three times, so
    ``df`` should be materialized.
    """
    sort_key = _shuffle_key(key_col, seed)
    *cumulative_weights, total_weight = accumulate(weights.values())
    sort_keys = df.select(
        col(label_col).cast("string").alias("label"), sort_key.alias("ticket")
    )
    bounds = nested_literal(
        _find_split_boundaries(sort_keys, cumulative_weights, total_weight),
        "map<string, array<string>>",
    )
    class_bounds = bounds[col(label_col).cast("string")]
    *leading_splits, last_split = weights
    split_cases = [
        when(col("_ticket") <= class_bounds[i], name)
        for i, name in enumerate(leading_splits)
    ]
    return (
        df.withColumn("_ticket", sort_key)
        .withColumn(output_col, coalesce(*split_cases, lit(last_split)))
        .drop("_ticket")
    )


def _shuffle_key(key_col: str, seed: int) -> Column:
    """Build a seeded pseudorandom sort key, appending the row key to resolve hash collisions."""
    key_str = col(key_col).cast("string")
    return concat(md5(concat(lit(f"{seed}:"), key_str)), key_str)


def _find_split_boundaries(
    sort_keys: DataFrame, cumulative_weights: Sequence[int], total_weight: int
) -> dict[str, list[str | None]]:
    """Return the sort key at each split boundary per class, or ``None`` for a boundary at rank 0.

    Each cumulative weight places a boundary at rank ``n * weight // total_weight``. Counts per hash
    bucket locate the buckets containing a boundary, and only those are ranked. Keys are uniformly
    distributed, so the bucket count and bucket size are both about the square root of the row count.
    """
    prefix_length = len(f"{math.isqrt(sort_keys.count()):x}")
    bucket = concat(substring("ticket", 1, prefix_length), "label")
    class_window = Window.partitionBy("label")
    offset = F.sum("count").over(class_window.orderBy("bucket")) - col("count")
    ranks = [
        integer_divide(F.sum("count").over(class_window) * weight, total_weight)
        - offset
        for weight in cumulative_weights
    ]
    boundary_buckets = (
        sort_keys.groupBy("label", bucket.alias("bucket"))
        .count()
        .select("bucket", "count", array(*ranks).alias("ranks"))
        .where(exists("ranks", lambda rank: rank.between(1, col("count"))))
        .drop("count")
    )
    bucket_ranks = nested_literal(
        dict(boundary_buckets.collect()), "map<string, array<bigint>>"
    )[bucket]
    boundary_keys = [
        when(col("rank") == bucket_ranks[i], col("ticket")) for i in range(len(ranks))
    ]
    boundaries = (
        sort_keys.where(bucket_ranks.isNotNull())
        .withColumn(
            "rank", row_number().over(Window.partitionBy(bucket).orderBy("ticket"))
        )
        .groupBy("label")
        .agg(array(*map(F.max, boundary_keys)))
    )
    return dict(boundaries.collect())


def split_sizes(df: DataFrame) -> DataFrame:
    """Count the rows in each split."""
    return df.groupBy("split").agg(count("*").alias("n"))


def split_date_ranges(df: DataFrame, time_col: str) -> DataFrame:
    """Return the row count and date range of each split."""
    day = col(time_col).cast("date")
    return df.groupBy("split").agg(
        count("*").alias("n"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


def audit_split(
    df: DataFrame, time_col: str, split_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's training rows that fall at or after its first validation row.

    ``split_col`` holds ``"train"`` or ``"val"``; ``time_col`` may be of any orderable type.
    """
    is_train = col(split_col) == TRAIN
    is_val = col(split_col) == VAL
    val_starts = df.groupBy(*by).agg(
        F.min(when(is_val, col(time_col))).alias("first_val")
    )
    return (
        join_lookup(df, materialize(val_starts), by)
        .groupBy(*by)
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(is_val).alias("n_val"),
            F.min("first_val").alias("first_val"),
            count_if(is_train & (col(time_col) >= col("first_val"))).alias("leaked"),
        )
        .withColumn("has_leak", col("leaked") > 0)
    )

"""Lag, rolling and expanding features over preceding rows in a global ordering.

An unpartitioned window would run in a single task, and a window partitioned by vendor or weekday
in only a few. Instead, the ordered rows are split into fixed-size blocks, and each block receives
the history it needs:

* overlap rows copied from the end of the previous block, for lags and rolling statistics;
* one row of totals per group, aggregated over all prior blocks, for expanding statistics.

Every feature window is then partitioned by block. All features share one shuffle, and task size
is unaffected by data skew across groups or over time.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    lag,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from foldwise.functions.numeric import clip_to_non_negative, integer_divide
from foldwise.operators.ordering import Ordered
from foldwise.parallel import repartition_by_size

MIN_BLOCK_ROWS = 4000
# A task buffers one copy of its rows for each grouping key it sorts by.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Lag:
    """The value of ``column`` exactly ``rows`` rows earlier."""

    name: str
    column: str
    rows: int

    def expression(self) -> Column:
        return lag(self.column, self.rows).over(_block_window())


@dataclass(frozen=True)
class Rolling:
    """An aggregate of the previous ``rows`` rows; null below ``min_values`` non-null values."""

    name: str
    column: str
    statistic: Callable[[str], Column]
    rows: int
    min_values: int = 1

    def expression(self) -> Column:
        window = _block_window().rowsBetween(-self.rows, -1)
        has_min_values = F.count(self.column).over(window) >= self.min_values
        return when(has_min_values, self.statistic(self.column).over(window))


@dataclass(frozen=True)
class Expanding:
    """Mean or sample standard deviation over all prior rows with the same non-null ``by``."""

    name: str
    column: str
    by: str
    statistic: Literal["mean", "std"] = "mean"

    def summaries(self) -> dict[str, Column]:
        """Return count, sum and variance for preceding rows in the block, then for prior blocks.

        Spark recomputes a window aggregate at every reference, so each gets its own column.
        """
        window = _block_window(self.by).rowsBetween(Window.unboundedPreceding, -1)
        block_aggs = _summary_aggregates(self.column)
        prior = col(_prior_column_name(self.column))
        aggs = block_aggs | {
            f"carried_{name}": F.max(prior[name]) for name in block_aggs
        }
        return {
            f"_{name}({self.column} by {self.by})": aggs[name].over(window)
            for name in aggs
        }

    def expression(self) -> Column:
        """Compute the statistic from the columns defined by :meth:`summaries`."""
        n1, sum1, variance1, n2, sum2, variance2 = map(zeroifnull, self.summaries())
        # Merge the variances using the difference in means to avoid catastrophic cancellation.
        delta = try_divide(sum1, n1) - try_divide(sum2, n2)
        between_sum_squares = zeroifnull(try_divide(delta * delta * n1 * n2, n1 + n2))
        sum_squares = n1 * variance1 + n2 * variance2 + between_sum_squares
        statistics = {
            "mean": try_divide(sum1 + sum2, n1 + n2),
            "std": when(n1 + n2 > 1, sqrt(sum_squares / (n1 + n2 - 1))),
        }
        return when(col(self.by).isNotNull(), statistics[self.statistic])


HistoryFeature = Lag | Rolling | Expanding


def add_history(
    ordered: Ordered, features: Sequence[HistoryFeature], block_rows: int | None = None
) -> DataFrame:
    """Add one column per feature, null where history is insufficient. Aggregates ignore nulls.

    ``block_rows`` affects partitioning but not the result. It defaults to the square root of the
    row count (at least ``MIN_BLOCK_ROWS``), which bounds both rows per block and blocks per group.
    """
    expanding = [feature for feature in features if isinstance(feature, Expanding)]
    bounded = [feature for feature in features if not isinstance(feature, Expanding)]
    lookback = max((feature.rows for feature in bounded), default=0)
    block_size = max(
        lookback, block_rows or max(MIN_BLOCK_ROWS, math.isqrt(ordered.count))
    )

    block_id = integer_divide(col("seq"), block_size)
    is_overlap = col("seq") % block_size >= block_size - lookback
    target_blocks = when(is_overlap, array(block_id, block_id + 1)).otherwise(
        array(block_id)
    )
    blocks_df = ordered.rows.withColumn("_block", explode(target_blocks))
    if expanding:
        totals_df = _prior_block_totals(
            ordered.rows.withColumn("_block", block_id), expanding
        )
        blocks_df = blocks_df.unionByName(totals_df, allowMissingColumns=True)

    summaries = dict(
        item for feature in expanding for item in feature.summaries().items()
    )
    # Totals rows have a null seq and sort before the overlap rows, outside any lag or rolling frame.
    is_total = col("seq").isNull()
    return (
        repartition_by_size(blocks_df, "_block", ordered.count, ROWS_PER_TASK)
        .withColumns({feature.name: feature.expression() for feature in bounded})
        .where(is_total | (col("_block") == block_id))
        .withColumns(summaries)
        .withColumns({feature.name: feature.expression() for feature in expanding})
        .where(~is_total)
        .select(*ordered.rows.columns, *(feature.name for feature in features))
    )


def _prior_block_totals(rows: DataFrame, features: Sequence[Expanding]) -> DataFrame:
    """Compute count, sum and variance over all prior blocks for each group present in a block.

    Each totals row populates only its own grouping column. For the other grouping keys it falls
    into the null group, whose expanding features are always null.
    """
    group_keys = list(dict.fromkeys(feature.by for feature in features))
    columns = list(dict.fromkeys(feature.column for feature in features))
    stats_df = rows.groupingSets(
        [("_block", key) for key in group_keys], "_block", *group_keys
    ).agg(
        *(
            agg_expr.alias(f"_{column}_{name}")
            for column in columns
            for name, agg_expr in _summary_aggregates(column).items()
        )
    )
    group_window = Window.partitionBy(*group_keys).orderBy("_block")
    prior_window = group_window.rowsBetween(Window.unboundedPreceding, -1)

    def center_block_mean(column: str) -> Column:
        """Return the block mean minus the group's first non-null block mean."""
        mean = try_divide(f"_{column}_sum", f"_{column}_n")
        return mean - first(mean, ignorenulls=True).over(group_window)

    def merge_prior_stats(column: str) -> Column:
        n, total, variance, offset = (
            col(f"_{column}_{stat}")
            for stat in (*_summary_aggregates(column), "offset")
        )
        count = F.sum(n).over(prior_window)
        mean_offset = try_divide(F.sum(n * offset).over(prior_window), count)
        mean_square = try_divide(
            F.sum(n * (variance + offset * offset)).over(prior_window), count
        )
        return struct(
            count.alias("n"),
            F.sum(total).over(prior_window).alias("sum"),
            clip_to_non_negative(mean_square - mean_offset * mean_offset).alias(
                "variance"
            ),
        ).alias(_prior_column_name(column))

    offsets = {f"_{column}_offset": center_block_mean(column) for column in columns}
    return stats_df.withColumns(offsets).select(
        "_block", *group_keys, *map(merge_prior_stats, columns)
    )


def _summary_aggregates(column: str) -> dict[str, Column]:
    value = col(column).cast("double")
    return {"n": F.count(value), "sum": F.sum(value), "variance": var_pop(value)}


def _prior_column_name(column: str) -> str:
    return f"_earlier_{column}"


def _block_window(*group_keys: str) -> WindowSpec:
    return Window.partitionBy("_block", *group_keys).orderBy(
        col("seq").asc_nulls_first()
    )

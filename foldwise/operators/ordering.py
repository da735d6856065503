"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from foldwise.functions.constants import nested_literal
from foldwise.workspace import materialize


@dataclass(frozen=True)
class Ordered:
    """A materialized table of ``count`` rows, numbered consecutively from 0 in ``seq``.

    ``rows`` is sorted by ``seq`` both across and within partitions.
    """

    rows: DataFrame
    count: int

    def transform(self, projection: Callable[[DataFrame], DataFrame]) -> "Ordered":
        """Apply a column transformation, which must not drop, reorder or repartition rows."""
        return replace(self, rows=projection(self.rows))


def number_rows(df: DataFrame, sort_cols: Sequence[str]) -> Ordered:
    """Sort ``df`` by ``sort_cols``, which must uniquely identify a row, and number the rows.

    Spark range-partitions on the full sort key, so even a heavily skewed day or second is spread
    over many tasks. Each partition numbers its own rows, and only one count per partition is
    needed to compute the global offsets. The sorted rows are materialized first, because the range
    bounds are sampled and would differ if the sort were recomputed.
    """
    sorted_df = materialize(
        df.orderBy(*sort_cols).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, first_row_id, partition_size in partition_stats:
        offsets[partition_id] = row_count - first_row_id
        row_count += partition_size
    seq = col("_row") + get(nested_literal(offsets, "array<bigint>"), col("_range"))
    return Ordered(sorted_df.withColumn("seq", seq).drop("_range", "_row"), row_count)

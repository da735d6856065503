"""Aggregate a DataFrame into a small NumPy summary, one Arrow batch at a time."""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

Summary = TypeVar("Summary")

# Maximum number of partial summaries merged at one node of the reduction tree.
FAN_IN = 32


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Summarise each Arrow batch and tree-reduce the results; return ``None`` for empty input.

    A summary must consist of built-in containers and arrays, and must not grow with the row count.
    ``df`` should be a materialized table, or a filter or projection of one.
    """

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        remaining = iter(summaries)
        first = next(remaining, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, remaining, first))]}
            )

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            summarise(batch) for batch in batches if batch.num_rows
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(blob.as_py()) for batch in batches for blob in batch["summary"]
        )

    summaries = df.mapInArrow(summarise_partition, "summary binary")
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        summaries = summaries.repartition(n_partitions).mapInArrow(
            merge_partials, "summary binary"
        )
    partials = [pickle.loads(row.summary) for row in summaries.collect()]
    return reduce(merge, partials) if partials else None

"""Helpers for cluster utilization: concurrent Spark jobs and partition sizing."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12
MIN_ROWS_PER_FIT_TASK = 20_000
MAX_ROWS_PER_FIT_TASK = 1_000_000
MIN_ROWS_PER_TASK = 2_000


def map_concurrently(
    spark: SparkSession,
    function: Callable[[Item], Result],
    items: Iterable[Item],
    cached_rows: int = 0,
) -> list[Result]:
    """Apply ``function`` to each item in a thread pool and return the results in input order.

    An iterative fit leaves executors idle between its many short stages, so running independent
    fits concurrently improves utilization. If each call caches ``cached_rows`` rows, concurrency is
    capped to fit in cluster memory. The threads inherit the caller's job group and tags.
    """
    row_capacity = spark.sparkContext.defaultParallelism * MAX_ROWS_PER_FIT_TASK
    max_workers = max(1, min(MAX_CONCURRENT_JOBS, row_capacity // max(cached_rows, 1)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]


def choose_fit_partition_count(row_count: int) -> int:
    """Choose the partition count for training data that is scanned hundreds of times.

    MLlib seeds its random generators per partition, so the result depends only on the row count to
    keep models reproducible across clusters. Scheduling a task costs as much as processing
    thousands of rows, so partition count and size grow together, with size capped to fit in
    executor memory.
    """
    balanced_count = min(
        math.ceil(row_count / MIN_ROWS_PER_FIT_TASK),
        math.isqrt(row_count // MIN_ROWS_PER_TASK),
    )
    return max(1, balanced_count, math.ceil(row_count / MAX_ROWS_PER_FIT_TASK))


def repartition_by_size(
    df: DataFrame, key_col: str, total_size: int, size_per_task: int
) -> DataFrame:
    """Repartition by ``key_col``, targeting at most about ``size_per_task`` per partition.

    Spark sizes tasks by compressed input bytes. That is too coarse for a stage that explodes its
    rows or sorts them several times, so the partition count is set explicitly for large inputs.
    """
    if total_size <= size_per_task:
        return df.repartition(key_col)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * math.ceil(total_size / (cores * size_per_task)), key_col
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan with too few splits so expensive per-row work uses every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df

"""Match a query set of any size against a large table, one size-limited block at a time."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct, to_json, xxhash64

from foldwise.workspace import new_scratch_path, materialize_parquet


def iter_query_blocks(
    queries: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect ``queries`` to the driver one block at a time.

    Block sizes are computed from ``row_bytes`` before collecting; only a single-row block can
    exceed ``block_bytes``. Queries are deduplicated, and empty input yields one empty block.
    """
    deduped = materialize_parquet(queries.distinct(), "queries")
    total_bytes = deduped.agg(F.sum(row_bytes)).first()[0] or 0
    num_buckets = max(1, math.ceil(total_bytes / block_bytes))
    while True:
        bucket = pmod(xxhash64(to_json(struct(*deduped.columns))), lit(num_buckets))
        block_stats = (
            deduped.groupBy(bucket).agg(F.sum(row_bytes), count("*")).collect()
        )
        if all(
            size <= block_bytes or row_count == 1 for _, size, row_count in block_stats
        ):
            break
        num_buckets = math.ceil(num_buckets * 1.25)
    for bucket_id in sorted(row[0] for row in block_stats) or [0]:
        yield deduped.where(bucket == bucket_id).toArrow()


def search_in_blocks(
    queries: DataFrame,
    row_bytes: Column,
    block_bytes: int,
    search: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Broadcast each block from :func:`iter_query_blocks`, run ``search``, and union the results.

    Each block's result is written before the next block is collected, so only one block is in
    memory at a time and completed results survive executor loss.
    """
    spark = queries.sparkSession
    output_path = new_scratch_path(spark, "matches")
    for block in iter_query_blocks(queries, row_bytes, block_bytes):
        broadcast_block = spark.sparkContext.broadcast(block)
        matches = search(broadcast_block)
        matches.write.parquet(output_path, mode="append")
        broadcast_block.destroy()
    return spark.read.schema(matches.schema).parquet(output_path)

"""Training rows packed into NumPy blocks, for iterative fits that make hundreds of passes.

The blocks are stored in an RDD to avoid query planning and row conversion on every pass.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from foldwise.models.batches import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of cached versions of the blocks in one lineage chain.
MAX_LINEAGE = 10
# Blocks are already pickled. PySpark's default level would decompress them on every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# A worker tracking more objects than this has imported libraries since its last gc.freeze().
MAX_TRACKED_OBJECTS = 20_000
# Just under glibc's maximum dynamic mmap threshold, which sets how much free memory it retains.
SCRATCH_BYTES = 31 << 20


def choose_task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return the tasks per pass: a multiple of the cluster's cores, or fewer for a small table."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(row_count // min_rows, cores * math.ceil(row_count / (cores * max_rows)))
    )


def pack_blocks(
    df: DataFrame,
    row_hash: Column,
    blocks: int,
    num_tasks: int,
    pack: Callable[[pa.Table], object],
) -> RDD:
    """Bucket rows into ``blocks`` by ``row_hash``, pack each, and repartition to ``num_tasks``."""

    def serialize_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {"_block": table["_block"][:1], "arrays": [pickle.dumps(pack(table))]}
        )

    return (
        df.withColumn("_block", pmod(row_hash, lit(blocks)).cast("int"))
        .repartitionById(blocks, "_block")
        .groupBy("_block")
        .applyInArrow(serialize_block, "_block int, arrays binary")
        .repartitionById(num_tasks, "_block")
        .rdd.map(lambda row: pickle.loads(row.arrays))
    )


class RunningBlocks:
    """Blocks updated by each training step, such as the residuals after each boosted tree.

    They are re-cached after ``every`` steps, so a pass replays only the steps since then. All steps
    are periodically replayed from ``start`` to limit the lineage needed to recompute a lost block.
    """

    def __init__(
        self, start: RDD, apply_steps: Callable[[RDD, Sequence], RDD], every: int
    ) -> None:
        self._start = start
        self._advance = apply_steps
        self._every = every
        self._cached = None
        self._steps = 0
        self._versions = 0

    def __enter__(self) -> "RunningBlocks":
        return self

    def __exit__(self, *_: object) -> None:
        self._move_on(None)

    def after(self, steps: Sequence) -> RDD:
        """Return the blocks after applying ``steps``, which must extend the previous call's."""
        return self._advance(*self.stored(steps))

    def stored(self, steps: Sequence) -> tuple[RDD, Sequence]:
        """Refresh the cache if due, and return the cached blocks and the steps not yet applied."""
        if self._cached is None or len(steps) - self._steps >= self._every:
            reset_lineage = self._versions % MAX_LINEAGE == 0
            source, num_applied = (
                (self._start, 0) if reset_lineage else (self._cached, self._steps)
            )
            latest = self._advance(source, steps[num_applied:]).persist(
                BLOCK_STORAGE_LEVEL
            )
            latest.count()
            self._move_on(latest)
            self._steps, self._versions = len(steps), self._versions + 1
        return self._cached.mapPartitions(_freeze_worker_gc), steps[self._steps :]

    def _move_on(self, latest: RDD | None) -> None:
        if self._cached is not None:
            self._cached.unpersist()
        self._cached = latest


def _freeze_worker_gc(blocks: Iterable) -> Iterable:
    """Exclude the worker's imported libraries from the garbage collection run after each task.

    Scanning them takes about as long as a short pass and delays the next one.
    """
    if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
        _retain_scratch_memory()
    return blocks


def _retain_scratch_memory() -> None:
    """Allocate and free a large buffer so temporary arrays reuse memory without page faults.

    The allocator retains free memory up to twice the size of the largest buffer freed so far.
    """
    bytes(SCRATCH_BYTES)

"""Shared utilities for streaming jobs: file sources, checkpointing and triggers.

The jobs use no watermark because late rows must always be processed. State therefore grows with
the number of distinct ids, so it is stored on disk in RocksDB across the shuffle partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldwise.sources.files import is_file
from foldwise.sources.schemas import TABLES
from foldwise.sources.tables import table_path
from foldwise.workspace import is_local

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the changelog for each micro-batch, and avoid a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Cap the files per micro-batch to limit reprocessing after a failure on a large backlog.
FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at ``path`` using the schema declared for ``table_name``."""
    if is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir`` as a stream."""
    return read_stream(spark, table_path(data_dir, table_name), table_name)


def deduplicate_within_batches(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by ``keys`` ahead of a stateful ``dropDuplicates``.

    In a streaming query, Spark shuffles every duplicate to the task that owns its key. This step
    limits skew by reducing a hot key to one row per batch of a few thousand.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch.select(keys).to_pandas().duplicated()
            yield batch.filter(pa.array(~is_duplicate))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_by_id(stream_df: DataFrame) -> DataFrame:
    """Keep the first row for each ``id`` across micro-batches and restarts."""
    return deduplicate_within_batches(stream_df, ["id"]).dropDuplicates(["id"])


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``output_dir`` if one exists.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available files and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_store_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/checkpoint"
        )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply any ``STATE_SETTINGS`` not set on the session to queries started in this context."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each partition opens its own state stores, so the default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

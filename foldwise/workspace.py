"""Persist intermediate results in a shared checkpoint directory so they survive executor loss."""

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from foldwise.sources.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure checkpoints go there.

    A session without the setting gets a new folder in its warehouse, which all executors share
    too. That folder lasts as long as the application.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or sc.getCheckpointDir()
            or _new_warehouse_folder(spark)
        )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitions and the row order within them."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(
    df: DataFrame, name: str, partition: str | None = None
) -> DataFrame:
    """Write ``df`` to the checkpoint directory as Parquet and read it back.

    Unlike a checkpoint, the result is compact and supports column pruning and predicate pushdown,
    but it preserves neither Spark's partitioning nor the row order. Pass a low-cardinality column
    as ``partition`` to partition the output files by that column.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path, partitionBy=partition)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df if partition is None else materialized_df.select(*df.columns)


class RollingTable:
    """Scratch table for iterative state. Retains only the latest version and deletes it on exit."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = name
        self._path = None

    def __enter__(self) -> "RollingTable":
        return self

    def __exit__(self, *_: object) -> None:
        self._move_on(None)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version and read it back. It may depend on the previous one."""
        path = new_scratch_path(self._spark, self._name)
        df.write.parquet(path)
        self._move_on(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _move_on(self, new_path: str | None) -> None:
        if self._path is not None:
            file_system, old_path = hadoop_path(self._spark, self._path)
            file_system.delete(old_path, True)
        self._path = new_path


def _new_warehouse_folder(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    file_system, path = hadoop_path(
        spark, f"{warehouse_dir}/foldwise-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()

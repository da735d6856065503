"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit


def write_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], path: str
) -> None:
    """Write a small set of records, such as model settings, as JSON Lines."""
    json_lines = "\n".join(json.dumps(record, default=str) for record in records)
    df = spark.range(1 if records else 0, numPartitions=1)
    df.select(lit(json_lines).alias("value")).write.text(path)


def read_records(spark: SparkSession, path: str) -> list[dict[str, Any]]:
    """Read the JSON Lines records written by :func:`write_records`."""
    return [json.loads(row.value) for row in spark.read.text(path).collect()]


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path) and file_system.getFileStatus(jvm_path).isFile()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.createNewFile(jvm_path)


def list_children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted paths in a directory, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        entry.getPath().toString() for entry in file_system.listStatus(jvm_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toASCIIString()

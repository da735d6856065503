"""Write a corpus as a single stream of bit-packed token ids, and read it back.

The output directory contains the ``shards`` (see :mod:`foldwise.llm.token_shard`) and a Parquet
``manifest``. Each task attempt writes to unique file names, and the manifest, which is written
last, lists only files from committed attempts. A lost executor can therefore leave an orphan file
behind, but cannot corrupt the stream. The directory may be on any file system that both Spark and
PyArrow can access.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwise.llm.arrays import binary_array, iter_chunk_bounds, split_text_batches
from foldwise.llm.corpus import prepare_texts
from foldwise.llm.token_shard import ShardReader, ShardWriter, id_bits
from foldwise.llm.tokenizer import SharedTokenizer
from foldwise.sources.files import exists, qualify_path

SHARD_TOKENS = 1 << 28
TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, in ascending ``doc_id`` order.

    Token ids use the minimum bit width for the vocabulary. Documents are range-partitioned by
    ``doc_id``. Each task encodes and writes one partition, starting a new shard once the current
    one reaches ``shard_tokens`` tokens. No document is split across shards. ``output_dir`` must
    not already exist.

    A null or empty text is written as just ``eos_id``; an empty table produces an empty manifest.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored
    (see :mod:`foldwise.llm.corpus`).
    """
    spark = docs.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    shards_uri = qualify_path(spark, f"{output_dir}/shards")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        text_batches = split_text_batches(batches)
        for first_batch in text_batches:
            encoder = tokenizer.encoder
            file_name = f"{first_batch['doc_id'][0]}-{uuid.uuid4().hex}.tokens"
            file_system.create_dir(shards_dir)
            with file_system.open_output_stream(f"{shards_dir}/{file_name}") as file:
                writer = ShardWriter(
                    file, id_bits(max(encoder.vocabulary_size, eos_id + 1))
                )
                for batch in chain([first_batch], text_batches):
                    offsets, token_ids = encoder.encode(batch["text"], eos_id)
                    writer.append(
                        batch["doc_id"].to_numpy(), np.diff(offsets), token_ids
                    )
                    if writer.n_tokens >= shard_tokens:
                        break
                doc_ids = writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "n_tokens": [writer.n_tokens],
                }
            )

    shards = (
        prepare_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            write_partition,
            "file string, first_doc_id long, last_doc_id long, n_tokens long",
        )
    )
    # An unpartitioned window is safe here: there is only one row per file.
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    shards.withColumn("start", running_total - col("n_tokens")).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the full stream. ``token_ids`` is binary:
    little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    shards_uri = qualify_path(spark, f"{input_dir}/shards")

    def read_shard(reader: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
        for start, end in iter_chunk_bounds(reader.doc_starts, TOKENS_PER_READ):
            offsets = reader.doc_starts[start : end + 1]
            token_ids = binary_array(
                offsets - offsets[0], reader.read(offsets[0], offsets[-1])
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[start:end],
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": token_ids,
                }
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{shards_dir}/{entry['file']}") as file:
                yield from read_shard(ShardReader(file), entry["start"])

    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    return manifest.repartitionByRange(max(1, manifest.count()), "start").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )

"""Pack tokenized documents into training sequences using bounded-space online best-fit."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldwise.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_text_batches,
)
from foldwise.llm.corpus import prepare_texts
from foldwise.llm.tokenizer import SharedTokenizer

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 1024
DOCS_PER_STREAM = 4096


class OnlineBestFit:
    """An online bin packer that assigns each piece to the open bin with the tightest fit.

    At most ``max_open_bins`` bins stay open; at the limit, opening another closes the fullest. A
    bitset tracks free space: bit ``n`` is set if an open bin has ``n`` free slots. The best fit is
    the lowest set bit at or above the piece's length, and the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self.bins = 0
        self._capacity = capacity
        self._may_open = max_open_bins
        self._free_spaces = 0
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the offset within that bin."""
        if self._free_spaces >> length:
            bin_id, free_space = self._take(at_least=length)
        else:
            bin_id, free_space = self.bins, self._capacity
            self.bins += 1
        if free_space > length:
            if not self._may_open:
                self._take(at_least=0)
            self._may_open -= 1
            self._bins_by_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, at_least: int) -> tuple[int, int]:
        """Pop the fullest open bin with free space >= ``at_least``; return its id and free space."""
        candidate_bits = self._free_spaces >> at_least
        free_space = at_least + (candidate_bits & -candidate_bits).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._free_spaces ^= 1 << free_space
        self._may_open += 1
        return bin_id, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    max_open_bins: int = MAX_OPEN_BINS,
    docs_per_stream: int = DOCS_PER_STREAM,
    payload: Callable[[Column], Column] = lambda token_ids: token_ids,
) -> DataFrame:
    """Pack documents, each terminated by ``eos_id``, into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (within the document), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset`` (within
    the sequence). ``payload`` can transform ``token_ids`` into another column before the shuffle.

    Only documents longer than a sequence are split. The first piece holds the remainder and each
    later piece fills a sequence. Pieces are hash-partitioned into independent streams, roughly one
    per ``docs_per_stream`` documents, so duplicates and very long documents do not cause skew and
    the result is independent of input partitioning and cluster configuration. Ties in length are
    broken by ``doc_id``.

    A null or empty text yields a piece containing only ``eos_id``. Rows with a null id are dropped,
    duplicate ids are packed once, and other columns are ignored (see :mod:`foldwise.llm.corpus`).
    """
    if capacity < 1 or max_open_bins < 1:
        raise ValueError("Packing needs room for a token and at least one open bin")
    n_streams = max(1, math.ceil(docs.count() / docs_per_stream))
    pieces = _tokenize_and_split(
        prepare_texts(docs),
        SharedTokenizer(docs.sparkSession, tokenizer_path),
        eos_id,
        capacity,
    )
    pieces_with_payload = pieces.select(
        "doc_id", "piece", "start", "length", payload(col("token_ids"))
    )
    return _assign_bins(pieces_with_payload, n_streams, capacity, max_open_bins)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens`` and ``token_ids``.

    ``doc_ids`` and ``offsets`` list each sequence's pieces, for cross-document attention masking.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    corpus: DataFrame, tokenizer: SharedTokenizer, eos_id: int, capacity: int
) -> DataFrame:
    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            offsets, token_ids = tokenizer.encoder.encode(batch["text"], eos_id)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            doc_indices = parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": binary_array(lengths_to_offsets(lengths), token_ids),
                }
            )

    return corpus.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _assign_bins(
    pieces: DataFrame, n_streams: int, capacity: int, max_open_bins: int
) -> DataFrame:
    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            stream_ids = batch["stream"].to_numpy()
            assignments = np.empty((2, len(batch)), np.int64)
            for i, (stream_id, length) in enumerate(
                zip(stream_ids.tolist(), batch["length"].to_pylist())
            ):
                if stream_id != current_stream:
                    current_stream = stream_id
                    packer = OnlineBestFit(capacity, max_open_bins)
                assignments[:, i] = packer.place(length)
            yield (
                batch.drop_columns(["stream"])
                .append_column(
                    "sequence_id", pa.array(assignments[0] * n_streams + stream_ids)
                )
                .append_column("offset", pa.array(assignments[1]))
            )

    # Process pieces in groups ("wave") of at most max_open_bins, sorted by descending length,
    # so that short pieces fill the space left by longer ones in the same group.
    piece_hash = xxhash64("doc_id", "piece")
    row_number = F.row_number().over(
        Window.partitionBy("stream").orderBy(piece_hash, "doc_id", "piece")
    )
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.withColumn("stream", pmod(piece_hash, lit(n_streams)))
        .withColumn("wave", floor((row_number - 1) / max_open_bins))
        .sortWithinPartitions("stream", "wave", desc("length"), "doc_id", "piece")
        .drop("wave")
        .mapInArrow(pack_partition, schema.toNullable())
    )

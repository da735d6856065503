"""Cross-document substring deduplication using Rabin-Karp rolling hashes.

The corpus has one window per word, far too many to store as individual Spark rows. Windows are
hash-partitioned into buckets of about a million and shuffled in compressed blocks, one per batch
and target. To keep blocks large, each batch is split across at most ``fan_out`` targets; higher
bucket counts use additional shuffle stages, as in a radix sort. Identical windows are reduced to
their first occurrence before each shuffle, so a passage found in every document does not become a
hot key. Duplicate windows are routed back through the same stages, bucketed by document.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from foldwise.llm.arrays import (
    group_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    split_text_batches,
)
from foldwise.llm.corpus import prepare_texts
from foldwise.llm.spans import SPANS_TYPE, count_covered_words, remove_spans
from foldwise.llm.words import WordBatch, split_words

WINDOW_WORDS = 13
TEXT_BYTES_PER_BUCKET = 6 << 20
FAN_OUT = 512

# Odd bases for two polynomial hashes modulo 2**64. One identifies windows within a bucket and
# the other selects the bucket, so the effective hash width grows with the corpus.
WINDOW_HASH_BASE = 0x9E3779B97F4A7C15
BUCKET_HASH_BASE = 0xC2B2AE3D27D4EB4F

WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("bucket", "<u4")]
)

# A `block` holds confirmed duplicates if `repeats` is true, otherwise candidate first occurrences.
BLOCK_SCHEMA = "target long, repeats boolean, block binary"
ARROW_BLOCK_SCHEMA = pa.schema(
    {"target": pa.int64(), "repeats": pa.bool_(), "block": pa.binary()}
)


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words``, ``n_removed`` and ``spans``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``window`` consecutive words that also occur in a document with a smaller id; repeats
    within the earliest such document are kept. Windows are matched on the original input, and
    duplicates are merged into maximal spans. With the default bucket size, the per-window hash
    collision probability is below 1e-13 at any corpus size. Neither the bucket size nor
    ``fan_out`` affects the result.

    Texts shorter than a window are unchanged, and null texts become empty strings. Rows with a null
    id are dropped, rows are deduplicated by id, and other columns are ignored (see
    :mod:`foldwise.llm.corpus`).
    """
    if window < 1 or fan_out < 2:
        raise ValueError("A window needs a word, and a shuffle two targets")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    route = _Route.to(max(1, math.ceil(total_bytes / text_bytes_per_bucket)), fan_out)

    corpus = prepare_texts(docs)
    # A window's routing depends on its batch. Sort so that batches are the same on task retry.
    blocks = corpus.sortWithinPartitions("doc_id").mapInArrow(
        partial(_scan, window, route), BLOCK_SCHEMA
    )
    for stage in range(len(route.strides)):
        blocks = blocks.groupBy("target").applyInArrow(
            _make_deduplicator(route, stage), BLOCK_SCHEMA
        )
    for stage in range(len(route.strides) - 1):
        blocks = blocks.groupBy("target").applyInArrow(
            _make_forwarder(route, stage), BLOCK_SCHEMA
        )
    repeats = blocks.groupBy("target").applyInArrow(
        _group_by_document, "doc_id long, starts array<int>"
    )
    docs_with_spans = corpus.join(repeats, "doc_id", "left").mapInArrow(
        partial(_build_duplicate_spans, window),
        f"doc_id long, text string, n_words long, spans {SPANS_TYPE}",
    )
    return docs_with_spans.select(
        "doc_id",
        remove_spans(col("text"), col("spans")).alias("text"),
        "n_words",
        count_covered_words(col("spans")).alias("n_removed"),
        "spans",
    )


def rolling_hashes(symbols: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of every ``window`` consecutive symbols, in O(1) per window."""
    num_windows = len(symbols) - window + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * inverse_powers, out=prefix_sums[1:])
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    return (prefix_sums[window:] - prefix_sums[:num_windows]) * powers[window - 1 :]


@dataclass(frozen=True)
class _Route:
    """Multi-stage shuffle plan. A stage with stride n routes windows to ranges of n buckets."""

    buckets: int
    strides: tuple[int, ...]

    @classmethod
    def to(cls, buckets: int, fan_out: int) -> "_Route":
        strides = (1,)
        while strides[0] * fan_out < buckets:
            strides = (strides[0] * fan_out, *strides)
        return cls(buckets, strides)

    def send(
        self, windows: np.ndarray, stage: int, salt: int, repeats: bool = False
    ) -> pa.Table:
        """Encode one block per bucket range; ``salt`` selects the target within the range."""
        stride = self.strides[stage]
        range_ids, windows["bucket"] = np.divmod(windows["bucket"], stride)
        sorted_keys = np.sort(
            range_ids.astype(np.int64) << 32 | np.arange(len(windows))
        )
        range_ids, windows = sorted_keys >> 32, windows.take(sorted_keys & 0xFFFFFFFF)
        offsets = group_offsets(range_ids)
        blocks = [
            _encode_windows(windows[start:end]) for start, end in pairwise(offsets)
        ]
        targets = range_ids[offsets[:-1]] * stride + salt % stride
        return pa.table(
            [targets, [repeats] * len(blocks), blocks], schema=ARROW_BLOCK_SCHEMA
        )

    def forward(
        self, windows: np.ndarray, stage: int, target: int, repeats: bool
    ) -> pa.Table:
        """Route windows from ``target`` to the next stage; block bucket ids are range-relative."""
        windows["bucket"] += target - target % self.strides[stage]
        return self.send(windows, stage + 1, target, repeats)

    def send_home(self, repeats: np.ndarray, salt: int) -> pa.Table:
        """Re-bucket duplicate windows by document id and route them to the first stage."""
        repeats = repeats[np.lexsort((repeats["start"], repeats["doc_id"]))]
        repeats["hash"], repeats["bucket"] = (
            0,
            _hash32(repeats["doc_id"]) % self.buckets,
        )
        return self.send(repeats, 0, salt, repeats=True)


def _window_starts(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's row index and starting word position within the batch."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    return parent_indices(window_counts), concat_ranges(
        words.offsets[:-1], window_counts
    )


def _scan(
    window: int, route: _Route, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        row_indices, positions = _window_starts(words, window)
        word_hashes = words.hashes()
        windows = np.empty(len(positions), WINDOW_DTYPE)
        windows["hash"] = rolling_hashes(word_hashes, window, WINDOW_HASH_BASE)[
            positions
        ]
        bucket_hashes = rolling_hashes(word_hashes, window, BUCKET_HASH_BASE)[positions]
        windows["bucket"] = (bucket_hashes >> 32) % route.buckets
        windows["doc_id"], windows["start"] = (
            doc_ids[row_indices],
            positions - words.offsets[row_indices],
        )
        first_occurrences, repeats = _deduplicate_windows(windows)
        salt = int(_hash32(doc_ids[:1])[0])
        yield from route.send(first_occurrences, 0, salt).to_batches()
        yield from route.send_home(repeats, salt).to_batches()


def _make_deduplicator(route: _Route, stage: int) -> Callable[[pa.Table], pa.Table]:
    """Build a grouped-map function that deduplicates windows and forwards unresolved ones."""

    def deduplicate(rows: pa.Table) -> pa.Table:
        target = rows["target"][0].as_py()
        first_occurrences, repeats = _deduplicate_windows(
            _decode_blocks(rows.filter(pc.invert(rows["repeats"])))
        )
        outputs = [
            rows.filter(rows["repeats"]).cast(ARROW_BLOCK_SCHEMA),
            route.send_home(repeats, target),
        ]
        if stage + 1 < len(route.strides):
            outputs.append(
                route.forward(first_occurrences, stage, target, repeats=False)
            )
        return pa.concat_tables(outputs)

    return deduplicate


def _make_forwarder(route: _Route, stage: int) -> Callable[[pa.Table], pa.Table]:
    """Build a grouped-map function that forwards duplicates towards their documents' buckets."""
    return lambda rows: route.forward(
        _decode_blocks(rows), stage, rows["target"][0].as_py(), repeats=True
    )


def _group_by_document(rows: pa.Table) -> pa.Table:
    repeats = _decode_blocks(rows)
    repeats = repeats[np.argsort(repeats["doc_id"])]
    offsets = group_offsets(repeats["doc_id"])
    starts = list_array(offsets, repeats["start"].copy())
    return pa.table({"doc_id": repeats["doc_id"][offsets[:-1]], "starts": starts})


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each window, and all occurrences in later documents."""
    order = np.argsort(windows["hash"] ^ windows["bucket"])
    hashes = windows["hash"][order]
    buckets = windows["bucket"][order]
    matches_next = (hashes[1:] == hashes[:-1]) & (buckets[1:] == buckets[:-1])
    if not matches_next.any():
        return windows, windows[:0]
    matches_prev = np.append(False, matches_next)
    is_duplicated = matches_prev | np.append(matches_next, False)
    dup_indices = order[is_duplicated]
    group_starts = np.flatnonzero(~matches_prev[is_duplicated])
    doc_ids = windows["doc_id"][dup_indices]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, group_starts),
        np.diff(group_starts, append=len(dup_indices)),
    )
    is_first = np.ones(len(windows), bool)
    is_first[dup_indices] = False
    # Break ties within a document by start offset, so the result does not depend on input order.
    starts = np.where(
        doc_ids == min_doc_ids, windows["start"][dup_indices], np.iinfo(np.int32).max
    )
    first_keys = np.minimum.reduceat(
        starts.astype(np.int64) << 32 | dup_indices, group_starts
    )
    is_first[first_keys & 0xFFFFFFFF] = True
    return windows[is_first], windows[dup_indices[doc_ids > min_doc_ids]]


def _decode_blocks(rows: pa.Table) -> np.ndarray:
    blocks = (_decode_windows(block.as_buffer()) for block in rows["block"])
    return np.concatenate([np.empty(0, WINDOW_DTYPE), *blocks])


def _encode_windows(windows: np.ndarray) -> bytes:
    """Compress windows with zstd, delta-encoding ids and byte-shuffling to improve the ratio."""
    windows["doc_id"] = np.diff(windows["doc_id"], prepend=0)
    byte_planes = (
        windows.view(np.uint8).reshape(len(windows), WINDOW_DTYPE.itemsize).T.tobytes()
    )
    return len(windows).to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decode_windows(block: pa.Buffer) -> np.ndarray:
    num_windows = int.from_bytes(block[:4].to_pybytes(), "little")
    byte_planes = np.frombuffer(
        pa.decompress(block[4:], num_windows * WINDOW_DTYPE.itemsize, "zstd"), np.uint8
    )
    windows = (
        byte_planes.reshape(WINDOW_DTYPE.itemsize, num_windows)
        .T.copy()
        .view(WINDOW_DTYPE)
        .ravel()
    )
    windows["doc_id"] = np.cumsum(windows["doc_id"])
    return windows


def _hash32(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 32-bit values."""
    return (values.astype(np.uint64) * np.uint64(WINDOW_HASH_BASE) >> 32).astype(
        np.int64
    )


def _build_duplicate_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find all occurrences of each document's duplicate windows and merge them into spans."""
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        flagged_starts = batch["starts"]
        flagged_rows = parent_indices(
            flagged_starts.value_lengths().fill_null(0).to_numpy()
        )
        flagged_positions = (
            words.offsets[flagged_rows] + flagged_starts.flatten().to_numpy()
        )
        row_indices, positions = _window_starts(words, window)
        keys = rolling_hashes(words.hashes(), window, WINDOW_HASH_BASE)
        keys[positions] += row_indices.astype(np.uint64) * np.uint64(BUCKET_HASH_BASE)
        is_repeat = pc.is_in(
            pa.array(keys[positions]), pa.array(keys[flagged_positions])
        )
        starts = positions[is_repeat.to_numpy(zero_copy_only=False)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": batch["text"],
                "n_words": words.counts,
                "spans": words.spans(starts, starts + window),
            }
        )

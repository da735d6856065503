"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

import string
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from foldwise.llm.arrays import (
    binary_array,
    byte_buffers,
    list_array,
    lengths_to_offsets,
    find_runs,
)

# Separator sets. All are ASCII, so a split never falls inside a multibyte character.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch; the words of text ``i`` start at ``offsets[i]``.

    ``start_bytes`` and ``end_bytes`` hold the words' byte offsets within the batch, and
    ``text_bytes`` holds the texts' byte offsets.
    """

    values: pa.Array
    offsets: np.ndarray
    start_bytes: np.ndarray
    end_bytes: np.ndarray
    text_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        encoded = self.values.dictionary_encode()
        return xxh64(encoded.dictionary, seed)[encoded.indices.to_numpy()]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Merge half-open ranges of batch-level word indices into maximal spans for each text."""
        size = len(self.values) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        span_starts, span_ends = find_runs(coverage[:-1] > 0, self.offsets)
        text_idx = np.searchsorted(self.offsets, span_starts, "right") - 1
        fields = {
            "start_word": span_starts - self.offsets[text_idx],
            "end_word": span_ends - self.offsets[text_idx],
            "start_byte": self.start_bytes[span_starts] - self.text_bytes[text_idx],
            "end_byte": self.end_bytes[span_ends - 1] - self.text_bytes[text_idx],
        }
        columns = [pa.array(values, pa.int32()) for values in fields.values()]
        spans = pa.StructArray.from_arrays(columns, list(fields))
        return list_array(np.searchsorted(span_starts, self.offsets), spans)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> WordBatch:
    """Split texts on runs of separators. ``lower`` lowercases ASCII letters only."""
    text_offsets, data = byte_buffers(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = raw.translate(bytes(code not in separators for code in range(256)))
    starts, ends = find_runs(np.frombuffer(in_word, bool), text_offsets)
    word_data = np.frombuffer(raw.translate(None, separators), np.uint8)
    values = binary_array(lengths_to_offsets(ends - starts), word_data)
    return WordBatch(
        values, np.searchsorted(starts, text_offsets), starts, ends, text_offsets
    )


def xxh64(values: pa.Array, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each byte string."""
    digests = map(
        xxhash.xxh64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(digests, np.uint64, len(values))

"""Shard file format for bit-packed token ids. Reading needs NumPy and PyArrow, but no Spark session.

All integers are little-endian, and all except token ids are 64-bit. A shard contains, in order:

* data blocks: byte-aligned, with ``bits`` bits per token id, least significant bit first;
* block index: the blocks' token offsets, then their byte offsets, each with a final end offset;
* document index: the document ids, then their token offsets with a final end offset;
* footer: ``bits``, the block count, the document count, and the eight bytes of ``MAGIC``.
"""

import struct

import numpy as np
import pyarrow as pa

from foldwise.llm.arrays import lengths_to_offsets

MAGIC = b"FWTOKS01"
FOOTER_FORMAT = "<3q8s"
BLOCK_IDS = 1 << 16
# These widths match native integer types, so no bit packing is needed.
NATIVE_BIT_WIDTHS = (8, 16, 32)


def id_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width that fits every token id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Pack token ids into ``bit_width`` bits each (at most 32)."""
    if len(token_ids) and int(token_ids.max()) >> bit_width:
        raise ValueError(f"The id {token_ids.max()} does not fit into {bit_width} bits")
    if bit_width in NATIVE_BIT_WIDTHS:
        return token_ids.astype(f"<u{bit_width // 8}").tobytes()
    # Eight ids fill exactly `bit_width` bytes, so each lane has the same bit offset in every group.
    lanes = np.pad(token_ids, (0, -len(token_ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bit_width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = (lanes[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte_idx in range((shift + bit_width + 7) // 8):
            packed[:, byte_offset + byte_idx] |= shifted[:, byte_idx]
    return packed.tobytes()[: (len(token_ids) * bit_width + 7) // 8]


def unpack_ids(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` token ids from the output of :func:`pack_ids`."""
    if bit_width in NATIVE_BIT_WIDTHS:
        return np.frombuffer(data, f"<u{bit_width // 8}", count).astype("<u4")
    n_groups = (count + 7) // 8
    padded = data + bytes(bit_width + 8)
    lanes = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(n_groups, "<u8", padded, byte_offset, (bit_width,))
        lanes[:, lane] = (words >> shift) & ((1 << bit_width) - 1)
    return lanes.ravel()[:count]


class ShardWriter:
    """Appends documents to an open file; call :meth:`finish` to finalize the shard."""

    def __init__(self, file: pa.NativeFile, bit_width: int) -> None:
        self.n_tokens = 0
        self._file, self._bits = file, bit_width
        self._block_ids = []
        self._block_bytes = []
        self._doc_ids = []
        self._lengths = []

    def append(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        for start in range(0, len(token_ids), BLOCK_IDS):
            block = token_ids[start : start + BLOCK_IDS]
            self._block_ids.append(len(block))
            self._block_bytes.append(self._file.write(pack_ids(block, self._bits)))
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> np.ndarray:
        """Write the indexes and footer, and return the shard's document ids."""
        doc_ids = np.concatenate(self._doc_ids)
        doc_starts = lengths_to_offsets(np.concatenate(self._lengths))
        for table in (
            lengths_to_offsets(self._block_ids),
            lengths_to_offsets(self._block_bytes),
            doc_ids,
            doc_starts,
        ):
            self._file.write(table.astype("<i8").tobytes())
        self._file.write(
            struct.pack(
                FOOTER_FORMAT, self._bits, len(self._block_ids), len(doc_ids), MAGIC
            )
        )
        return doc_ids


class ShardReader:
    """Random-access shard reader. Document ``doc_ids[i]`` starts at token ``doc_starts[i]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_size = struct.calcsize(FOOTER_FORMAT)
        footer_offset = file.size() - footer_size
        footer = file.read_at(footer_size, footer_offset) if footer_offset >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("The file is not a complete token shard")
        self.bits, n_blocks, n_docs, _ = struct.unpack(FOOTER_FORMAT, footer)
        table_ends = np.cumsum(
            [n_blocks + 1, n_blocks + 1, n_docs, n_docs + 1]
        ).tolist()
        tables = np.frombuffer(
            file.read_at(8 * table_ends[-1], footer_offset - 8 * table_ends[-1]), "<i8"
        )
        self._starts, self._offsets, self.doc_ids, self.doc_starts = np.split(
            tables, table_ends[:-1]
        )
        self._file = file

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``, fetching only the required bytes."""
        if not 0 <= start <= end <= self._starts[-1]:
            raise IndexError(f"The shard has no ids from {start} to {end}")
        parts = [np.empty(0, "<u4")]
        while start < end:
            block_idx = np.searchsorted(self._starts, start, "right") - 1
            stop = min(end, self._starts[block_idx + 1])
            group_idx, n_skipped = divmod(int(start - self._starts[block_idx]), 8)
            count = int(stop - start) + n_skipped
            byte_offset = int(self._offsets[block_idx]) + group_idx * self.bits
            data = self._file.read_at((count * self.bits + 7) // 8, byte_offset)
            parts.append(unpack_ids(data, self.bits, count)[n_skipped:])
            start = stop
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document."""
        doc_idx = np.searchsorted(self.doc_ids, doc_id)
        if doc_idx == len(self.doc_ids) or self.doc_ids[doc_idx] != doc_id:
            raise KeyError(doc_id)
        return self.read(self.doc_starts[doc_idx], self.doc_starts[doc_idx + 1])

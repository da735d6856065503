"""Tokenize batches of texts with the ``tokenizers`` library.

Most tokenizers never merge across a word boundary. For these, texts are split into chunks at word
boundaries and deduplicated, so the library encodes each distinct chunk once and still determines
every token id. All other tokenizers receive whole texts.
"""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from foldwise.llm.arrays import binary_array, byte_buffers, list_array

MAX_DEFINITION_BYTES = 128 << 20
MEMO_BYTES = 40 << 20
CHUNKS_PER_CALL = 512

# Placeholder pre-token for any special token. Regular pre-tokens are never empty.
SPECIAL = ""
# Delimiter for encoding many chunks in one call. It spans a word boundary, so no chunk contains it.
CHUNK_END = "\x7f "

# Split pattern used by lowercasing tokenizers with end-of-word markers. It drops all whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that process each side of a word boundary independently.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# A word ends between two bytes that share a flag: 1 for a visible character followed by a space or
# newline, 2 for a letter or digit followed by punctuation.
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_FLAGS_BEFORE = bytes(
    (code > ord(" ")) + 2 * (code in _ALPHANUMERIC) for code in range(256)
)
_FLAGS_AFTER = bytes(
    (code in b" \n") + 2 * (code in b".,;:!?#$%&*") for code in range(256)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = sorted(
    {chr(c).encode()[-2] for c in range(0x80, 0x3001) if chr(c).isspace()}
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer wrapper with truncation, padding and automatic BOS/EOS tokens disabled.

    A special token's string in the text is encoded as that token, matching the library's default.
    """

    def __init__(self, definition: str) -> None:
        self._library = tokenizer = tokenizers.Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        has_normalizer = tokenizer.normalizer is not None
        self.has_plain_specials = not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or (token.normalized and has_normalizer)
            for token in added_tokens
        )
        special_tokens = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.cuts_texts = (
            self.has_plain_specials
            and _supports_chunked_encoding(tokenizer)
            and not any(
                len(_find_word_ends(token.encode())) for token in special_tokens
            )
        )
        if self.cuts_texts:
            tokenizer.add_special_tokens(
                [tokenizers.AddedToken(CHUNK_END, normalized=False)]
            )
        self._ids = _ChunkCache(self._chunk_ids, pa.uint32())
        self._pre_tokens = _ChunkCache(self._chunk_pre_tokens, pa.string())

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flattened token ids, with ``eos_id`` after each text."""
        chunk_offsets, chunks = self._chunks(texts)
        id_lists = self._ids.lookup(chunks.dictionary).take(chunks.indices)
        offsets = id_lists.offsets.to_numpy()[chunk_offsets]
        token_ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id)
        return offsets + np.arange(len(offsets)), token_ids.astype("<u4", copy=False)

    def pre_tokenize(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Return per-text offsets and flattened pre-tokens. Requires ``has_plain_specials``."""
        chunk_offsets, chunks = self._chunks(texts)
        pre_token_lists = self._pre_tokens.lookup(chunks.dictionary)
        encoded = pre_token_lists.values.dictionary_encode()
        index_lists = pa.ListArray.from_arrays(
            pre_token_lists.offsets, encoded.indices
        ).take(chunks.indices)
        pre_tokens = pa.DictionaryArray.from_arrays(
            index_lists.values, encoded.dictionary
        )
        return index_lists.offsets.to_numpy()[chunk_offsets], pre_tokens

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of subword tokens in a pre-token."""
        return (
            1 if pre_token == SPECIAL else len(self._library.model.tokenize(pre_token))
        )

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        offsets, data = byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts:
            is_boundary[_find_word_ends(data.tobytes())] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(boundaries, data).view(pa.string())
        return np.searchsorted(boundaries, offsets), chunks.dictionary_encode()

    def _chunk_ids(self, chunks: list[str]) -> pa.Array:
        def encode_text(text: str) -> list[int]:
            return self._library.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        if not self.cuts_texts:
            return pa.array(map(encode_text, chunks), pa.list_(pa.uint32()))
        token_ids = np.array(encode_text(CHUNK_END.join(["", *chunks, ""])), np.uint32)
        is_delimiter = token_ids == self._library.token_to_id(CHUNK_END)
        return list_array(
            np.flatnonzero(is_delimiter) - np.arange(len(chunks) + 1),
            token_ids[~is_delimiter],
        )

    def _chunk_pre_tokens(self, chunks: list[str]) -> pa.Array:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def pre_tokenize_chunk(chunk: str) -> list[str]:
            pre_tokens = []
            for part in self._specials.split(chunk):
                part = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                if part and pre_tokenizer is not None:
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in pre_tokenizer.pre_tokenize_str(part)
                    ]
                elif part:
                    pre_tokens.append(part)
                pre_tokens.append(SPECIAL)
            return pre_tokens[:-1]

        return pa.array(
            [pre_tokenize_chunk(chunk) for chunk in chunks], pa.list_(pa.string())
        )


class SharedTokenizer:
    """A tokenizer definition, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if os.path.getsize(path) > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, stored in the broadcast value to reuse its cache across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            # A task has one core; Spark provides the parallelism.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


class _ChunkCache:
    """Caches a list per chunk, evicting the least frequently used half of the entries when full."""

    def __init__(
        self, compute_fn: Callable[[list[str]], pa.Array], value_type: pa.DataType
    ) -> None:
        self._function = compute_fn
        self._chunks = pa.array([], pa.string())
        self._lists = pa.array([], pa.list_(value_type))
        self._uses = np.zeros(0, np.uint32)

    def lookup(self, distinct_chunks: pa.Array) -> pa.Array:
        # Probing the batch with the cached keys is cheaper than hashing the whole cache per batch.
        input_idx = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hit_idx = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[input_idx[hit_idx]] = hit_idx
        misses = distinct_chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._chunks) + np.arange(len(misses))
        self._learn(misses)
        self._uses[hit_idx] += 1
        results = self._lists.take(cache_idx)
        while self._chunks.nbytes + self._lists.nbytes > MEMO_BYTES:
            retained_idx = np.argsort(self._uses, kind="stable")[::-1][
                : len(self._uses) // 2
            ]
            self._chunks, self._lists = self._chunks.take(
                retained_idx
            ), self._lists.take(retained_idx)
            self._uses = self._uses[retained_idx] // 2
        return results

    def _learn(self, chunks: pa.Array) -> None:
        results = [
            self._function(
                chunks.slice(i, CHUNKS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
            )
            for i in range(0, len(chunks), CHUNKS_PER_CALL)
        ]
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._lists = pa.concat_arrays([self._lists, *results])
        self._uses = np.pad(self._uses, (0, len(chunks)))


def _find_word_ends(raw: bytes) -> np.ndarray:
    """Return the byte offsets of unambiguous word ends in UTF-8 text."""
    data = np.frombuffer(raw, np.uint8)
    flags_before = np.frombuffer(raw.translate(_FLAGS_BEFORE), np.uint8)[:-1]
    flags_after = np.frombuffer(raw.translate(_FLAGS_AFTER), np.uint8)[1:]
    is_word_end = flags_before & flags_after != 0
    multibyte_idx = np.flatnonzero(is_word_end & (data[:-1] >= 0x80))
    is_word_end[multibyte_idx] = ~np.isin(data[multibyte_idx - 1], _WIDE_SPACE_BYTES)
    return np.flatnonzero(is_word_end) + 1


def _supports_chunked_encoding(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether chunked encoding is known to produce the same ids as whole-text encoding."""

    def get_steps(component: object, key: str) -> list[dict]:
        if component is None:
            return []
        config = json.loads(component.__getstate__())
        return config.get(key, [config])

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step["use_regex"] and not step["add_prefix_space"]
        keeps_matches = step.get("invert") and step.get("behavior") == "Removed"
        return bool(keeps_matches) and step["pattern"] == {"Regex": WORD_PATTERN}

    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in get_steps(tokenizer.normalizer, "normalizers")
        )
        and bool(pre_tokenizers)
        and is_word_splitter(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
    )

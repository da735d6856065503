"""Test token counts, token files and packing against the tokenizer library run on full texts."""

import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import tokenizer as tokenizer_module
from foldwise.llm.packing import OnlineBestFit, assemble_sequences, pack_documents
from foldwise.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from foldwise.llm.token_counts import count_tokens
from foldwise.llm.token_files import read_token_files, write_token_files
from foldwise.llm.token_shard import (
    ShardReader,
    ShardWriter,
    id_bits,
    pack_ids,
    unpack_ids,
)
from foldwise.llm.tokenizer import Encoder, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

VOCABULARIES = (BYTE_VOCABULARY, WORD_VOCABULARY)
# Synthetic fragments whose tokenization could change at a chunk boundary.
FRAGMENTS = [
    *" \n\t\r\x1c\x7f\x85\xa0 ᠎   　.,!;#'aZ7éΣİ̸́漢😀",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "<|ENDOFTEXT|>",
    ),
]
edge_case_texts = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text()
)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(name):
    return Encoder(Path(tokenizer_file(name)).read_text("utf-8"))


@cache
def library_ids(name, text):
    return library(name).encode(text, add_special_tokens=False).ids


def split_by_offsets(offsets, values):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


def unpack_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=12))
def test_chunked_encoding_matches_full_text_ids_and_counts(name, texts):
    assert encoder(name).cuts_texts
    expected = [library_ids(name, text) for text in texts]
    assert split_by_offsets(*encoder(name).encode(pa.array(texts), 2)) == [
        [*ids, 2] for ids in expected
    ]
    offsets, pre_tokens = encoder(name).pre_tokenize(pa.array(texts))
    piece_counts = [
        encoder(name).count_pieces(pre_token) for pre_token in pre_tokens.to_pylist()
    ]
    assert list(map(sum, split_by_offsets(offsets, piece_counts))) == list(
        map(len, expected)
    )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    custom_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    custom_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    texts = ["one, two\nthree", "", "one"]
    expected = [[*custom_tokenizer.encode(text).ids, 0] for text in texts]
    custom_tokenizer.enable_truncation(2)
    fallback_encoder = Encoder(custom_tokenizer.to_str())
    assert not fallback_encoder.cuts_texts
    assert split_by_offsets(*fallback_encoder.encode(pa.array(texts), 0)) == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "MEMO_BYTES", 3000)
    for text in (generate_text(seed, 300) for seed in range(6)):
        _, ids = encoder(BYTE_VOCABULARY).encode(pa.array([text]), 0)
        assert ids.tolist() == [*library_ids(BYTE_VOCABULARY, text), 0]


@pytest.mark.parametrize(
    ("name", "common"),
    [(BYTE_VOCABULARY, 0), (BYTE_VOCABULARY, 10**6), (WORD_VOCABULARY, 50)],
)
def test_token_counts_match_library_for_any_broadcast_size(odd_docs, name, common):
    counts_df = count_tokens(odd_docs, tokenizer_file(name), common)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == {
        doc_id: (len(text.encode()), len(library_ids(name, text)))
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    rng = random.Random(bits)
    for count in (0, 1, 7, 8, 9, 100):
        ids = [
            rng.choice([0, 2**bits - 1, rng.getrandbits(bits)]) for _ in range(count)
        ]
        expected_int = sum(
            token_id << (bits * index) for index, token_id in enumerate(ids)
        )
        packed = pack_ids(np.array(ids, np.uint32), bits)
        assert packed == expected_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack_ids(packed, bits, count).tolist() == ids


def test_bit_width_is_derived_from_vocabulary_size():
    assert [id_bits(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


def test_shard_supports_range_reads_across_blocks():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 2**15, 200_003, np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 15)
    writer.append(np.array([3, 8]), np.array([5, 70_000]), ids[:70_005])
    writer.append(np.array([9]), np.array([129_998]), ids[70_005:])
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    for start, end in [
        (0, 0),
        (65_535, 65_537),
        (0, len(ids)),
        *np.sort(rng.choice(ids, (20, 2))),
    ]:
        assert np.array_equal(reader.read(start, end), ids[start:end])
    assert np.array_equal(reader.document(8), ids[5:70_005])
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(IndexError):
        reader.read(0, len(ids) + 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-3]))


def test_token_files_round_trip_in_doc_id_order(spark, odd_docs, tmp_path):
    output_dir = tmp_path / "token files"
    write_token_files(
        odd_docs, tokenizer_file(WORD_VOCABULARY), str(output_dir), 2, shard_tokens=1
    )
    # Simulate a partial shard left by a failed task attempt.
    (output_dir / "shards" / "0-lost.tokens").write_bytes(b"half a shard")
    expected, offset = {}, 0
    for doc_id, text in EDGE_CASE_TEXTS.items():
        ids = [*library_ids(WORD_VOCABULARY, text), 2]
        expected[doc_id] = (offset, len(ids), np.array(ids, "<u4").tobytes())
        offset += len(ids)
    assert (
        collect_by_id(
            read_token_files(spark, str(output_dir)), "start", "n_tokens", "token_ids"
        )
        == expected
    )
    assert (
        sum(file.stat().st_size for file in (output_dir / "shards").iterdir())
        < 2 * offset + 2000
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, tokenizer_file(WORD_VOCABULARY), str(output_dir), 2)


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_bitset_best_fit_matches_list_based_reference(open_bins):
    rng = random.Random(open_bins)
    packer = OnlineBestFit(40, open_bins)
    free_capacities, bin_count = [], 0
    for length in (rng.randint(1, 40) for _ in range(3000)):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=40
        )
        if best_fit < 40:
            free_capacities.remove(best_fit)
        bin_count += best_fit == 40
        if best_fit > length:
            if len(free_capacities) == open_bins:
                free_capacities.remove(min(free_capacities))
            free_capacities.append(best_fit - length)
        assert packer.place(length)[1] == 40 - best_fit and packer.bins == bin_count


def test_packing_preserves_all_tokens_without_gaps(odd_docs):
    packed_df = pack_documents(
        odd_docs, tokenizer_file(BYTE_VOCABULARY), 0, 256, docs_per_stream=8
    )
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    rows = packed_df.collect()
    for row in sorted(rows):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 256
        )
        tokens_by_doc[row.doc_id] += unpack_token_ids(row.token_ids)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset == len(tokens_by_sequence[row.sequence_id]) <= 256 - row.length
        )
        tokens_by_sequence[row.sequence_id] += unpack_token_ids(row.token_ids)
    assert tokens_by_doc == {
        doc_id: [*library_ids(BYTE_VOCABULARY, text), 0]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert len(rows) == sum(-(-len(ids) // 256) for ids in tokens_by_doc.values())
    assembled = assemble_sequences(packed_df).collect()
    assert {
        row.sequence_id: unpack_token_ids(row.token_ids) for row in assembled
    } == tokens_by_sequence


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 97 + 1)) for doc_id in range(600)]
    docs_df = create_documents_df(spark, rows)
    packed, packed_after_repartition = (
        sorted(pack_documents(df, tokenizer_file(BYTE_VOCABULARY), 0, 512).collect())
        for df in (docs_df, docs_df.repartition(11, "text"))
    )
    assert packed == packed_after_repartition
    assert (
        len({row.sequence_id for row in packed})
        < 1.01 * sum(r.length for r in packed) / 512 + 1
    )


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY)
    output_dir = str(tmp_path / "tokens")
    write_token_files(no_docs, tokenizer_path, output_dir, 0)
    assert read_token_files(spark, output_dir).collect() == []
    assert count_tokens(no_docs, tokenizer_path).collect() == []
    assert (
        assemble_sequences(pack_documents(no_docs, tokenizer_path, 0)).collect() == []
    )

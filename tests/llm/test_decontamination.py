"""Tests for the FM-index and benchmark decontamination against brute-force scans."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
    select_uncontaminated,
)
from foldwise.llm.fm_index import FmIndex, suffix_array
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    expected_texts,
    generate_text,
    create_df,
)
from tests.llm.test_dedup import random_rows, find_consecutive_ranges

ITEM_COLUMNS = "item_id long, text string"
# Synthetic benchmark items: long and short texts, texts with no words, duplicates and a null id.
ITEMS = [
    (10, generate_text(2, 200)[280:700].encode().upper().decode()),
    (9, generate_text(2, 200)[500:800]),
    (9, generate_text(2, 200)[500:800]),
    (100, "two, words!"),
    (2, "echo " * 12),
    (3, "words one"),
    (4, "?!"),
    (5, None),
    (None, "ONE"),
    *(
        (item_id, text)
        for item_id, text in random_rows(5, "abc", " ", 14)[:12]
        if len(text) > 7
    ),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    symbols=st.lists(st.integers(1, 3) | st.just(70_000), max_size=200),
    step=st.integers(1, 9),
)
def test_fm_index_matches_linear_scan(symbols, step):
    terminated = [*symbols, 0]
    expected_suffix_array = sorted(range(len(terminated)), key=lambda i: terminated[i:])
    assert suffix_array(np.array(terminated)).tolist() == expected_suffix_array
    index = FmIndex(np.array(symbols), step)
    query_symbols = random.Random(step).choices([0, *set(symbols), *set(symbols)], k=40)
    starts = np.arange(36)
    lengths = np.arange(36) % 4 + 1
    matches = index.search(np.array(query_symbols), starts, lengths)
    for start, length, row, count in zip(starts, lengths, *matches):
        phrase = query_symbols[start : start + length]
        expected = [i for i in range(len(symbols)) if symbols[i : i + length] == phrase]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 700}])
def test_finds_every_occurrence_of_benchmark_ngrams(spark, sizes):
    rows = EDGE_CASE_ROWS + random_rows(6, "abcAB", [" ", ", ", "\n", "_"], 60)
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_df(spark, ITEMS, ITEM_COLUMNS)
    result_df = find_contamination(docs_df, benchmark_df, **sizes)
    ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in ITEMS):
        for i in range(max(len(words) - 9, bool(words))):
            ids_by_ngram[tuple(words[i : i + 10])].add(item_id)

    actual = collect_by_id(result_df, "n_words", "n_hit", "item_ids", "spans")
    cleaned_texts = collect_by_id(remove_contaminated_spans(docs_df, result_df), "text")
    uncontaminated_ids = set()
    assert actual.keys() == cleaned_texts.keys() == expected_texts(rows).keys()
    for doc_id, text in expected_texts(rows).items():
        words, matched_indices, matched_item_ids = tokenize(text), set(), set()
        for size in set(map(len, ids_by_ngram)):
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in ids_by_ngram:
                    matched_indices.update(range(i, i + size))
                    matched_item_ids |= ids_by_ngram[tuple(words[i : i + size])]
        n_words, n_hit, item_ids, spans = actual[doc_id]
        assert (n_words, n_hit) == (len(words), len(matched_indices))
        assert item_ids == sorted(map(str, matched_item_ids - {None}))
        assert [
            (span.start_word, span.end_word) for span in spans
        ] == find_consecutive_ranges(matched_indices)
        assert tokenize(cleaned_texts[doc_id]) == [
            word for i, word in enumerate(words) if i not in matched_indices
        ]
        if not matched_indices:
            assert cleaned_texts[doc_id] == text
            uncontaminated_ids.add(doc_id)
    assert actual[5][2] == ["10", "9"] and actual[2][1:3] == (1, [])
    for filtered_df in (
        drop_contaminated(docs_df, result_df),
        select_uncontaminated(docs_df, benchmark_df, **sizes),
    ):
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and collect_by_id(filtered_df, "text").keys() == uncontaminated_ids
        )


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert (
        find_contamination(no_docs, create_df(spark, ITEMS, ITEM_COLUMNS)).collect()
        == []
    )
    docs_df = create_documents_df(spark, [(1, "two words"), (2, None)])
    result_df = find_contamination(docs_df, create_df(spark, [], ITEM_COLUMNS))
    assert collect_by_id(result_df, "n_words", "n_hit", "item_ids") == {
        1: (2, 0, []),
        2: (0, 0, []),
    }
    filtered_df = select_uncontaminated(docs_df, create_df(spark, [], ITEM_COLUMNS))
    assert collect_by_id(filtered_df, "text") == {1: "two words", 2: None}

"""Tests for line, substring and near-duplicate removal against Python reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from foldwise.llm import substring_dedup
from foldwise.llm.components import connected_components
from foldwise.llm.hamming import link_fingerprints, find_near_pairs
from foldwise.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from foldwise.llm.simhash import drop_near_duplicates, near_duplicate_groups
from foldwise.llm.substring_dedup import deduplicate_substrings, rolling_hashes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    expected_texts,
    has_python_udf,
    create_df,
)


def random_rows(seed, tokens, separators, token_limit):
    rng = random.Random(seed)

    def generate_random_text():
        return "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randrange(token_limit))
        )

    return [
        (doc_id, generate_random_text())
        for doc_id in rng.sample(range(100, 10_000), 150)
    ]


def reference_line_dedup(texts):
    seen, results = set(), {}
    for doc_id, text in texts.items():
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for window_indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[i].strip(" \t\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[2] + 1))
            seen.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id] = (
            cleaned_text,
            len(lines) if text else 0,
            len(removed_indices),
            find_consecutive_ranges(removed_indices),
        )
    return results


def find_consecutive_ranges(indices):
    starts = sorted(i for i in indices if i - 1 not in indices)
    return list(zip(starts, sorted(i + 1 for i in indices if i + 1 not in indices)))


def test_removes_duplicate_line_windows(spark):
    rows = EDGE_CASE_ROWS + random_rows(1, [*"abcdefg", " a\r", "", "\t"], ["\n"], 14)
    result_df = deduplicate_lines(create_documents_df(spark, rows))
    assert not has_python_udf(result_df)
    actual = collect_by_id(result_df, "text", "n_lines", "n_removed", "removed")
    assert actual == reference_line_dedup(expected_texts(rows))


@pytest.mark.parametrize("operator", [deduplicate_lines, drop_repeated_lines])
def test_line_dedup_avoids_rdd_api_and_rejects_empty_window(
    odd_docs, monkeypatch, operator
):
    monkeypatch.setattr(type(odd_docs), "rdd", None)
    assert not has_python_udf(operator(odd_docs))
    with pytest.raises(ValueError, match="at least one line"):
        operator(odd_docs, window=0)


def test_line_dedup_scales_to_documents_with_many_lines(spark):
    lines = [f"line {i % 100_000}" for i in range(200_000)]
    result_df = deduplicate_lines(create_documents_df(spark, [(1, "\n".join(lines))]))
    [(text, removed)] = result_df.select("text", "removed").collect()
    assert text == "\n".join(lines[:100_000]) and removed == [(100_000, 200_000)]


def test_drop_repeated_lines_preserves_other_columns(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "né\na\n\nb\nc"), (4, None), (5, "")]
    docs_df = create_documents_df(spark, [*rows, rows[2], (None, "x")])
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and not has_python_udf(
        deduplicated_df
    )
    assert collect_by_id(deduplicated_df, "text", "n_chars", "n_removed") == {
        1: ("a\nb\nc", 5, "extra"),
        3: ("né", 2, "extra"),
        4: (None, None, "extra"),
        5: ("", 0, "extra"),
    }


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    symbols = [random.Random(seed).getrandbits(64) for seed in range(30)]
    expected = [
        sum(symbol * 31 ** (3 - k) for k, symbol in enumerate(symbols[i : i + 4]))
        % 2**64
        for i in range(27)
    ]
    assert rolling_hashes(np.array(symbols, np.uint64), 4, 31).tolist() == expected


def test_multi_stage_shuffle_routes_each_window_to_its_bucket():
    route = substring_dedup._Route.to(50, 4)
    windows = np.zeros(500, substring_dedup.WINDOW_DTYPE)
    windows["hash"] = windows["bucket"] = np.arange(500) % 50
    sent_batches = [route.send(windows, 0, salt=7)]
    for stage in range(len(route.strides)):
        assert max(map(len, sent_batches)) <= 4
        blocks = [
            batch.slice(i, 1) for batch in sent_batches for i in range(len(batch))
        ]
        received = [
            (b["target"][0].as_py(), substring_dedup._decode_blocks(b)) for b in blocks
        ]
        if route.strides[stage] > 1:
            sent_batches = [
                route.forward(block_windows, stage, target, repeats=False)
                for target, block_windows in received
            ]
    actual = {
        target: block_windows["hash"].tolist() for target, block_windows in received
    }
    assert actual == {bucket: [bucket] * 10 for bucket in range(50)}


@pytest.mark.parametrize(
    ("window", "options"),
    [(13, {}), (5, {"text_bytes_per_bucket": 20_000, "fan_out": 3}), (1, {})],
)
def test_removes_substrings_seen_in_earlier_documents(spark, window, options):
    rows = EDGE_CASE_ROWS + random_rows(
        2, ["a", "A", "é", "b\xa0b"], [" ", "\n", " \t"], 40
    )
    result_df = deduplicate_substrings(
        create_documents_df(spark, rows), window, **options
    )
    actual = collect_by_id(result_df, "text", "n_words", "n_removed", "spans")
    seen = set()
    assert actual.keys() == expected_texts(rows).keys()
    for doc_id, text in expected_texts(rows).items():
        words = text.encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        seen.update(ngrams)
        cleaned_text, n_words, n_removed, spans = actual[doc_id]
        assert cleaned_text.encode().split() == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert (n_words, n_removed) == (len(words), len(removed_indices)) and (
            removed_indices or cleaned_text == text
        )
        assert [
            (span.start_word, span.end_word) for span in spans
        ] == find_consecutive_ranges(removed_indices)


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicate_pairs(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_fingerprints_and_groups_match_brute_force(odd_docs):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    components = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints)
    )
    groups_df = near_duplicate_groups(odd_docs)
    assert collect_by_id(groups_df, "fingerprint", "component_id") == {
        doc_id: (to_signed_int64(fingerprints[doc_id]), components[doc_id])
        for doc_id in fingerprints
    }
    assert components[0] == components[1] == -5 and components[4] == -(2**63)
    deduplicated_df = drop_near_duplicates(odd_docs, groups_df)
    assert deduplicated_df.dtypes == odd_docs.dtypes and collect_by_id(
        deduplicated_df, "text"
    ).keys() == set(components.values())


def clustered_fingerprints():
    """Generate random fingerprints, pairs around the Hamming threshold, a cluster and a chain."""
    rng = random.Random(3)

    def sample_bitmask(n_bits, positions=range(64)):
        return sum(1 << position for position in rng.sample(positions, n_bits))

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [value ^ sample_bitmask(rng.choice([3, 4])) for value in values]
    values += [
        values[0] ^ sample_bitmask(rng.randint(1, 8), range(1, 64, 2))
        for _ in range(400)
    ]
    for _ in range(40):
        values.append(values[-1] ^ sample_bitmask(3))
    distinct = list(dict.fromkeys(values))
    return dict(zip(rng.sample(range(-5000, 5000), len(distinct)), distinct))


def test_pivot_pruning_preserves_all_near_pairs():
    values = list(clustered_fingerprints().values())
    pivots = np.random.default_rng(0).integers(0, 2**64, 16, np.uint64)
    pair_batches = find_near_pairs(
        np.zeros(len(values), int), np.array(values, np.uint64), pivots, 3
    )
    actual = sorted(
        tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch)
    )
    assert actual == reference_near_duplicate_pairs(dict(enumerate(values)))


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = clustered_fingerprints()
    rows = [(to_signed_int64(value), node) for node, value in fingerprints.items()]
    edges = link_fingerprints(
        create_df(spark, rows, "fingerprint long, node long"), 3, 30
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints)
    )


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 900)),
        (-1, -2),
        (-2, -1),
    ]
    actual = connected_components(
        create_df(spark, edges, "node long, other long")
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_deduplicates_corpus_skewed_by_one_repeated_text(spark):
    prefix = when(col("id") % 3 == 0, "same").otherwise(col("id").cast("string"))
    lines = (
        concat_ws(" ", *(concat(prefix, lit(f"-{i}{k}")) for k in "abcde"))
        for i in "xyz"
    )
    docs_df = (
        spark.range(3000).select("id", concat_ws("\n", *lines)).toDF("doc_id", "text")
    )
    duplicate_ids = set(range(3, 3000, 3))
    for result_df in (deduplicate_lines(docs_df), deduplicate_substrings(docs_df)):
        assert collect_by_id(result_df.where("n_removed > 0"), "text") == dict.fromkeys(
            duplicate_ids, ""
        )
    duplicates_df = near_duplicate_groups(docs_df).where("doc_id != component_id")
    assert collect_by_id(duplicates_df, "component_id") == dict.fromkeys(
        duplicate_ids, 0
    )


@pytest.mark.parametrize(
    "operator",
    [
        deduplicate_lines,
        drop_repeated_lines,
        deduplicate_substrings,
        near_duplicate_groups,
    ],
)
def test_empty_input_returns_no_rows(no_docs, operator):
    assert operator(no_docs).collect() == []

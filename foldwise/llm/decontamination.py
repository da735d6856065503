"""Detect benchmark contamination in training documents using a per-shard FM-index."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    isnotnull,
    octet_length,
    sort_array,
)

from foldwise.llm.arrays import (
    group_offsets,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_text_batches,
)
from foldwise.llm.blocks import iter_query_blocks, search_in_blocks
from foldwise.llm.corpus import (
    deduplicate_documents,
    prepare_texts,
    filter_by_text,
    exclude_documents,
)
from foldwise.llm.fm_index import FmIndex
from foldwise.llm.spans import (
    SPANS_TYPE,
    count_covered_words,
    merge_spans,
    remove_spans,
)
from foldwise.llm.words import NOT_ALPHANUMERIC, split_words
from foldwise.parallel import ensure_parallelism
from foldwise.workspace import RollingTable

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

# Symbol 0 terminates a shard and 1 terminates a document; word ids start after them.
END_OF_DOCUMENT = 1
FIRST_WORD_ID = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for every document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Each item is searched as n-grams of
    ``window`` words, or in full if it is shorter. ``spans`` holds the merged matches, ``n_hit``
    counts the words they cover, and ``item_ids`` lists the matched items as sorted strings.

    Documents are indexed within their input partitions, in shards of ``shard_bytes``, so no text
    is shuffled. The benchmark is broadcast in blocks of ``block_bytes``, with one pass over the
    documents per block. Neither size affects the result.

    Null and empty texts have no words in either table. Duplicate item ids are listed once. Items
    with a null id still match but are not listed. Documents with a null id are dropped, duplicate
    ids count once, and other columns are ignored (see :mod:`foldwise.llm.corpus`).
    """
    corpus = prepare_texts(docs)

    def search_block(block: Broadcast) -> DataFrame:
        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            phrases = _BenchmarkPhrases(block.value, window)
            for shard in split_text_batches(batches, shard_bytes):
                hits = _scan_shard(shard["text"], phrases)
                yield pa.record_batch({"doc_id": shard["doc_id"], **hits})

        return corpus.mapInArrow(
            scan_partition,
            f"doc_id long, n_words long, item_ids array<string>, spans {SPANS_TYPE}",
        )

    block_results = search_in_blocks(
        _prepare_benchmark_items(benchmark), _item_bytes(), block_bytes, search_block
    )
    item_ids = array_distinct(array_compact(flatten(collect_list("item_ids"))))
    merged = block_results.groupBy("doc_id", "n_words").agg(
        sort_array(item_ids).alias("item_ids"),
        merge_spans(flatten(collect_list("spans"))).alias("spans"),
    )
    n_hit = count_covered_words(col("spans")).alias("n_hit")
    return merged.select("doc_id", "n_words", n_hit, "item_ids", "spans")


def select_uncontaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with no benchmark matches, preserving all columns.

    Each shard is indexed, searched and filtered within its partition, without a join. The
    remaining documents are materialized between benchmark blocks. Null and empty texts are kept.
    Matching, duplicate rows and empty tables are handled as in :func:`find_contamination`.
    """
    spark = docs.sparkSession
    clean_docs = deduplicate_documents(ensure_parallelism(docs))
    checkpoint = RollingTable(spark, "uncontaminated")
    block = None
    for items in iter_query_blocks(
        _prepare_benchmark_items(benchmark), _item_bytes(), block_bytes
    ):
        if block is not None:
            clean_docs = checkpoint.replace(clean_docs)
            block.destroy()
        block = spark.sparkContext.broadcast(items)
        clean_docs = filter_by_text(
            clean_docs, partial(_iter_clean_masks, block, window), shard_bytes
        )
    return clean_docs


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(docs, contamination.where(col("n_hit") > 0))


def remove_contaminated_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``text``, removing the spans from :func:`find_contamination`."""
    spans = contamination.where(col("n_hit") > 0).select("doc_id", "spans")
    clean_text = remove_spans(col("text"), col("spans")).alias("text")
    return (
        prepare_texts(docs).join(spans, "doc_id", "left").select("doc_id", clean_text)
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    return items.where(isnotnull("text"))


def _item_bytes() -> Column:
    return octet_length(concat_ws(" ", "item_id", "text"))


class _BenchmarkPhrases:
    """Query n-grams for a block of benchmark items, stored as slices of ``words``."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        phrase_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        self.words = words.values.dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.items = parent_indices(phrase_counts)
        self.starts = concat_ranges(words.offsets[:-1], phrase_counts)
        self.lengths = np.minimum(words.counts, window)[self.items]


def _iter_clean_masks(
    block: Broadcast, window: int, shards: Iterator[pa.Array]
) -> Iterator[np.ndarray]:
    phrases = _BenchmarkPhrases(block.value, window)
    for shard in shards:
        yield _scan_shard(shard, phrases)["spans"].value_lengths().to_numpy() == 0


def _scan_shard(
    shard: pa.Array, phrases: _BenchmarkPhrases
) -> dict[str, pa.Array | np.ndarray]:
    """Return ``n_words``, ``item_ids`` and ``spans`` for each text in a shard."""
    words = split_words(shard, NOT_ALPHANUMERIC, lower=True)
    encoded = words.values.dictionary_encode()
    symbols = encoded.indices.to_numpy() + FIRST_WORD_ID
    index = FmIndex(np.insert(symbols, words.offsets[1:], END_OF_DOCUMENT))

    vocab_mapping = pc.index_in(phrases.words.dictionary, encoded.dictionary).fill_null(
        -FIRST_WORD_ID
    )
    query_symbols = (
        vocab_mapping.to_numpy()[phrases.words.indices.to_numpy()] + FIRST_WORD_ID
    )
    first_rows, counts = index.search(query_symbols, phrases.starts, phrases.lengths)

    # Deduplicate phrases within and across items so that each match is located only once.
    matched_phrases = np.flatnonzero(counts)
    keys = first_rows[matched_phrases] << 32 | phrases.lengths[matched_phrases]
    matched_phrases = matched_phrases[np.argsort(keys)]
    match_offsets = group_offsets(np.sort(keys))
    unique_phrases = matched_phrases[match_offsets[:-1]]
    match_indices = parent_indices(counts[unique_phrases])
    positions = index.locate(
        concat_ranges(first_rows[unique_phrases], counts[unique_phrases])
    )
    doc_indices = (
        np.searchsorted(words.offsets + np.arange(len(shard) + 1), positions, "right")
        - 1
    )
    starts = positions - doc_indices

    offsets, item_indices = _group_items_by_doc(
        len(shard),
        doc_indices,
        match_indices,
        match_offsets,
        phrases.items[matched_phrases],
    )
    return {
        "n_words": words.counts,
        "item_ids": list_array(offsets, phrases.item_ids.take(item_indices)),
        "spans": words.spans(
            starts, starts + phrases.lengths[unique_phrases][match_indices]
        ),
    }


def _group_items_by_doc(
    n_docs: int,
    doc_indices: np.ndarray,
    match_indices: np.ndarray,
    match_offsets: np.ndarray,
    item_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct matched items per document, as list offsets and flat item indices."""
    pairs = np.sort(doc_indices << 32 | match_indices)
    offsets = group_offsets(pairs >> 32)
    item_counts = np.diff(match_offsets)
    items_by_doc = [item_indices[:0]] * n_docs
    for start, end in zip(offsets, offsets[1:]):
        matches = np.unique(pairs[start:end] & 0xFFFFFFFF)
        items_by_doc[pairs[start] >> 32] = np.unique(
            item_indices[concat_ranges(match_offsets[matches], item_counts[matches])]
        )
    return lengths_to_offsets(
        [len(doc_items) for doc_items in items_by_doc]
    ), np.concatenate(items_by_doc)

"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from foldwise.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_text_batches,
)
from foldwise.llm.components import connected_components
from foldwise.llm.corpus import prepare_texts, exclude_documents
from foldwise.llm.hamming import MAX_CELL_SIZE, link_fingerprints
from foldwise.llm.words import WordBatch, split_words, xxh64
from foldwise.operators.joins import join_lookup
from foldwise.workspace import materialize_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 14


def compute_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint``, stored as a signed long.

    Text is split on ASCII whitespace and A-Z is lowercased. Every ``shingle`` consecutive words
    (or all words, for a shorter text) are joined with spaces and hashed with XXH64. A fingerprint
    bit is set if it is set in more than half of the hashes. Text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            fingerprints = _simhash(split_words(batch["text"], lower=True), shingle)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return prepare_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated before the similarity search (see :mod:`foldwise.llm.hamming`).

    Null and empty texts have fingerprint 0 and are linked like any other text. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored (see
    :mod:`foldwise.llm.corpus`).
    """
    fingerprints = materialize_parquet(
        compute_fingerprints(docs, shingle), "fingerprints"
    )
    aggregates = F.min("doc_id").alias("node"), count("*").alias("copies")
    nodes = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(*aggregates), "nodes"
    )
    components = connected_components(
        link_fingerprints(nodes, max_distance, max_cell_size)
    )
    # Most documents are singletons, so the lookup table only holds fingerprints with duplicates.
    component_lookup = (
        nodes.join(components, "node", "left")
        .where((col("copies") > 1) | isnotnull("component"))
        .select("fingerprint", coalesce("component", "node").alias("component_id"))
    )
    grouped = join_lookup(
        fingerprints,
        materialize_parquet(component_lookup, "components"),
        ["fingerprint"],
    )
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the lowest-id document per :func:`near_duplicate_groups` group, with all columns."""
    return exclude_documents(docs, groups.where(col("doc_id") != col("component_id")))


def _simhash(words: WordBatch, shingle: int) -> np.ndarray:
    shingle_counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    all_rows = parent_indices(shingle_counts)
    all_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_sizes = np.minimum(words.counts, shingle)
    bit_counts = np.zeros((len(shingle_counts), 64), np.int64)
    for offset in range(0, len(all_rows), SHINGLE_BATCH_SIZE):
        rows, starts = (
            indices[offset : offset + SHINGLE_BATCH_SIZE]
            for indices in (all_rows, all_starts)
        )
        shingle_words = words.values.take(concat_ranges(starts, shingle_sizes[rows]))
        shingles = pc.binary_join(
            list_array(lengths_to_offsets(shingle_sizes[rows]), shingle_words), b" "
        )
        hashes = xxh64(shingles, HASH_SEED).astype("<u8", copy=False)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        # Each uint64 sum packs four 16-bit counters; a batch has too few shingles to overflow one.
        group_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        packed_sums = np.add.reduceat(
            bits.view(np.uint64).reshape(-1, 16), group_starts
        )
        bit_counts[rows[group_starts]] += packed_sums.view(np.uint16)
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")

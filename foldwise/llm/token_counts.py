"""Compute token counts from pre-token frequencies, without materializing token ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, log2, octet_length

from foldwise.llm.arrays import lengths_to_offsets, parent_indices, split_text_batches
from foldwise.llm.corpus import prepare_texts
from foldwise.llm.tokenizer import SharedTokenizer
from foldwise.workspace import materialize_parquet

# Together these limit the broadcast of common pre-tokens to 8 MB of strings.
MAX_COMMON_PRE_TOKENS = 1 << 18
MAX_COMMON_BYTES = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_common_pre_tokens: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every document.

    The subword pieces of each distinct pre-token are counted once, joined to each document's
    pre-token frequencies, and summed. Up to ``max_common_pre_tokens`` of the most frequent
    pre-tokens use a broadcast lookup, which keeps hot keys out of the shuffle join for the rest.
    This limit does not affect the result.

    Counts match ``tokenizers`` with ``add_special_tokens=False``; a special token in the text
    counts as one token. A null or empty text has 0 bytes and 0 tokens. Rows with a null id are
    dropped, the rest are deduplicated by id, and other columns are ignored (see
    :mod:`foldwise.llm.corpus`).
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    if not tokenizer.encoder.has_plain_specials:
        raise ValueError(
            "Pre-tokens are undefined if added tokens depend on their surroundings"
        )
    corpus = prepare_texts(docs)
    piece_counts = materialize_parquet(_count_pieces(corpus, tokenizer), "pre-tokens")
    common_lookup = spark.sparkContext.broadcast(
        _collect_common_pre_tokens(piece_counts, max_common_pre_tokens)
    )

    # Salt the join key with doc_id for null pre-tokens, which would otherwise skew one partition.
    byte_length = octet_length("pre_token").cast("long")
    frequencies = _count_pre_tokens_by_doc(corpus, tokenizer, common_lookup)
    token_count = coalesce("common_tokens", col("frequency") * col("pieces"))
    return (
        frequencies.withColumn("salt", coalesce(byte_length, "doc_id"))
        .join(
            piece_counts.withColumn("salt", byte_length), ["pre_token", "salt"], "left"
        )
        .groupBy("doc_id")
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum(token_count).alias("n_tokens"))
    )


def _count_pieces(corpus: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Count the ``occurrences`` and subword ``pieces`` of each distinct ``pre_token``."""

    def count_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            _, pre_tokens = tokenizer.encoder.pre_tokenize(batch["text"])
            occurrences = np.bincount(
                pre_tokens.indices.to_numpy(), minlength=len(pre_tokens.dictionary)
            )
            yield pa.record_batch(
                {"pre_token": pre_tokens.dictionary, "occurrences": occurrences}
            )

    def add_piece_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = map(tokenizer.encoder.count_pieces, batch["pre_token"].to_pylist())
            yield batch.append_column("pieces", pa.array(counts, pa.int64()))

    return (
        corpus.mapInArrow(count_occurrences, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .mapInArrow(add_piece_counts, "pre_token string, occurrences long, pieces long")
    )


def _collect_common_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short pre-tokens, in whole frequency buckets."""
    eligible = piece_counts.where(octet_length("pre_token") <= MAX_COMMON_BYTES)
    bucket = floor(4 * log2("occurrences"))
    top_buckets, total = [], 0
    for bucket_id, count in sorted(
        eligible.groupBy(bucket).count().collect(), reverse=True
    ):
        total += count
        if total <= limit:
            top_buckets.append(bucket_id)
    return (
        eligible.where(bucket.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens_by_doc(
    corpus: DataFrame, tokenizer: SharedTokenizer, common_lookup: Broadcast
) -> DataFrame:
    """Return the ``frequency`` of each rare ``pre_token`` per document.

    An additional summary row per document holds ``n_bytes`` and ``common_tokens``, the total
    token count of its common pre-tokens.
    """
    column_types = {
        "doc_id": pa.int64(),
        "pre_token": pa.string(),
        "frequency": pa.int64(),
        "n_bytes": pa.int64(),
        "common_tokens": pa.int64(),
    }

    def build_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        null_columns = {
            name: pa.nulls(len(columns["doc_id"]), dtype)
            for name, dtype in column_types.items()
        }
        return pa.record_batch(null_columns | columns, pa.schema(column_types))

    def count_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            offsets, pre_tokens = tokenizer.encoder.pre_tokenize(batch["text"])
            pair_keys = (
                parent_indices(np.diff(offsets)) << 32 | pre_tokens.indices.to_numpy()
            )
            pair_keys, frequency = np.unique(pair_keys, return_counts=True)
            row_idx = pair_keys >> 32
            pre_token_idx = pair_keys & 0xFFFFFFFF

            lookup_idx = pc.index_in(
                pre_tokens.dictionary, common_lookup.value["pre_token"]
            )
            n_pieces = (
                common_lookup.value["pieces"]
                .take(lookup_idx)
                .fill_null(0)
                .to_numpy()[pre_token_idx]
            )
            prefix_sums = lengths_to_offsets(frequency * n_pieces)[
                np.searchsorted(row_idx, np.arange(len(batch) + 1))
            ]
            byte_lengths = pc.binary_length(batch["text"])
            yield build_batch(
                doc_id=batch["doc_id"],
                n_bytes=byte_lengths,
                common_tokens=np.diff(prefix_sums),
            )
            is_rare = n_pieces == 0
            yield build_batch(
                doc_id=batch["doc_id"].take(row_idx[is_rare]),
                pre_token=pre_tokens.dictionary.take(pre_token_idx[is_rare]),
                frequency=frequency[is_rare],
            )

    return corpus.mapInArrow(
        count_frequencies,
        "doc_id long, pre_token string, frequency long, n_bytes long, common_tokens long",
    )

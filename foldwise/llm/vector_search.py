"""Exact top-k inner product search with coarse-to-fine pruning on segment statistics.

Split two vectors into segments of length n, with means m and standard deviations s. Their squared
distance is at least the sum of ``n * ((m1 - m2)**2 + (s1 - s2)**2)``, and shorter segments give a
tighter bound (Hwang, Han and Ahn, 2012). Since ``2 * q.x = |q|**2 + |x|**2 - distance**2``, each
lower bound on the distance gives an upper bound on the score. A pair is pruned at the first
resolution whose upper bound is below the query's current k-th best score, and only the remaining
pairs are scored exactly.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    greatest,
    least,
    lit,
    row_number,
    size,
    transform,
    when,
)

from foldwise.llm.arrays import group_offsets, parent_indices, concat_ranges
from foldwise.llm.blocks import search_in_blocks
from foldwise.llm.corpus import deduplicate_by_key

QUERY_BLOCK_BYTES = 16 << 20
# Memory limits: queries and candidates per tile of bounds, and vector components scored at once.
TILE_QUERIES = 256
TILE_CANDIDATES = 2048
SCORING_BATCH_SIZE = 1 << 17
# To absorb floating-point error, widen bounds by this fraction of the two vectors' squared norms.
ROUNDING_TOLERANCE = 1e-9

_LONG = np.iinfo(np.int64)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null, NaN or infinite.

    Results are clamped to the range of a long.
    """
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))

    def quantize_component(x: Column) -> Column:
        return floor(least(greatest(x * scale, lit(-(2.0**63))), lit(2.0**63)))

    return when(all_finite, transform(components, quantize_component))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers (see :func:`quantize`).
    With ``exclude_self``, a query is not matched to the candidate with the same id. Queries are
    broadcast in blocks of ``block_bytes``; candidates are scanned within their partitions, and
    each task emits only its local top ``k`` per query.

    Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them
    all. Rows with a null id, vector or component are dropped, and the rest are deduplicated by id,
    keeping the greatest vector. Shorter vectors are zero-padded. Scores are clamped to the range
    of a long. Other columns are ignored, and an empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_candidates = _clean_vectors(candidates)

    def search_block(query_block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_tiles = query_block.value.combine_chunks().to_batches(TILE_QUERIES)
            dimensions = max(
                (np.max(tile["vector"].value_lengths()) for tile in query_tiles),
                default=0,
            )
            searches = [
                _TopKSearch(_VectorTile(tile, dimensions), k, exclude_self)
                for tile in query_tiles
            ]
            for batch in batches:
                for start in range(0, len(batch), TILE_CANDIDATES):
                    tile = _VectorTile(batch.slice(start, TILE_CANDIDATES), dimensions)
                    for search in searches:
                        search.offer(tile)
            return (search.result() for search in searches)

        return valid_candidates.mapInArrow(
            search_partition, "query_id long, vec_id long, score long"
        )

    query_bytes = 8 * (size("vector") + 3 * k)
    matches = search_in_blocks(
        _clean_vectors(queries), query_bytes, block_bytes, search_block
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def segment_lengths(dimensions: int) -> list[int]:
    """Return segment lengths from coarse to fine, each a quarter of the previous one, down to 2."""
    lengths = [2]
    while lengths[0] * 8 <= dimensions:
        lengths.insert(0, lengths[0] * 4)
    return lengths


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled to lower-bound vector distances."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed_rows = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_rows = typed_rows.where(forall("vector", lambda x: x.isNotNull()))
    return deduplicate_by_key(valid_rows, "vec_id", "vector")


class _VectorTile:
    """A tile of vectors, truncated or zero-padded to ``dimensions``, with segment statistics."""

    def __init__(self, rows: pa.RecordBatch, dimensions: int) -> None:
        lengths = rows["vector"].value_lengths().to_numpy()
        row_idx = parent_indices(lengths)
        dim_idx = concat_ranges(0, lengths)
        in_bounds = dim_idx < dimensions
        self.ids = rows["vec_id"].to_numpy()
        self.exact = np.zeros((len(rows), dimensions), np.int64)
        self.exact[row_idx[in_bounds], dim_idx[in_bounds]] = (
            rows["vector"].flatten().to_numpy()[in_bounds]
        )
        float_vectors = self.exact.astype(float)
        self.squares = np.square(float_vectors).sum(axis=1)
        self.statistics = [
            segment_statistics(float_vectors, n) for n in segment_lengths(dimensions)
        ]


class _TopKSearch:
    """Tracks the running top-k candidates for a tile of queries."""

    def __init__(self, queries: _VectorTile, k: int, exclude_self: bool) -> None:
        self._queries = queries
        self._k = k
        self._exclude_self = exclude_self
        self._best = np.empty((3, 0), np.int64)
        self._to_beat = np.full(len(queries.ids), _LONG.min)

    def offer(self, tile: _VectorTile) -> None:
        queries = self._queries
        pair_mask = (queries.ids[:, None] != tile.ids) | (not self._exclude_self)
        if (self._to_beat == _LONG.min).any():
            self._start(tile, pair_mask)
        thresholds = np.where(self._to_beat == _LONG.min, -np.inf, self._to_beat)
        thresholds -= ROUNDING_TOLERANCE * (queries.squares + tile.squares.max())
        candidate_idx = np.arange(len(tile.ids))
        for query_stats, candidate_stats in zip(queries.statistics, tile.statistics):
            # The statistics preserve norms, so their inner product is an upper bound on the score.
            pair_mask &= (
                query_stats @ candidate_stats[candidate_idx].T >= thresholds[:, None]
            )
            candidate_mask = pair_mask.any(axis=0)
            pair_mask = pair_mask[:, candidate_mask]
            candidate_idx = candidate_idx[candidate_mask]
        query_idx, column_idx = np.nonzero(pair_mask)
        self._score(tile, query_idx, candidate_idx[column_idx])

    def result(self) -> pa.RecordBatch:
        query_idx, vec_id, score = map(np.ascontiguousarray, self._best)
        query_id = self._queries.ids[query_idx]
        return pa.record_batch({"query_id": query_id, "vec_id": vec_id, "score": score})

    def _start(self, tile: _VectorTile, pair_mask: np.ndarray) -> None:
        """Initialize the pruning thresholds by scoring the pairs with the highest upper bounds."""
        upper_bounds = self._queries.statistics[-1] @ tile.statistics[-1].T
        n_candidates = min(4 * self._k, len(tile.ids))
        candidate_idx = np.argpartition(-upper_bounds, n_candidates - 1, axis=1)[
            :, :n_candidates
        ].ravel()
        query_idx = np.repeat(np.arange(len(upper_bounds)), n_candidates)
        is_eligible = pair_mask[query_idx, candidate_idx]
        pair_mask[query_idx, candidate_idx] = False
        self._score(tile, query_idx[is_eligible], candidate_idx[is_eligible])

    def _score(
        self, tile: _VectorTile, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> None:
        queries = self._queries.exact
        candidates = tile.exact
        scores = np.empty(len(query_idx), np.int64)
        batch_size = max(1, SCORING_BATCH_SIZE // max(1, queries.shape[1]))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], candidates[candidate_idx[batch]]
            )
        for pair in np.flatnonzero(
            self._queries.squares[query_idx] * tile.squares[candidate_idx] > 2.0**124
        ):
            exact_score = queries[query_idx[pair]].astype(object) @ candidates[
                candidate_idx[pair]
            ].astype(object)
            scores[pair] = min(max(exact_score, _LONG.min), _LONG.max)

        qualifies = scores >= self._to_beat[query_idx]
        matches = np.hstack(
            [
                self._best,
                [
                    query_idx[qualifies],
                    tile.ids[candidate_idx[qualifies]],
                    scores[qualifies],
                ],
            ]
        )
        matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
        ranks = concat_ranges(0, np.diff(group_offsets(matches[0])))
        self._best, kth_best = (
            matches[:, ranks < self._k],
            matches[:, ranks == self._k - 1],
        )
        self._to_beat[kth_best[0]] = kth_best[2]

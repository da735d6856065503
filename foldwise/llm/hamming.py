"""Link 64-bit fingerprints within a Hamming distance threshold using pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their Hamming distance. Each fingerprint's distances to many pivots are precomputed,
pairs whose largest bound exceeds the threshold are pruned, and only the rest are compared exactly.

Pivot filtering alone would still visit a constant fraction of all pairs, so fingerprints are first
bucketed into small cells. No links are lost: when the bits are split into ``max_distance + 1``
bands, linked fingerprints match on at least one band. Cells that are still oversized, because the
corpus is very large or contains a dense cluster, are split again on the bits that vary within them.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    transform,
)

from foldwise.llm.arrays import run_start_mask
from foldwise.llm.spans import evaluate_once
from foldwise.operators.joins import join_lookup
from foldwise.operators.reshape import union_tables
from foldwise.workspace import materialize_parquet

PIVOTS = 32
PIVOT_SEED = 42
MAX_CELL_SIZE = 512

# A cell contains the fingerprints for which `fingerprint & mask == value`.
CELL_KEYS = ["mask", "value"]


def link_fingerprints(
    nodes: DataFrame, max_distance: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return (``node``, ``other``) edges that connect fingerprints within ``max_distance`` bits.

    ``nodes`` is a materialized table of distinct ``fingerprint`` values with unique ``node`` ids.
    Each cell emits at most one edge per node while preserving connectivity, so the output is not
    quadratic in cluster size. ``max_cell_size`` does not affect the connected components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")
    return (
        _assign_cells(nodes, max_distance, max_cell_size)
        .repartition(*CELL_KEYS)
        .sortWithinPartitions(*CELL_KEYS, "fingerprint")
        .mapInArrow(partial(_link_cells, max_distance), "node long, other long")
    )


def _assign_cells(nodes: DataFrame, max_distance: int, max_cell_size: int) -> DataFrame:
    """Replicate nodes into cells of bounded size so that every linked pair shares a cell."""
    # Cells above this size have more than max_distance varying bits, so every split makes progress.
    size_limit = max(max_cell_size, 2**max_distance)
    n_bands = max_distance + 1
    bit_masks = 1 << np.arange(64, dtype=np.int64)
    band_masks = lit(
        [int(bit_masks[band::n_bands].sum()) for band in range(n_bands)]
    ).cast("array<long>")
    pending = _split_cells(
        nodes.withColumns({"mask": lit(0).cast("long"), "parts": band_masks})
    )
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    finished = []
    while True:
        cell_stats = pending.groupBy(*CELL_KEYS).agg(
            count("*").alias("size"), varying_bits
        )
        oversized_cells = materialize_parquet(
            cell_stats.where(col("size") > size_limit), "crowded-cells"
        )
        if oversized_cells.isEmpty():
            return union_tables([*finished, pending])
        splits = oversized_cells.select(
            *CELL_KEYS, _split_bitmask(col("varying"), n_bands).alias("parts")
        )
        joined = join_lookup(pending, splits, CELL_KEYS)
        finished.append(joined.where(isnull("parts")).drop("parts"))
        pending = materialize_parquet(_split_cells(joined).distinct(), "cells")


def _split_cells(nodes: DataFrame) -> DataFrame:
    """Explode each node into one subcell per band mask in ``parts``."""
    mask = col("mask").bitwiseOR(col("part"))
    value = mask.bitwiseAND(col("fingerprint"))
    return nodes.withColumn("part", explode("parts")).select(
        mask.alias("mask"), value.alias("value"), "fingerprint", "node"
    )


def _split_bitmask(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits round-robin across ``n_bands`` masks."""
    one = lit(1).cast("long")
    bit_masks = transform(
        sequence(lit(0), lit(63)),
        lambda position: call_function("shiftleft", one, position),
    )

    def build_band_masks(set_bits: Column) -> Column:
        def build_mask(band: Column) -> Column:
            band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
            return aggregate(band_bits, one - 1, lambda mask, bit: mask.bitwiseOR(bit))

        return transform(sequence(lit(0), lit(n_bands - 1)), build_mask)

    return evaluate_once(
        F.filter(bit_masks, lambda bit: bits.bitwiseAND(bit) != 0), build_band_masks
    )


def _link_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(PIVOT_SEED).integers(0, 1 << 64, PIVOTS, np.uint64)
    for cell_ids, fingerprints, nodes in _rebatch_by_cell(batches):
        order = np.argsort(nodes)
        cell_ids = cell_ids[order]
        fingerprints = fingerprints[order]
        nodes = nodes[order]
        roots = np.arange(len(nodes))
        for left, right in find_near_pairs(
            cell_ids, fingerprints.view(np.uint64), pivots, max_distance
        ):
            _union_components(roots, left, right)
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def find_near_pairs(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs in the same cell and within ``max_distance`` bits."""
    # Sort by cell and distance to the first pivot so that a row's candidates directly follow it.
    sort_keys = cell_ids * 128 + np.bitwise_count(fingerprints ^ pivots[0])
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots[1:]).view(np.int8)
    left, lag = np.arange(len(sort_keys) - 1), 1
    while len(left):
        left = left[sort_keys[left + lag] - sort_keys[left] <= max_distance]
        candidates = left[
            np.abs(pivot_distances[left] - pivot_distances[left + lag]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + lag]
        )
        matches = candidates[distances <= max_distance]
        yield order[matches], order[matches + lag]
        lag += 1
        left = left[left + lag < len(sort_keys)]


def _rebatch_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Align sorted batches to cell boundaries, yielding cell ids, fingerprints and nodes."""
    carryover = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, np.stack([column.to_numpy() for column in batch.columns])]
        )
        cell_ids = np.cumsum(run_start_mask(rows[0]) | run_start_mask(rows[1]))
        is_complete = cell_ids < cell_ids.max(initial=0)
        yield cell_ids[is_complete], rows[2, is_complete], rows[3, is_complete]
        carryover = rows[:, ~is_complete]
    yield np.zeros_like(carryover[0]), carryover[2], carryover[3]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, pointing each index at its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left_roots = roots[left[is_disjoint]]
        right_roots = roots[right[is_disjoint]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

"""A word-level FM-index for a single shard, with vectorized batch queries.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Claude,
Navarro and Ordonez, "The wavelet matrix" (2015).
"""

import numpy as np

from foldwise.llm.arrays import run_start_mask, lengths_to_offsets

SAMPLE_STEP = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each iteration doubles the compared prefix length and re-sorts only the suffixes still tied.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied = np.arange(size)
    step = 1
    radix = max(size, int(ranks.max()) + 1)
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * radix + ranks[np.minimum(starts + step, size - 1)]
        order = np.argsort(keys)
        suffixes[tied] = starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step *= 2
    return suffixes


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector per level.

    The levels use the wavelet matrix layout, least significant bit first, so the sequence is
    stably sorted after the last level. Descending from a position with a symbol therefore returns
    the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions through all levels using ``symbols`` (default: those at ``positions``)."""
        for level, bits in enumerate(self._levels):
            is_set = bits[positions] if symbols is None else symbols & (1 << level) != 0
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """A substring index over a sequence of positive symbols. The sequence itself is not stored."""

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for slices of ``symbols``, where 0 means out of vocabulary.

        Returns the first suffix array row and the occurrence count for each slice.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        oov_prefix_sums = lengths_to_offsets(symbols == 0)
        bounds[1, oov_prefix_sums[starts + lengths] > oov_prefix_sums[starts]] = 0
        for n_matched in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((bounds[0] < bounds[1]) & (lengths > n_matched))
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            bounds[:, active] = self._preceding.descend(
                np.ascontiguousarray(bounds[:, active]), next_symbols
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            steps += 1
        return positions

"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch queries."""

from __future__ import annotations

import numpy as np

from clicktill.llm.arrays import lengths_to_offsets, run_start_mask

_SAMPLE_INTERVAL = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The input must end with a unique 0 sentinel."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    base, step = max(size, int(symbols.max()) + 1), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        step *= 2
    return order


class BitVector:
    """A packed bit vector with cumulative popcounts per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each (position, bit) pair to its index after a stable partition with zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self._zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree stored level by level, in the matrix layout of Claude and Navarro (2012).

    Levels split on the least significant bit first, so the leaves are sorted by symbol. Each rank
    therefore already includes the count of smaller symbols that an FM-index needs for LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all smaller symbols."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols >> level & 1)
        return positions

    def own_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the :meth:`rank` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.get(positions))
        return positions


class FmIndex:
    """A phrase index over positive symbols. Stores neither the input nor its full suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % _SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run backward search for each phrase ``symbols[start:start + length]``.

        Returns two rows holding the inclusive start and exclusive end of each phrase's suffix
        array interval. Symbol 0 never matches.
        """
        ranges = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (ranges[0, active] < ranges[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            ranges[:, active] = self._preceding.rank(
                next_symbols, ranges[:, active]
            ) * (next_symbols > 0)
        return ranges

    def locate(self, suffix_ranks: np.ndarray) -> np.ndarray:
        """Resolve suffix ranks to sequence positions by LF mapping back to a sampled position."""
        positions = np.empty(len(suffix_ranks), np.int64)
        pending = np.arange(len(suffix_ranks))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(suffix_ranks)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(suffix_ranks[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            suffix_ranks = self._preceding.own_rank(suffix_ranks[~is_sampled])
        return positions

"""FM-index over a single shard's symbols, with vectorized batch search."""

from __future__ import annotations

import numpy as np

from sessionlift.llm.arrays import lengths_to_offsets
from sessionlift.llm.suffix_array import suffix_array

_SAMPLE_RATE = 16
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


class _BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _BIT_MASKS[positions & 63] != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & (_BIT_MASKS[positions & 63] - 1)
        )


class _WaveletTree:
    """A wavelet tree with one bit vector per level, least significant bit first, so its leaves are sorted by symbol.

    Traversing from a position to a leaf therefore gives the number of smaller symbols plus the symbol's rank at that
    position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zero_bit_symbols = symbols.compress(~bits)
            self._levels.append((_BitVector(bits), len(zero_bit_symbols)))
            symbols = np.concatenate([zero_bit_symbols, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all symbols smaller than each query symbol, plus its own occurrences before the given position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, (bits, num_zeros) in enumerate(self._levels):
            is_one = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An index of positive ``symbols``: the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_order = suffix_array(text)
        is_sampled = suffix_order % _SAMPLE_RATE == 0
        self._size = len(text)
        self._transform = _WaveletTree(text[suffix_order - 1])
        self._sampled = _BitVector(is_sampled)
        self._samples = suffix_order[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each pattern ``symbols[start : start + length]``.

        Returns each pattern's first suffix array row and match count. Symbols absent from the text must be passed as 0.
        """
        row_ranges = np.repeat([[0], [self._size]], len(starts), axis=1)
        pending, suffix_length = np.arange(len(starts)), 0
        while len(pending):
            suffix_length += 1
            next_symbols = symbols[starts[pending] + lengths[pending] - suffix_length]
            row_ranges[:, pending[next_symbols == 0]] = 0
            pending = pending[next_symbols > 0]
            next_symbols = next_symbols[next_symbols > 0]
            row_ranges[:, pending] = self._transform.sorted_rank(
                row_ranges[:, pending], next_symbols
            )
            pending = pending[
                (row_ranges[0, pending] < row_ranges[1, pending])
                & (lengths[pending] > suffix_length)
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to the nearest sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions

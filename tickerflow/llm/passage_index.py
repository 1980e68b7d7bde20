"""A compressed full-text index of passages, searched backwards through a wavelet matrix.

The index reads a passage in blocks of several words: the suffix at a place is
the sequence of blocks that starts there, each following the last one without
overlap. One symbol then stands for a whole block, and a search for a window of
50 words takes as many steps as the window has blocks.
"""

from __future__ import annotations

import numpy as np

from tickerflow.llm.text_arrays import window_hashes


class WaveletMatrix:
    """Counts of any symbol before any place of a sequence, from one bit vector per level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def count(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each ``symbol`` occurs before ``lo`` and before ``hi``."""
        start = np.zeros(len(symbol), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)

            def moved(place: np.ndarray) -> np.ndarray:
                part = packed[place >> 6] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
                ones = before[place >> 6] + np.bitwise_count(part)
                return np.where(one, zeros + ones, place - ones)

            start, lo, hi = moved(start), moved(lo), moved(hi)
        return lo - start, hi - start


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the distinct ones, from 1."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    new[1:] = values[order[1:]] != values[order[:-1]]
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return ranks


class PassageIndex:
    """FM-index over passages given as one array of word hashes and their bounds.

    Holds 32-bit numbers only, so an index of 10,000 passages of 90 words is
    built within about 60 MB.
    """

    def __init__(self, values: np.ndarray, bounds: np.ndarray, block: int):
        self.block = block
        passage = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        left = bounds[1:].astype(np.int32)[passage] - np.arange(len(values), dtype=np.int32)  # words to the passage's end
        starts = np.flatnonzero(left >= block).astype(np.int32)  # places where a whole block starts
        self.symbols = np.zeros(len(values), np.int32)
        if len(starts):
            self.symbols[starts] = _dense_ranks(window_hashes(values, block)[starts])
        known = int(self.symbols.max(initial=0))
        # Sort suffixes by twice as many blocks each time.
        rank, step = self.symbols.copy(), block
        longest = int(np.diff(bounds).max(initial=1))
        while step < longest:
            pair = rank[starts].astype(np.int64) << 32
            more = np.flatnonzero(left[starts] > step)
            pair[more] |= rank[starts[more] + step]
            rank[starts] = _dense_ranks(pair)
            step *= 2
        order = starts[np.argsort(rank[starts], kind="stable")]
        ends = starts[left[starts] < 2 * block]
        # Empty suffixes come first; each is preceded by the last block of its sequence.
        prior = np.maximum(order - block, 0)
        has_prior = (order >= block) & (passage[prior] == passage[order])
        preceding = np.concatenate([self.symbols[ends], np.where(has_prior, self.symbols[prior], 0)])
        self.passages = np.concatenate([passage[ends], passage[order]])
        counts = np.bincount(self.symbols[starts], minlength=known + 1)[1:]
        self.first = len(ends) + np.concatenate([[0, 0], np.cumsum(counts)])
        self.preceding = WaveletMatrix(preceding, known)

    def search(self, places: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """Index rows [lo, hi) that begin with the ``blocks`` blocks at each of ``places``."""
        symbol = self.symbols[places + (blocks - 1) * self.block]
        lo, hi = self.first[symbol], self.first[symbol + 1]
        for step in reversed(range(blocks - 1)):
            symbol = self.symbols[places + step * self.block]
            lo, hi = self.preceding.count(symbol, lo, hi)
            lo, hi = lo + self.first[symbol], hi + self.first[symbol]
        return lo, hi

    def least(self, of_passage: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """The least value of ``of_passage`` over the passages in each range of rows."""
        if not len(lo):
            return lo
        ranges, which = np.unique(lo.astype(np.int64) << 32 | hi, return_inverse=True)
        values = np.append(of_passage[self.passages], np.iinfo(np.int64).max)
        edges = np.column_stack([ranges >> 32, ranges & 0xFFFFFFFF]).ravel()
        return np.minimum.reduceat(values, edges)[::2][which]

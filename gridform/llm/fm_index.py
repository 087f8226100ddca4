"""FM-index over numbered words, searched for many phrases at once with numpy."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank and access over a sequence of numbers, one packed bit row for each binary digit."""

    def __init__(self, sequence: np.ndarray):
        self.n = len(sequence)
        self.digits = max(1, int(sequence.max(initial=0)).bit_length())
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        for digit in reversed(range(self.digits)):
            bits = (sequence >> digit & 1).astype(bool)
            packed = np.zeros(self.n // 64 + 1, dtype=np.uint64)
            packed.view(np.uint8)[: (self.n + 7) // 8] = np.packbits(bits, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((packed, before, self.n - int(before[-1])))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        packed, before, _ = self.rows[level]
        block, offset = at >> 6, (at & 63).astype(np.uint64)
        return before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << offset) - np.uint64(1)))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``at``."""
        start, end = np.zeros_like(at), at
        for level in range(self.digits):
            one = (symbol >> (self.digits - 1 - level) & 1).astype(bool)
            start_ones, end_ones, zeros = self._ones(level, start), self._ones(level, end), self.rows[level][2]
            start = np.where(one, zeros + start_ones, start - start_ones)
            end = np.where(one, zeros + end_ones, end - end_ones)
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at positions ``at``."""
        symbol = np.zeros_like(at)
        for packed, before, zeros in self.rows:
            bit = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            offset = (at & 63).astype(np.uint64)
            ones = before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << offset) - np.uint64(1)))
            at = np.where(bit == 1, zeros + ones, at - ones)
            symbol = symbol << 1 | bit
        return symbol


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling. Each 0 in ``text`` ends a run and differs from every other 0."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()))
    n, step = len(text), 1
    while True:
        next_rank = np.zeros(n, dtype=np.int64)
        next_rank[:-step] = rank[step:] + 1
        key = rank * (int(rank.max(initial=0)) + n + 2) + next_rank
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """Index of one text of word numbers from 1; 0 ends a run that no phrase crosses, and the text."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        order = suffix_order(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.turned = WaveletMatrix(text[order - 1])  # the last 0 stands before the first word
        known = (order % sample == 0) | (text[order - 1] == 0)  # no walk passes the start of a run
        self.known, self.samples = known, order[known]
        self.nth = np.cumsum(known) - 1

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [start, end) of phrases, one a row, aligned to the right and filled up with 0."""
        n = self.turned.n
        start, end = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), n, dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((sizes >= back) & (start < end))
            word = phrases[live, -back]
            there = word < len(self.before) - 1
            end[live[~there]] = start[live[~there]]
            live, word = live[there], word[there]
            start[live] = self.before[word] + self.turned.rank(word, start[live])
            end[live] = self.before[word] + self.turned.rank(word, end[live])
        return start, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back from each to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(~self.known[rows])
        while len(walking):
            word = self.turned.access(rows[walking])
            rows[walking] = self.before[word] + self.turned.rank(word, rows[walking])
            steps[walking] += 1
            walking = walking[~self.known[rows[walking]]]
        return self.samples[self.nth[rows]] + steps

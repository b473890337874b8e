"""Canonical, length-limited Huffman codes, written and read with whole-array operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Tokens between two places from which decoding can start.
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths, at most ``limit`` bits, of an optimal prefix code (package-merge); 0 where a count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    rows = []
    packages = np.zeros(0)
    for _ in range(limit):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        rows.append(order < len(leaves))
        weights = weights[order]
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for is_leaf in reversed(rows):
        chosen = int(is_leaf[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


@dataclass
class Code:
    """The canonical code of given lengths: codes in order of length, then of id."""

    lengths: np.ndarray
    limit: int

    def __post_init__(self):
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        widths = self.lengths[order].astype(np.int64)
        ends = np.cumsum(1 << (self.limit - widths))
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = (ends - (1 << (self.limit - widths))) >> (self.limit - widths)
        self.ids = np.zeros(1 << self.limit, np.uint32)
        filled = np.repeat(order, 1 << (self.limit - widths))
        self.ids[:len(filled)] = filled
        self.widths = self.lengths[self.ids].astype(np.uint64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` as 64-bit words, and the bit at which every CHECKPOINT-th id begins."""
        widths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(widths)
        starts = ends - widths
        words = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        if len(ids):
            codes, word = self.codes[ids], starts >> 6
            over = (starts & 63) + widths - 64
            shifted = np.where(over > 0, codes >> np.maximum(over, 0).astype(np.uint64),
                               codes << np.maximum(-over, 0).astype(np.uint64))
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            words[word[first]] = np.bitwise_or.reduceat(shifted, first)
            cut = np.flatnonzero(over > 0)
            words[word[cut] + 1] |= codes[cut] << (64 - over[cut]).astype(np.uint64)
        return words.astype("<u8").tobytes(), starts[::CHECKPOINT]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of encoded bits, read from all checkpoints at the same time."""
        words = np.append(np.frombuffer(bits, "<u8"), np.zeros(1, np.uint64))
        at = checkpoints.astype(np.uint64)
        last, one, top = np.uint64(64 * (len(words) - 2)), np.uint64(1), np.uint64(64 - self.limit)
        out = np.zeros((CHECKPOINT, len(at)), np.uint32)
        for row in out:
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            seen = (words[word] << bit | (words[word + 1] >> one) >> (np.uint64(63) - bit)) >> top
            row[:] = self.ids[seen]
            at = np.minimum(at + self.widths[seen], last)
        return out.T.reshape(-1)[:n]

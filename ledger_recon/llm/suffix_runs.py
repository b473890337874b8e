"""Sorted runs of byte strings: front coding, and merging without comparing known prefixes."""

from __future__ import annotations

import numpy as np


def front_coded(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Front-code sorted strings: shared prefix lengths, rest lengths and the joined rests."""
    shared = np.zeros(len(strings), np.int32)
    for i in range(1, len(strings)):
        shared[i] = common_prefix(strings[i - 1], strings[i], 0)
    rests = [s[n:] for s, n in zip(strings, shared.tolist())]
    return shared, np.fromiter(map(len, rests), np.int32, len(rests)), b"".join(rests)


def decoded(shared: np.ndarray, lengths: np.ndarray, rests: bytes):
    """The strings of a front-coded run, each with the prefix length shared with the one before."""
    at, last = 0, b""
    for n, size in zip(shared.tolist(), lengths.tolist()):
        last = last[:n] + rests[at:at + size]
        at += size
        yield n, last


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes already."""
    end = min(len(a), len(b))
    step = 16
    while known < end:
        stop = min(known + step, end)
        if a[known:stop] == b[known:stop]:
            known, step = stop, step * 2
        elif stop - known == 1:
            return known
        else:
            step, end = (stop - known) // 2, stop
    return known


def merged(runs: list):
    """Merge decoded runs with a loser tree; yields (shared prefix, string, run number).

    Every waiting string carries the length of the prefix it shares with the
    last one given out. Of two strings the one that shares more comes first;
    only if both share equally much are their bytes compared, from there on.
    """
    heads = [next(r, None) for r in runs]
    size = 1
    while size < len(runs):
        size *= 2
    shared = [0] * size
    strings: list = [h[1] if h else None for h in heads] + [None] * (size - len(heads))

    def beats(a: int, b: int) -> bool:
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return y is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        n = common_prefix(x, y, shared[a])
        first = x[n:n + 1] <= y[n:n + 1]
        shared[b if first else a] = n
        return first

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1) if size > 1 else 0
    out = 0
    while strings[winner] is not None:
        yield out, strings[winner], winner
        head = next(runs[winner], None)
        shared[winner], strings[winner] = head or (0, None)
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        out = shared[winner]

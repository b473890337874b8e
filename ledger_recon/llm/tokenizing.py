"""Token ids of whole texts, by tokenizer files on the executors."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: The characters with the Unicode property White_Space, which split patterns mean by \s, for use in a set.
SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_SIGNS = r"!-/:-@\[-`{-~"
_CHUNK = re.compile(f"[{SPACE}]*[{_LETTERS}]++(?=[{SPACE}{_SIGNS}]|\\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_JOINED = 256
_OPENING = frozenset(" \n")
_MOST_CACHED = 600_000
_LONGEST_CACHED = 64
_BATCH_CHARACTERS = 1 << 21


class ChunkEncoder:
    """Encode texts chunk by chunk, each distinct chunk once.

    A byte-level tokenizer never forms a token over the place where white
    space follows another character, or a sign follows a letter or digit. Texts
    are cut there, which leaves chunks that recur all the time, and the library
    encodes only those not seen yet.
    When too many are known, those that have not come up again are forgotten.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(_CHUNK.findall(text or ""))
            size += len(text or "")
            if size >= _BATCH_CHARACTERS:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _new(self, chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode unknown chunks, those that open with white space many at a time as one text."""
        words = [c for c in chunks if c[0] in _OPENING and not c[-1].isspace()]
        others = list(set(chunks).difference(words))
        for c, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            yield c, array("I", e.ids).tobytes()
        groups = [words[i:i + _JOINED] for i in range(0, len(words), _JOINED)]
        for group, e in zip(groups, self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)):
            ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)))
            first = np.fromiter((a for a, _ in e.offsets), np.int64, len(e))
            cuts = (4 * np.searchsorted(first, ends)).tolist()
            ids = array("I", e.ids).tobytes()
            yield from zip(group, (ids[a:z] for a, z in zip([0, *cuts], cuts)))

    def _encode(self, texts: list[list[str]]) -> list[bytes]:
        known = self.known
        chunks = set().union(*texts)
        new = list(chunks.difference(known))
        self.again |= chunks.difference(new)
        known.update(self._new(new))
        out = [b"".join(map(known.__getitem__, t)) for t in texts]
        for c in new:
            if len(c) > _LONGEST_CACHED:
                del known[c]
        if len(known) > _MOST_CACHED:
            self.known = {c: known[c] for c in self.again if c in known}
            self.again = set()
        return out


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file, with what it has learned so far."""
    return ChunkEncoder(tokenizer_file)

"""Byte-level BPE ids of whole texts by a local rank file, and their bytes again."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.tokenizing import SPACE

#: The split pattern that goes with the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_TEXT = 1 << 16
_LONG_SPACE = re.compile(f"[{SPACE}]{{4096,}}")
_BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


@lru_cache(maxsize=2)
def encodings(rank_file: str, pattern: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding of a rank file, and one that takes a run of white space as one match."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tuple(tiktoken.Encoding(name, pat_str=p, mergeable_ranks=ranks, special_tokens={})
                 for name, p in (("text", pattern), ("space", r"\s+")))


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a long text where no match of the split pattern reaches over; says of each part if it is all space.

    Matches end where white space begins. Very long runs of white space, which
    overflow the pattern's look-ahead, come apart: up to their last character,
    if a word follows, since that one goes with the word.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from ((p, False) for p in _at_boundaries(text[at:run.start()]))
        yield text[run.start():end], True
        at = end
    yield from ((p, False) for p in _at_boundaries(text[at:]))


def _at_boundaries(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > _LONG_TEXT and (m := _BOUNDARY.search(text, at + _LONG_TEXT)):
        yield text[at:m.start()]
        at = m.start()
    yield text[at:]


def _sliced(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Smaller batches, since ids take many times the memory of their text while they are Python integers."""
    for b in batches:
        for i in range(0, b.num_rows, rows):
            yield b.slice(i, rows)


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of each text: ``id_col`` and ``ids`` (array<int>), one row per input row.

    Null and empty texts have no ids. Strings that name special tokens are
    ordinary text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        plain, space = encodings(rank_file, pattern)
        for b in _sliced(batches):
            ids = []
            for text in b["text"].to_pylist():
                if text is None or len(text) <= 4096:
                    ids.append(plain.encode_ordinary(text or ""))
                else:
                    ids.append([i for part, blank in parts(text) for i in (space if blank else plain).encode_ordinary(part)])
            yield pa.record_batch([b["id"], pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, rank_file: str, ids_col: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the raw bytes that a row's ids stand for; a null list has none.

    Bytes, not text: the ids of a part of a text may begin or end within a character.
    """
    def run(batches):
        plain, _ = encodings(rank_file, pattern)
        for b in _sliced(batches):
            found = [plain.decode_bytes(ids or []) for ids in b[ids_col].to_pylist()]
            yield pa.record_batch([*b.columns, pa.array(found, pa.binary())], [*b.schema.names, "decoded"])
    tokens = tokens.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{schema}, decoded binary")

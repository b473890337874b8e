"""Passages of several words that occur more than once, wherever lines begin and end.

Every run of ``FEWEST_WORDS`` words is a window. The anchor of a window is its
``GRAM``-word piece with the smallest hash, so equal windows have equal anchors,
and neighbouring windows mostly share theirs. Only windows whose anchor occurs
again are counted; overlapping repeated windows are joined to passages.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.buckets import whole_groups
from ledger_recon.session import saved

#: A near copy at a shingle similarity of 0.8, its words in the same order, still holds an equal run of 24 words.
FEWEST_WORDS = 20
GRAM = 8
_SLICE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)


@lru_cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)])
                 for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def windows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the anchor of each window of a text; case and white space do not count."""
    words = (text or "").encode().lower().split()
    found = [_windows(words[i:i + _SLICE + FEWEST_WORDS - 1]) for i in range(0, len(words) - FEWEST_WORDS + 1, _SLICE)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    power, inverse = _powers(1 << len(data).bit_length())
    sums = np.cumsum(_BYTES[data] * power[:len(data)])
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    before, upto, shift = np.r_[np.uint64(0), sums[ends[:-1]]], sums[ends], inverse[starts]

    def runs(n):
        h = (upto[n - 1:] - before[:len(before) - n + 1]) * shift[:len(shift) - n + 1]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))
    low, size, width = runs(GRAM), 1, FEWEST_WORDS - GRAM + 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    if width > size:
        low = np.minimum(low[:size - width], low[width - size:])
    return runs(FEWEST_WORDS).view(np.int64), low.view(np.int64)


def _anchor_rows(batches):
    """One row for each stretch of windows with the same anchor, one more if windows recur within the text."""
    for b in batches:
        rows, found = [], [np.zeros(0, np.int64)]
        for text in b["text"].to_pylist():
            hashes, own = windows(text)
            anchors = own[np.flatnonzero(np.r_[True, own[1:] != own[:-1]])] if len(own) else own
            ordered = np.sort(hashes)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(twice):
                anchors = np.r_[anchors, np.unique(own[np.isin(hashes, twice)])]
            found.append(anchors)
            rows.append(len(anchors))
        yield pa.record_batch([b["digest"].take(pa.array(np.repeat(np.arange(len(rows)), rows))),
                               pa.array(np.concatenate(found))], ["digest", "anchor"])


def _window_rows(batches):
    """The windows whose anchor occurs again; ``again`` marks those that stand earlier in the same text."""
    for b in batches:
        for i, text in enumerate(b["text"].to_pylist()):
            hashes, own = windows(text)
            at = np.flatnonzero(np.isin(own, b["anchors"][i].values.to_numpy()))
            again = np.ones(len(at), bool)
            again[np.unique(hashes[at], return_index=True)[1]] = False
            same = pa.array(np.full(len(at), i))
            yield pa.record_batch([b["text_key"].take(same), b["id"].take(same), b["copies"].take(same),
                                   pa.array(at.astype(np.int32)), pa.array(hashes[at]), pa.array(again)],
                                  ["text_key", "id", "copies", "place", "window", "again"])


def _joined(batches):
    """Join neighbouring windows that were first seen in the same document."""
    for table, starts in whole_groups(batches, ["text_key"]):
        place, removed = table["place"].to_numpy(), table["removed"].to_numpy()
        group = pc.dictionary_encode(table["group_id"].combine_chunks(), null_encoding="encode")
        group = (group.combine_chunks() if isinstance(group, pa.ChunkedArray) else group).indices.to_numpy()
        new = np.r_[True, (place[1:] != place[:-1] + 1) | (removed[1:] != removed[:-1]) | (group[1:] != group[:-1])]
        new[starts[:-1]] = True
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(place)] - 1
        rows = table.take(pa.array(first)).select(["text_key", "id", "group_id", "removed"]).combine_chunks()
        rows = rows.append_column("first_word", pa.array(place[first])).append_column(
            "end_word", pa.array(place[last] + np.int32(FEWEST_WORDS))).append_column(
            "places", pa.array(np.maximum.reduceat(table["places"].to_numpy(), first)))
        yield from rows.to_batches()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``FEWEST_WORDS`` words or more that occur again, in the same document or another.

    Words are separated by white space, line breaks included; the case of
    A-Z does not count. Every word of a run of ``FEWEST_WORDS`` words that also stands
    elsewhere lies in a passage. Returns one row for each passage: ``id_col``,
    ``first_word`` and ``end_word`` (word numbers from 0, the end not included),
    ``group_id`` (smallest id of a document that holds it), ``places`` (how
    often its most frequent run occurs) and ``removed``, true for all but the
    first place in order of id and word. Neighbouring passages of different
    groups may overlap.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.unhex(F.md5(text_col)).alias("digest"))
    kind = keyed.schema["id"].dataType.simpleString()
    found = saved(keyed.select("digest", "text").mapInArrow(_anchor_rows, "digest binary, anchor bigint"),
                  "passage-anchors", "zstd")
    twice = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = found.join(twice, "anchor", "left_semi").groupBy("digest").agg(F.collect_set("anchor").alias("anchors"))
    # Copies of a whole text are looked at once and counted.
    texts = keyed.groupBy("digest").agg(F.first("text").alias("text"), F.min("id").alias("id"),
                                        F.count(F.lit(1)).alias("copies"))
    # Windows name their text by its smallest id and a short hash, which tells texts apart whose ids are equal.
    short = F.xxhash64("digest").alias("text_key")
    seen = saved(texts.join(met, "digest").select(short, "id", "copies", "text", "anchors").mapInArrow(
        _window_rows, f"text_key bigint, id {kind}, copies bigint, place int, window bigint, again boolean"),
                 "windows", "zstd")
    counts = seen.groupBy("window").agg(F.sum("copies").alias("places"), F.min("id").alias("group_id")).filter("places > 1")
    passages = (seen.join(counts, "window")
                .select("text_key", "id", "place", "group_id", "places",
                        (F.col("again") | ~F.col("id").eqNullSafe(F.col("group_id"))).alias("removed"))
                .repartition("text_key", "id").sortWithinPartitions("text_key", "id", "place")
                .mapInArrow(_joined, f"text_key bigint, id {kind}, group_id {kind}, removed boolean, "
                                     "first_word int, end_word int, places bigint"))
    first = keyed.groupBy("digest").agg(F.min("id").alias("first_id"))
    copies = keyed.select("digest", F.col("id").alias("copy")).join(first, "digest").select(short, "first_id", "copy")
    same = (passages.text_key == copies.text_key) & passages.id.eqNullSafe(copies.first_id)
    return passages.join(copies, same).select(
        F.col("copy").alias(id_col), "first_word", "end_word", "group_id", "places",
        (F.col("removed") | ~F.col("copy").eqNullSafe(F.col("id"))).alias("removed"))

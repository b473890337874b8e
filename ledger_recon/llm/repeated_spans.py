"""Remove long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would find every repeated string of
``length`` bytes, but it holds one suffix per byte. Here only suffixes at
anchors are sorted. The anchor of a string is its ``GRAM``-byte piece with the
smallest hash, so equal strings have equal anchors at equal places, and about
one byte in 170 is an anchor. Anchors that occur once in the corpus are
dropped first. The text around the others is sorted in runs, the runs are
exchanged front-coded and merged, and strings that share an anchor are then
next to each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.suffix_runs import decoded, front_coded, merged
from ledger_recon.session import saved

GRAM = 64
#: Anchors with more occurrences are resolved by comparing hashes of their strings instead of in one merge.
MOST_IN_GROUP = 4096
#: Strings that are compared by hash at once.
BLOCK_STRINGS = 1 << 20
#: Anchor occurrences that one merge takes in.
MERGE_ROWS = 50_000
_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all strings of ``length`` bytes in ``data`` (uint8), by doubling."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    power, size, factor = _BYTES[data], 1, _BASE
    out, done = None, 0
    while True:
        by = np.uint64(factor)
        if length & size:
            n = len(data) - length + 1
            part = power[done:done + n]
            out = part if out is None else out * by + part
            done += size
        if size * 2 > length:
            break
        power = power[:-size] * by + power[size:]
        size, factor = size * 2, factor * factor % (1 << 64)
    out = out ^ (out >> np.uint64(32))
    return out * np.uint64(0xD6E8FEB86659FD93)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: hash, place, first and last start of the strings it stands for."""
    found = [_anchors(data[i:i + _SLICE + length - 1], i, length)
             for i in range(0, max(1, len(data) - length + 1), _SLICE)]
    return tuple(np.concatenate(x) for x in zip(*found))


def _anchors(data: np.ndarray, offset: int, length: int):
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    grams = string_hashes(data, GRAM)
    place = np.uint64((1 << 32) - 1)
    # Hash above, place below: the minimum is the leftmost gram with the smallest hash.
    low = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    size, width = 1, length - GRAM + 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    if width > size:
        low = np.minimum(low[:size - width], low[width - size:])
    at = (low & place).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    return grams[at[first]], at[first] + offset, first + offset, last + offset


def repeated_spans(docs: DataFrame, text_col: str = "text", length: int = 400,
                   most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """Every string of ``length`` bytes that also starts elsewhere, as spans per distinct text.

    Returns ``text_key`` (MD5 of the text) and ``spans``, an array of
    (first, end) byte positions that may overlap. Texts without such a string
    have no row. A text that several rows hold is repeated in itself.

    Anchors with more than ``most_in_group`` occurrences would make a merge
    too large; the strings around them are compared by hash, with the same
    result. A task first settles what recurs among its own texts, so a very
    frequent string is sent on once for each task, not once for each place.
    """
    texts = docs.select(F.md5(text_col).alias("text_key"), F.col(text_col).alias("text")).filter(
        F.octet_length("text") >= length)
    found = saved(texts.mapInArrow(lambda b: _anchor_rows(b, length),
                                   "text_key string, gram bigint, place bigint, first bigint, last bigint"), "anchors")
    counts = (found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .withColumn("frequent", F.col("n") > most_in_group))
    again = saved(found.join(counts, "gram").groupBy("text_key", "frequent").agg(
        F.collect_set(F.struct("gram", "place", "first", "last")).alias("anchors"),
        F.count(F.lit(1)).alias("n"), F.sum(F.col("last") - F.col("first") + 1).alias("strings")), "repeated-anchors")
    total = {r["frequent"]: r for r in again.groupBy("frequent").agg(F.sum("n").alias("n"), F.sum("strings").alias("strings")).collect()}
    parts = max(1, -(-total[False]["n"] // MERGE_ROWS)) if False in total else 1
    runs = (texts.join(again.filter("not frequent").select("text_key", "anchors"), "text_key")
            .mapInArrow(lambda b: _sorted_runs(b, length, parts), RUN_SCHEMA))
    spans = runs.groupBy("part").applyInArrow(lambda t: _merge(t, length), SPAN)
    if True in total:
        blocks = -(-total[True]["strings"] // BLOCK_STRINGS)
        frequent = texts.join(again.filter("frequent").select("text_key", "anchors"), "text_key")
        dealt = saved(frequent.mapInArrow(lambda b: _dealt_strings(b, length, blocks), f"{SPAN}, block int, strings binary"), "strings")
        met = dealt.filter("block is not null").groupBy("block").applyInArrow(lambda t: _met_strings(t, length), SPAN)
        spans = spans.unionByName(dealt.filter("block is null").select("text_key", "first", "end")).unionByName(met)
    return spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Cut every byte out of the texts that lies in a string found more than once.

    A string of ``length`` bytes counts as found again wherever else it
    starts, in the same text or another, overlaps included; all its places are
    cut. Strings never reach over the end of a text. Returns one row per input
    row: ``id_col``, ``n_bytes``, ``removed`` (array of (first, end), in
    order, apart from each other) and ``kept`` (binary, what is left). A null
    text counts as empty; texts shorter than ``length`` stay whole.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_spans(rows, "text", length)
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.withColumn("text_key", F.md5("text")).join(spans, "text_key", "left").select("id", "text", "spans")
            .mapInArrow(_cut, f"id {kind}, n_bytes bigint, removed array<struct<first: bigint, end: bigint>>, kept binary")
            .withColumnRenamed("id", id_col))


SPAN = "text_key string, first bigint, end bigint"
RUN_SCHEMA = "part int, shared binary, lengths binary, rests binary, keys binary, places binary"
_RUN_BYTES = 32 << 20
_HASH_BYTES = 1 << 20


def _anchor_rows(batches, length):
    for b in batches:
        keys, columns = [], []
        for key, text in zip(b["text_key"].to_pylist(), b["text"].to_pylist()):
            found = anchors(np.frombuffer(text.encode(), np.uint8), length)
            keys += [key] * len(found[0])
            columns.append(found)
        gram, *places = (np.concatenate(c) for c in zip(*columns)) if columns else (np.zeros(0, np.uint64),) * 4
        yield pa.record_batch([pa.array(keys, pa.string()), gram.view(np.int64), *(x.astype(np.int64) for x in places)],
                              ["text_key", "gram", "place", "first", "last"])


def _around_anchors(batches):
    """Each text's key and bytes with the columns of its repeated anchors."""
    for b in batches:
        lists = b["anchors"]
        ends = lists.offsets.to_numpy()
        flat = lists.values
        columns = [flat.field(n).to_numpy() for n in ("gram", "place", "first", "last")]
        for i, (key, text) in enumerate(zip(b["text_key"].to_pylist(), b["text"].to_pylist())):
            yield key, text.encode(), [c[ends[i]:ends[i + 1]] for c in columns]


def _sorted_runs(batches, length, parts):
    """Sort the text around anchors, from the anchor on and then what is before it, in one run per part."""
    waiting, size = {}, 0
    for key, data, (gram, place, first, last) in _around_anchors(batches):
        raw = bytes.fromhex(key)
        for part, p, a, z in zip((gram.view(np.uint64) % np.uint64(parts)).tolist(), place.tolist(), first.tolist(),
                                 last.tolist()):
            entry = data[p:z + length] + data[a:p] + (p - a).to_bytes(2, "big")
            waiting.setdefault(part, []).append((entry, raw, p))
            size += len(entry)
        if size > _RUN_BYTES:
            yield _run_rows(waiting)
            waiting, size = {}, 0
    if waiting:
        yield _run_rows(waiting)


def _run_rows(waiting):
    rows = []
    for part, entries in waiting.items():
        entries.sort()
        shared, lengths, rests = front_coded([e[0] for e in entries])
        rows.append((part, shared.tobytes(), lengths.tobytes(), rests, b"".join(e[1] for e in entries),
                     np.array([e[2] for e in entries], np.int64).tobytes()))
    names = [f.split()[0] for f in RUN_SCHEMA.split(", ")]
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _merge(table, length):
    """Merge a part's runs and find the strings that entries with a common anchor share."""
    runs = table.to_pylist()
    places = [np.frombuffer(r["places"], np.int64) for r in runs]
    streams = [decoded(np.frombuffer(r["shared"], np.int32), np.frombuffer(r["lengths"], np.int32), r["rests"])
               for r in runs]
    given = [0] * len(runs)
    out = ([], [], [])
    group, waiting, size = [], [], 0

    def close(group):
        """Hand a group on; an anchor with one occurrence shares nothing."""
        if len(group) > 1 or len(group[0][1]) > 1:
            waiting.append(group)
            return sum(len(e[0]) for e in group)
        return 0

    last = None
    for shared, entry, r in merged(streams):
        owner = runs[r]["keys"][16 * given[r]:16 * given[r] + 16], int(places[r][given[r]])
        given[r] += 1
        if group and shared < GRAM:
            size += close(group)
            group = []
            if size > _HASH_BYTES:
                _shared_strings(waiting, length, out)
                waiting, size = [], 0
        if group and entry == last:
            group[-1][1].append(owner)
        else:
            group.append((entry, [owner]))
        last = entry
    if group:
        close(group)
    _shared_strings(waiting, length, out)
    return pa.table([pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())],
                    ["text_key", "first", "end"])


def _shared_strings(groups, length, out):
    """For each entry, the stretch of its strings that occur in another entry of its group too."""
    entries = [(number, e, owners) for number, g in enumerate(groups) for e, owners in g]
    if not entries:
        return
    before = [int.from_bytes(e[-2:], "big") for _, e, _ in entries]
    texts = [e[len(e) - 2 - n:-2] + e[:len(e) - 2 - n] for (_, e, _), n in zip(entries, before)]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    strings = sizes - length + 1
    starts = np.cumsum(strings) - strings
    inside = np.arange(strings.sum()) - np.repeat(starts, strings)
    hashes = string_hashes(np.frombuffer(b"".join(texts), np.uint8), length)[
        inside + np.repeat(np.cumsum(sizes) - sizes, strings)]
    number = np.array([n for n, _, _ in entries], np.uint64)
    hashes = hashes ^ np.repeat(number * np.uint64(_BASE), strings)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.repeat(np.array([len(o) > 1 for _, _, o in entries]), strings)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    first = np.minimum.reduceat(np.where(twice, inside, 1 << 40), starts)
    last = np.maximum.reduceat(np.where(twice, inside, -1), starts)
    for (_, _, owners), n, a, z in zip(entries, before, first.tolist(), last.tolist()):
        if z >= 0:
            for key, place in owners:
                out[0].append(key.hex())
                out[1].append(place - n + a)
                out[2].append(place - n + z + length)


#: A string with the MD5 of its text and its place there; a place of -1 means that its texts know of the repeat already.
_STRING = np.dtype([("hash", "<u8"), ("gram", "<u8"), ("key", "S16"), ("place", "<i8")])


def _spans(keys: np.ndarray, places: np.ndarray, length: int) -> list[pa.Array]:
    """Strings of ``length`` bytes, sorted by text and place, joined where they follow each other.

    Copies of a text have the same key, so that each of their places comes several times.
    """
    new = np.r_[True, (keys[1:] != keys[:-1]) | (places[1:] > places[:-1] + 1)] if len(keys) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(keys)][:len(first)] - 1
    # NumPy drops zero bytes at the end of a key.
    return [pa.array([k.ljust(16, b"\0").hex() for k in keys[first].tolist()], pa.string()), pa.array(places[first]),
            pa.array(places[last] + length)]


def _recurring(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings sorted by hash; says which are not alone, and which are the first of their kind."""
    strings = strings[np.lexsort((strings["gram"], strings["hash"]))]
    same = (strings["hash"][1:] == strings["hash"][:-1]) & (strings["gram"][1:] == strings["gram"][:-1])
    return strings, np.r_[same, False] | np.r_[False, same], ~np.r_[False, same]


def _places(strings: np.ndarray, length: int) -> list[pa.Array]:
    found = strings[np.lexsort((strings["place"], strings["key"]))]
    return _spans(found["key"], found["place"], length)


def _dealt_strings(batches, length, blocks):
    """Spans of strings that recur among a task's own texts, and one of each string for comparison with other tasks."""
    waiting, size = [], 0
    for key, data, (gram, _, first, last) in _around_anchors(batches):
        data = np.frombuffer(data, np.uint8)
        for g, a, z in zip(gram.view(np.uint64), first, last):
            own = np.empty(z - a + 1, _STRING)
            own["hash"], own["gram"] = string_hashes(data[a:z + length], length), g
            own["key"], own["place"] = bytes.fromhex(key), np.arange(a, z + 1)
            waiting.append(own)
            size += len(own)
            if size >= BLOCK_STRINGS:
                yield _deal(np.concatenate(waiting), length, blocks)
                waiting, size = [], 0
    if waiting:
        yield _deal(np.concatenate(waiting), length, blocks)


def _deal(strings, length, blocks):
    strings, known, first = _recurring(strings)
    spans = _places(strings[known], length)
    strings["place"][known] = -1
    strings = strings[first]
    # Blocks are ranges of hashes, so that each is a slice of the sorted strings.
    block = ((strings["hash"] >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)
    edges = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
    none = len(edges) - 1
    columns = [pa.concat_arrays([s, pa.nulls(none, s.type)]) for s in spans]
    return pa.record_batch([
        *columns, pa.concat_arrays([pa.nulls(len(spans[0]), pa.int32()), pa.array(block[edges[:-1]])]),
        pa.array([None] * len(spans[0]) + [strings[a:z].tobytes() for a, z in zip(edges[:-1], edges[1:])], pa.binary())],
        ["text_key", "first", "end", "block", "strings"])


def _met_strings(table, length):
    """Spans of a block's strings that several tasks have sent."""
    strings, known, _ = _recurring(np.concatenate([np.frombuffer(x, _STRING) for x in table["strings"].to_pylist()]))
    return pa.table(_places(strings[known & (strings["place"] >= 0)], length), ["text_key", "first", "end"])


def _cut(batches):
    for b in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(b["text"].to_pylist(), b["spans"].to_pylist()):
            data = text.encode()
            runs = []
            for first, end in sorted((s["first"], s["end"]) for s in spans or ()):
                if runs and first <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([first, end])
            edges = [0, *(x for r in runs for x in r), len(data)]
            sizes.append(len(data))
            removed.append([{"first": a, "end": z} for a, z in runs])
            kept.append(b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([b["id"], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                              ["id", "n_bytes", "removed", "kept"])

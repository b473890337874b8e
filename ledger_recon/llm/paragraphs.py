"""Near-duplicate paragraphs by MinHash banding and exact Jaccard similarity.

Paragraphs are lines. Each gets a MinHash signature over its word shingles,
cut into bands; paragraphs with an equal band are compared exactly, and linked
ones form groups of which the first paragraph stays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.buckets import spanning_links, tiled, whole_groups
from ledger_recon.operators.components import connected_components
from ledger_recon.session import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shorter lines recur in sound texts, as headings and notices do.
FEWEST_WORDS = 20
#: A pair at the similarity of 0.8 shares a band of four hashes with probability 0.41, one of 12 bands with 0.998.
BANDS, ROWS = 12, 4
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)
_MIX = _RANDOM.integers(1, 1 << 63, ROWS, np.uint64) | np.uint64(1)


def shingles(words: list[bytes]) -> set[bytes]:
    """The distinct word shingles of a paragraph; one with fewer words is a shingle itself."""
    return set(map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))) or {b" ".join(words)}


def bands(found: set[bytes]) -> np.ndarray:
    """One hash for each band of the MinHash signature; no two bands share values."""
    h = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    mixed = h[:, None] * _FACTORS
    low = (mixed ^ (mixed >> np.uint64(29))).min(0).reshape(BANDS, ROWS)
    return ((low * _MIX).sum(1, dtype=np.uint64) * _FACTORS[0] + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _split(batches):
    for b in batches:
        rows, number, keys, texts, signature = [], [], [], [], []
        for i, text in enumerate(b["text"].to_pylist()):
            for n, line in enumerate((text or "").encode().split(b"\n")):
                words = line.lower().split()
                if len(words) >= FEWEST_WORDS:
                    rows.append(i)
                    number.append(n)
                    texts.append(b" ".join(words))
                    keys.append(hashlib.md5(texts[-1]).digest())
                    signature.append(bands(shingles(words)))
        yield pa.record_batch([b["id"].take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()),
                               pa.array(keys, pa.binary()), pa.array(texts, pa.binary()),
                               pa.array(signature, pa.list_(pa.int64()))], ["id", "paragraph", "key", "words", "bands"])


def _verify(batches, least):
    for table, starts in whole_groups(batches, ["band", "tile"]):
        keys, words = table["key"].to_pylist(), table["words"].to_pylist()
        out = []
        for a, z in zip(starts, starts[1:]):
            sets = [shingles(w.split(b" ")) for w in words[a:z]]

            def near(i, others):
                own = sets[i]
                for j in others:
                    both = len(own & sets[j])
                    if both >= least * (len(own) + len(sets[j]) - both):
                        yield j
            out += [(keys[a + i], keys[a + j]) for i, j in spanning_links(len(sets), near)]
        yield pa.record_batch([pa.array([x[k] for x in out], pa.binary()) for k in (0, 1)], ["a", "b"])


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """Paragraphs that occur again, exactly or nearly, in the same document or another.

    Two paragraphs of ``FEWEST_WORDS`` words or more are linked if their sets
    of five-word shingles have a Jaccard similarity of ``similarity`` or more;
    case and white space do not count. Linked paragraphs form groups, directly
    or over others. Returns one row for each paragraph in a group: ``id_col``,
    ``paragraph`` (line number from 0), ``group_id`` (smallest id of a document
    in the group), ``places`` (paragraphs in the group) and ``removed``, true for
    all but the first in order of id and line. Null texts have no paragraphs.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = saved(rows.mapInArrow(_split, f"id {kind}, paragraph int, key binary, words binary, bands array<bigint>"),
                  "paragraphs", "zstd")
    met = saved(tiled(found.select("key", "bands").dropDuplicates(["key"]).select("key", F.explode("bands").alias("band")),
                      "band", "key"), "colliding")
    words = found.join(met.select("key").distinct(), "key", "left_semi").select("key", "words").dropDuplicates(["key"])
    links = (met.join(words, "key").repartition("band", "tile").sortWithinPartitions("band", "tile", "key")
             .select("band", "tile", "key", "words").mapInArrow(lambda b: _verify(b, similarity), "a binary, b binary"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "key")
    placed = found.select("id", "paragraph", "key").join(groups, "key", "left").select(
        "id", "paragraph", F.coalesce("component", "key").alias("component"))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("places"), F.min("id").alias("group_id"),
                                            F.min(F.struct("id", "paragraph")).alias("first")).filter("places > 1")
    return placed.join(sizes, "component").select(
        F.col("id").alias(id_col), "paragraph", "group_id", "places",
        (~F.struct("id", "paragraph").eqNullSafe(F.col("first"))).alias("removed"))

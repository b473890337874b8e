"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint is the bitwise majority of its shingles' hashes, so
texts that share most shingles differ in few bits. Two fingerprints within a
few bits of each other must be close in at least one half. Each half is
therefore entered in an index under every value of a small Hamming ball, and
only fingerprints that meet there are compared in full.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.buckets import spanning_links, tiled, whole_groups
from ledger_recon.operators.components import connected_components
from ledger_recon.session import saved

HASH_SEED = 42
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text with fewer words than a shingle is one shingle, one without words has
    the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else iter([b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _SLICE):
        ones += np.unpackbits(hashes[i:i + _SLICE].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """One row per document: its id and ``fingerprint`` (bigint)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        for b in batches:
            prints = [fingerprint(t, shingle_words) for t in b["text"].to_pylist()]
            yield pa.record_batch([b["id"], pa.array(prints, pa.int64())], ["id", "fingerprint"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def hamming_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join distinct fingerprints just as all pairs within ``max_bits`` would.

    Of the two 32-bit halves one differs in at most half the bits allowed.
    Both fingerprints of such a pair enter the index under all values within
    half of that again, so they meet under a value that lies between them.
    Pairs are compared inside tasks; only links that join something come out.
    """
    reach = -(-(max_bits // 2) // 2)
    masks = [sum(1 << i for i in bits) for r in range(reach + 1) for bits in combinations(range(32), r)]
    high = F.shiftrightunsigned("fingerprint", 32)
    low = F.col("fingerprint").bitwiseAND((1 << 32) - 1)
    keys = [half.bitwiseXOR(F.lit(m).cast("long")) + F.lit(number << 32).cast("long")
            for number, half in enumerate((high, low)) for m in masks]
    met = tiled(prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")), "key", "fingerprint")

    def compare(batches):
        for table, starts in whole_groups(batches, ["key", "tile"]):
            x = table["fingerprint"].to_numpy().view(np.uint64)
            a, b = [], []
            for i, j in zip(starts, starts[1:]):
                g = x[i:j]
                near = lambda k, others: others[np.bitwise_count(g[others] ^ g[k]) <= max_bits]
                for p, q in spanning_links(len(g), near):
                    a.append(g[p])
                    b.append(g[q])
            yield pa.record_batch([np.array(a, np.uint64).view(np.int64), np.array(b, np.uint64).view(np.int64)],
                                  ["a", "b"])
    return met.select("key", "tile", "fingerprint").mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id in the document's group (its own if it
    has no near copy). A null text counts as one without words; rows with a
    null id are grouped too but never name a group.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(hamming_links(first.select("fingerprint"), max_bits), "a", "b")
    named = groups.join(first, groups.node == first.fingerprint).select("node", "component", "first_id")
    least = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = named.join(least, "component").select(F.col("node").alias("fingerprint"), "group_id")
    labels = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")

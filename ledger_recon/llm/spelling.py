"""Group spelling variants: words that one typing error separates.

Every word's neighbourhood is generated, all strings with one character less
or another character in a place, and looked up in a Bloom filter of the
vocabulary that all tasks hold. The few that the filter lets through are
joined with the vocabulary, which sorts out the filter's errors. An insertion
is the deletion of the longer word, so it needs no strings of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.exact_copies import folded
from ledger_recon.session import saved

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Bits of the filter for each word, and the filter's size limit. Beyond it the filter lets more strings
#: through to the join, which stays exact.
WORD_BITS = 16
MOST_FILTER_BYTES = 64 << 20
#: Words of this length or more share one part of the filter.
LONGEST_PART = 32
_BLOCK_BYTES = 32
_SLICE = 1 << 18
_SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)


def words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each run of Latin letters in the texts, A-Z in lower case: ``id_col`` and ``word``."""
    runs = docs.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", folded(F.col("word")))


def vocabulary(occurrences: DataFrame, word_col: str = "word", fewest: int = 3, shortest: int = 5) -> DataFrame:
    """The words of ``shortest`` characters or more that occur ``fewest`` times or more: ``word`` and ``n``."""
    word = F.col(word_col)
    return (occurrences.filter(F.length(word) >= shortest).groupBy(word.alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= fewest))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words as one array of characters, with the hashes of their neighbourhoods.

    A word's hash is the sum of a number for each character times a number for
    its place, mixed. A changed character so costs one multiplication.
    """

    def __init__(self, texts: list[str]):
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.char = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.end = np.cumsum(self.size)
        self.word = np.repeat(np.arange(len(texts)), self.size)
        self.place = np.arange(len(self.char)) - np.repeat(self.end - self.size, self.size)
        self._value = self.value(self.char)
        self._factor = self.factor(self.place)
        here = np.r_[np.uint64(0), np.cumsum(self._value * self._factor)]
        before = np.r_[np.uint64(0), np.cumsum(self._value * self.factor(self.place - 1))]
        first = self.end - self.size
        self._sum = here[self.end] - here[first]
        self.hash = _mixed(self._sum)
        at = np.arange(len(self.char))
        self._without = (here[at] - here[first][self.word]) + (before[self.end][self.word] - before[at + 1])

    @staticmethod
    def value(char: np.ndarray) -> np.ndarray:
        return _mixed(char + np.uint64(0x9E3779B97F4A7C15))

    @staticmethod
    def factor(place: np.ndarray) -> np.ndarray:
        return _mixed(place.astype(np.uint64) + np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Places whose character may go, and the hash of the rest; of equal neighbours only the last goes."""
        next_same = np.r_[self.char[1:] == self.char[:-1], False]
        next_same[self.end[self.size > 0] - 1] = False
        at = np.flatnonzero(~next_same)
        return at, _mixed(self._without[at])

    def replacements(self, char: int) -> tuple[np.ndarray, np.ndarray]:
        """Places whose character is smaller than ``char``, and the hash of the word with ``char`` there."""
        at = np.flatnonzero(self.char < char)
        change = self.value(np.uint64([char])) - self._value[at]
        return at, _mixed(self._sum[self.word[at]] + change * self._factor[at])


@dataclass
class WordFilter:
    """A blocked Bloom filter with one part for each word length; a word sets eight bits in one block."""

    first: np.ndarray
    blocks: np.ndarray
    bits: np.ndarray | None = None

    @classmethod
    def sized(cls, counts: dict[int, int]) -> WordFilter:
        """An empty filter for so many words of each length, within ``MOST_FILTER_BYTES``."""
        by_part = np.zeros(LONGEST_PART + 1)
        for size, n in counts.items():
            by_part[min(size, LONGEST_PART)] += n
        wanted = by_part * WORD_BITS / 8 / _BLOCK_BYTES
        room = MOST_FILTER_BYTES / _BLOCK_BYTES - len(wanted)
        blocks = np.ceil(wanted * min(1, room / max(wanted.sum(), 1))).astype(np.int64).clip(1)
        return cls(np.cumsum(blocks) - blocks, blocks)

    def block(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        part = np.minimum(sizes, LONGEST_PART)
        return self.first[part] + ((hashes >> np.uint64(32)) * self.blocks[part].astype(np.uint64) >> np.uint64(32)).astype(np.int64)

    @staticmethod
    def masks(hashes: np.ndarray, lane: int) -> np.ndarray:
        return np.uint32(1) << ((hashes.astype(np.uint32) * _SALTS[lane]) >> np.uint32(27))

    def holds(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The row numbers of the hashes that may belong to a word of that length."""
        at, block = np.arange(len(hashes)), self.block(hashes, sizes)
        for lane in range(8):
            found = self.bits[block, lane] & self.masks(hashes, lane) != 0
            at, block, hashes = at[found], block[found], hashes[found]
        return at


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of batches, some thousand characters at a time."""
    for b in batches:
        waiting, size = [], 0
        for w in b["word"].to_pylist():
            waiting.append(w)
            size += len(w)
            if size >= _SLICE:
                yield Words(waiting)
                waiting, size = [], 0
        if waiting:
            yield Words(waiting)


def _filter_rows(batches, empty: WordFilter):
    for w in _slices(batches):
        columns = [empty.block(w.hash, w.size), *(empty.masks(w.hash, i).view(np.int32) for i in range(8))]
        yield pa.record_batch(columns, ["block", *(f"lane{i}" for i in range(8))])


def _word_filter(vocab: DataFrame) -> WordFilter:
    counts = vocab.groupBy(F.least(F.length("word"), F.lit(LONGEST_PART)).alias("size")).count().collect()
    found = WordFilter.sized({r["size"]: r["count"] for r in counts})
    lanes = [f"lane{i}" for i in range(8)]
    rows = vocab.select("word").mapInArrow(lambda b: _filter_rows(b, found), "block bigint, " + ", ".join(f"{x} int" for x in lanes))
    # At most one row for each block, so the driver gets no more than the filter's size limit.
    table = rows.groupBy("block").agg(*[F.bit_or(x).alias(x) for x in lanes]).toArrow()
    found.bits = np.zeros((int(found.blocks.sum()), 8), np.uint32)
    found.bits[table["block"].to_numpy()] = np.stack([table[x].to_numpy() for x in lanes], 1).view(np.uint32)
    return found


def _near_rows(batches, shared, letters: list[int]):
    """Strings one error away from each word that pass the filter, as the hashes of both and the error."""
    known = shared.value
    for w in _slices(batches):
        for char in (0, *letters):
            at, hashes = w.replacements(char) if char else w.deletions()
            found = known.holds(hashes, w.size[w.word[at]] - (0 if char else 1))
            at, hashes = at[found], hashes[found]
            yield pa.record_batch([w.hash[w.word[at]].view(np.int64), hashes.view(np.int64), w.place[at] + 1,
                                   pa.array([chr(char) if char else ""] * len(at), pa.string())],
                                  ["word_hash", "near_hash", "place", "char"])


def _hash_rows(batches):
    for b in batches:
        found = [w.hash for w in _slices([b])] or [np.zeros(0, np.uint64)]
        yield pa.record_batch([b["word"], b["n"], pa.array(np.concatenate(found).view(np.int64))], ["word", "n", "hash"])


def near_words(vocab: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced character separates, each pair once in both orders.

    ``vocab`` has distinct ``word`` and ``n``. Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    hashed = saved(vocab.select("word", "n").mapInArrow(_hash_rows, "word string, n bigint, hash bigint"), "vocabulary")
    letters = sorted(ord(r[0]) for r in hashed.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    shared = vocab.sparkSession.sparkContext.broadcast(_word_filter(hashed))
    found = hashed.select("word").mapInArrow(lambda b: _near_rows(b, shared, letters),
                                             "word_hash bigint, near_hash bigint, place bigint, char string")
    one = hashed.select(F.col("hash").alias("word_hash"), "word", "n")
    other = hashed.select(F.col("hash").alias("near_hash"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    changed = F.expr("concat(left(word, place - 1), char, substring(word, place + 1))")
    pairs = saved(found.join(other, "near_hash").join(one, "word_hash").filter(changed == F.col("near"))
                  .select("word", "n", "near", "near_n"), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_variants(vocab: DataFrame, times: int = 2) -> DataFrame:
    """Name the word that each word of a vocabulary is probably a misspelling of.

    A word's ``form`` is the most frequent word that one inserted, deleted or
    replaced character separates from it (of equally frequent ones the first
    in code-point order), if it is at least ``times`` (over 1) as frequent.
    ``root`` is where the forms lead in the end, the word itself if it has no
    form. ``vocab`` has distinct ``word`` and ``n``; rows with a null are left
    out. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of words
    one error away) and ``form_n``.
    """
    vocab = saved(vocab.select("word", F.col("n").cast("long").alias("n")).dropna(), "words")
    best = near_words(vocab).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = saved(vocab.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    return found.join(_roots(found, times), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame, times: int) -> DataFrame:
    """Follow the forms; every round doubles the steps taken, and n grows with each step, so few rounds do."""
    most = found.agg(F.max("n")).first()[0] or 1
    steps = math.log(most, times) + 1
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots

"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A text gets a
profile of the same kind and belongs to the language whose list differs least
from it, counted in places by which the n-grams have moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300
UNKNOWN = "und"
_WORD = regex.compile(r"\p{L}+")
_SPACE = ord(" ")
_BITS = 21
_SLICE = 1 << 16


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters in the words of ``text``, and how often each occurs.

    Words are lower-cased runs of letters, framed by spaces. An n-gram is given
    as one number with 21 bits a character, so that numbers sort as texts do.
    """
    words = " ".join(_WORD.findall(text.lower()))
    codes = np.frombuffer(f" {words}   ".encode("utf-32-le"), np.uint32)
    found = []
    for i in range(0, len(codes) - 2, _SLICE):
        part = codes[i:i + _SLICE + 2].astype(np.int64)
        first, second, third = part[:-2], part[1:-1], part[2:]
        one = first << 2 * _BITS
        two = one | second << _BITS
        is_letter, goes_on = first != _SPACE, second != _SPACE
        found.append(np.unique(np.concatenate([one[is_letter], two[is_letter | goes_on], (two | third)[goes_on]]),
                               return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)


def gram_text(gram: int) -> str:
    """An n-gram's characters."""
    codes = (gram >> shift & (1 << _BITS) - 1 for shift in (2 * _BITS, _BITS, 0))
    return "".join(chr(c) for c in codes if c)


def gram_number(text: str) -> int:
    """The number of an n-gram given by its characters."""
    return sum(ord(c) << shift for c, shift in zip(text, (2 * _BITS, _BITS, 0)))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = PROFILE) -> DataFrame:
    """The profile of every language in ``lang_col``: ``lang``, ``rank`` (from 0) and ``gram``.

    Counts cover all rows with a language and whole texts; a null text adds nothing.
    """
    rows = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def run(batches):
        for b in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                grams, n = gram_counts(" ".join(own))
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()),
                                       pa.array(map(gram_text, grams.tolist()), pa.string()), n], ["lang", "gram", "n"])
    totals = rows.mapInArrow(run, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return totals.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < most).select("lang", "rank", "gram")


def identify(docs: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             most: int = PROFILE) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    An n-gram that a profile lacks counts as moved by the profile's length.
    The score is how much nearer the best language is than the next one, 1 if
    there is only one. Equally near languages are taken in alphabetical order.
    Texts that are null or hold no letter get ``und`` and 0, and so does every
    text if there are no profiles. ``profiles`` holds ``most`` rows a language
    at the most and goes to every task.
    """
    places: dict[str, dict[int, int]] = {}
    for lang, rank, gram in sorted(tuple(r) for r in profiles.select("lang", "rank", "gram").collect()):
        places.setdefault(lang, {})[gram_number(gram)] = rank
    langs = list(places)
    known = np.array(sorted(set().union(*places.values())), np.int64)
    # One row per n-gram; a place far below all others stands for a missing one.
    place = np.array([[p.get(g, -most) for p in places.values()] for g in known.tolist()]
                     + [[-most] * len(langs)], np.int64)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(text):
        grams, n = gram_counts(text or "")
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        own = grams[np.argsort(-n, kind="stable")[:most]]
        at = np.searchsorted(known, own)
        at[np.take(known, at, mode="clip") != own] = len(known)
        moved = np.minimum(np.abs(place[at] - np.arange(len(own))[:, None]), most).sum(0)
        best, *others = np.argsort(moved, kind="stable")[:2].tolist()
        score = (moved[others[0]] - moved[best]) / max(moved[others[0]], 1) if others else 1.0
        return langs[best], float(score)

    def run(batches):
        for b in batches:
            found = [predict(t) for t in b["text"].to_pylist()]
            yield pa.record_batch([b["id"], pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)

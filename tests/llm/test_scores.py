"""Statistics, filters, classifiers and vector search: brute force, or accuracy on held-out rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledger_recon.llm import jobs, languages, quality_model, quality_rules, vector_search
from ledger_recon.llm.text_statistics import with_statistics


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


# Made-up texts with repeats, odd white space and characters outside the basic plane.
ODD = [None, "", " \n a b c d e a b c d e\n\n a", "a a a a a a", "a a a a a", "é日 \U0001f600 x\x1c", "\n\n \n",
       "a b c d e f g " * 3000, "x\ny\nx\nx", "p q r s t u p q r s t v q r s t u"]


def test_statistics_match_plain_counts(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    for r in with_statistics(docs).collect():
        s = r.stats
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == counted(r.text)


def test_rules_judge_alike_in_any_order(spark, monkeypatch):
    good = "The quick brown fox jumps over the lazy dog while nobody looks at it"
    texts = [None, "too short", good, good.upper(), " ".join(w + "%%" for w in good.split()), good.replace(" ", "!! "),
             "a b c d e " * 5, "\n".join([good] + ["once more"] * 4)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    verdicts = []
    for turn in (1, -1):
        monkeypatch.setattr(quality_rules, "ordered_rules", lambda sample, rules: sorted(rules)[::turn])
        verdicts.append({r.doc_id: r.kept for r in quality_rules.judged(docs).collect()})
    assert verdicts[0] == verdicts[1] == {i: i == 2 for i in range(len(texts))}


def test_rules_that_reject_more_come_first(spark):
    sample = spark.range(1000)
    rules = {"never": F.col("id") < 0, "often": F.col("id") > 10}
    assert quality_rules.ordered_rules(sample, rules) == ["often", "never"]


@pytest.mark.parametrize("text", ["", "12 !?", "a", "A b, ab", "Ünï é 日本語 x\U00020000", "one two one " * 9000])
def test_gram_counts_match_plain_counts(text):
    want = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        framed = f" {word} "
        want.update(framed[i:i + n] for n in (1, 2, 3) for i in range(len(framed) - n + 1) if framed[i:i + n] != " ")
    grams, n = languages.gram_counts(text)
    assert dict(zip(map(languages.gram_text, grams.tolist()), n.tolist())) == want
    assert [languages.gram_number(languages.gram_text(g)) for g in grams.tolist()] == grams.tolist()


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    found = jobs.document_languages(spark, str(data_dir / "sf0.01")).filter("held_out").join(docs, "doc_id")
    right, n = found.filter("lang is not null").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * n > 100


def test_language_of_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None, "aa"), (2, "12 !?", "aa"), (3, "abc abc", "aa"), (4, "xyz xyz", "bb"), (5, "xy", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify(docs, languages.learn_profiles(docs)).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["und", "und", "aa", "bb", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in languages.identify(docs, languages.learn_profiles(docs.limit(0))).collect()} == {"und"}


def test_quality_scores_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = jobs.document_quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    right, n = found.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert right >= 0.95 * n > 50


def test_quality_model_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (2, None)], "doc_id long, quality int")
    for chosen, score in ((labels, 0.75), (labels.limit(0), 0.5)):
        model = quality_model.fit(docs, chosen)
        got = quality_model.with_features(docs).select(model.score().alias("s")).collect()
        assert [round(r.s, 6) for r in got] == [score, score]


def brute_top(rows, k):
    out = set()
    for q, a in rows:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    return out


@pytest.mark.parametrize("spread", [1.0, 1e17])
def test_top_k_matches_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1) * spread]) for i in range(150)]
    odd = [(200, None), (220, [1.0, None]), (240, [float("nan")]), (260, [float("inf")]), (280, [0.5, 0.5])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(3)
    got = vector_search.top_k(df, F.col("id") % 20 == 0, k=5, scale=1, pivots=4, section_rows=16).collect()
    whole = [(i, [int(np.floor(x)) for x in v]) for i, v in vectors] + [(280, [0, 0])]
    want = brute_top(whole, 5)
    if spread > 1:
        want = {(q, n, i, max(-2**63, min(s, 2**63 - 1))) for q, n, i, s in want}
        assert {(r.query_id, r.rank) for r in got} == {w[:2] for w in want}
        assert sorted(r.score for r in got) == sorted(w[3] for w in want)
    else:
        assert {tuple(r) for r in got} == want


def test_top_k_of_an_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert vector_search.top_k(df, F.col("id") % 20 == 0).count() == 0


def test_top_k_of_empty_vectors(spark):
    df = spark.createDataFrame([(20, []), (3, []), (1, [])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in vector_search.top_k(df, F.col("id") % 20 == 0).collect()} == {(20, 1, 1, 0), (20, 2, 3, 0)}


@pytest.mark.parametrize("text, found", [("½ ² Ⅷ 12 _ ٣", False), ("½x", True), ("五", True), ("é", True), (None, False)])
def test_only_letters_count_as_letters(text, found):
    assert bool(len(languages.gram_counts(text or "")[0])) == found

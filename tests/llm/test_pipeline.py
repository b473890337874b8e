"""Each stage of the corpus pipeline on small documents made up for the tests, and the whole chain on the small tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeimnorstu") for _ in range(rng.randint(2, 9))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], LAYOUT)


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.01")


def test_unsound_texts_go(spark, small):
    docs = table(spark, {1: prose(1, 200), 2: "too short", 3: None, 4: "the same words again and " * 50, 5: ""})
    kept = corpus_pipeline.keep_sound_texts(spark, docs, small)
    assert kept.columns == list(corpus_pipeline.COLUMNS) and {r.doc_id for r in kept.collect()} == {1}


def test_poor_texts_go_and_good_ones_stay(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select(*corpus_pipeline.COLUMNS)
    kept = corpus_pipeline.keep_good_texts(spark, docs, small)
    labels = spark.read.parquet(f"{small}/labels.parquet")
    share = {r.quality: r.kept for r in labels.join(kept.select("doc_id", F.lit(1).alias("k")), "doc_id", "left")
             .groupBy("quality").agg(F.avg(F.coalesce("k", F.lit(0))).alias("kept")).collect()}
    assert kept.columns == list(corpus_pipeline.COLUMNS) and share[1] > 0.9 and share[0] < 0.5


def test_one_of_near_copies_stays(spark, small):
    text = prose(2, 400)
    docs = table(spark, {1: text, 2: text.upper(), 3: text + " end", 4: prose(3, 400), 5: None, 6: ""})
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, small).collect()}
    assert kept == {1, 4, 5}


def test_passages_of_fifty_words_are_cut(spark, small):
    passage, few = prose(4, 51), prose(5, 20)
    own = {i: (prose(10 + i, 80), prose(20 + i, 80)) for i in range(4)}
    docs = table(spark, {0: f"{own[0][0]} {passage} {own[0][1]}", 1: f"{own[1][0]} {passage} {own[1][1]}",
                         2: f"{own[2][0]} {few} {own[2][1]}", 3: f"{own[3][0]} {few} {own[3][1]}", 4: None})
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, small)
    got = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == list(corpus_pipeline.COLUMNS) and got[4].text is None
    for i in (0, 1):
        assert passage[10:-10] not in got[i].text and own[i][0][:-10] in got[i].text and own[i][1][10:] in got[i].text
        assert got[i].n_chars == len(got[i].text)
    assert few in got[2].text and few in got[3].text


def test_the_chain_packs_what_is_left(spark, small):
    packed = corpus_pipeline.run(spark, small)
    rows = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert rows and all(r.n == r.end <= 1024 for r in rows)
    left = packed.select("doc_id").distinct().count()
    assert 0.5 < left / spark.read.parquet(f"{small}/documents.parquet").count() < 1

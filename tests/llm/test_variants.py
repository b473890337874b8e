"""Spelling variants, exact copies and conversation prefixes against plain versions on small rows made for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledger_recon.llm import conversation_trie, exact_copies, jobs, spelling


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    return {d: (max(ids), len(ids), d == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for d in ids}


def document_rows():
    rng = random.Random(3)
    long = [" ".join(rng.choice(["Ab", "cÉ.", "dé\n", "Ⅷ", "ß"]) for _ in range(3000)) for _ in range(3)]
    texts = [None, "", " ", "Abc", "aBC", "ABC", "É", "é", "İ", *long, long[0].swapcase(), long[0], long[0] + "x",
             "x" * 10_000, "X" * 10_000, "x" * 9_999, "word " * 50_000] + ["same text"] * 300
    return list(enumerate(texts))


def test_exact_copies_equal_a_plain_grouping(spark):
    rows = document_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("group_size", F.lit("a clashing name"))
    got = {r[0]: tuple(r)[1:] for r in exact_copies.exact_copies(docs).collect()}
    assert got == plain_copies(rows)


def test_chunks_that_share_an_identifier_stay_apart(spark):
    rows = document_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weak = lambda chunk: (F.length(chunk) % 3).cast("long")
    got = {r[0]: tuple(r)[1:] for r in exact_copies.exact_copies(docs, identifier=weak).collect()}
    assert got == plain_copies(rows)


def test_one_copy_stays_when_ids_repeat_or_are_null(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_copies.exact_copies(docs).collect()
    assert sorted(r.kept for r in got if r.keep_id == 1) == [False, False, True]
    assert [r.kept for r in got if r.keep_id is None] == [True]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_registered_exact_copies(spark, data_dir):
    got = jobs.exact_document_copies(spark, str(data_dir / "odd"))
    rows = spark.read.parquet(str(data_dir / "odd" / "documents.parquet")).select("doc_id", "text").distinct().collect()
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r.doc_id: r.text_sha256 for r in got.collect()} == {r.doc_id: hashlib.sha256(lowered(r.text).encode()).hexdigest() for r in rows}


def one_error_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [x for x in counts if one_error_apart(w, x)] for w in counts}

    def form(w):
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        return best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form(w)) if form(w) else w
    return {w: (form(w), root(w), n, len(near[w]), counts.get(form(w))) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abÿé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 3, 7, 20, 90]) for _ in range(700)}
    counts |= {"z" * 40: 1, "z" * 41: 2, "z" * 42: 4, "z" * 43: 8, "z" * 44: 16, "z" * 5000: 3, "z" * 4999 + "y": 9}
    vocab = spark.createDataFrame([*counts.items(), (None, 5), ("null", None)], "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(vocab).collect()}
    assert got == plain_variants(counts)


def test_a_full_filter_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_FILTER_BYTES", 2048)
    counts = {f"{a}{b}{c}{d}": 1 + (a == b) for a in "abcde" for b in "abcde" for c in "abcde" for d in "abcde"}
    near = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert near.count() == 625 * 16 and near.distinct().count() == 625 * 16


def test_words_and_vocabulary(spark):
    docs = spark.createDataFrame([(1, "Maße, MASSE masse×2 Été"), (2, None), (3, "été masse 12"), (4, "")], "doc_id long, text string")
    words = spelling.words(docs)
    assert Counter(r.word for r in words.collect()) == Counter(["maße", "masse", "masse×", "Été", "été", "masse"])
    assert [tuple(r) for r in spelling.vocabulary(words, fewest=2).collect()] == [("masse", 2)]
    assert spelling.spelling_variants(spelling.vocabulary(words.limit(0))).count() == 0


def plain_prefixes(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    below = defaultdict(list)
    for p in members:
        if p:
            below[p[:-1]].append(p)

    def subtree(p):
        yield p
        for c in below[p]:
            yield from subtree(c)
    return {(m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), len(below[p]), sum(not below[q] for q in subtree(p)),
                             sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in subtree(p) if q),
                             hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("task_turns, list_ids", [(10**6, 10**5), (60, 7), (9, 1)])
def test_prefixes_equal_a_plain_tree(spark, monkeypatch, task_turns, list_ids):
    monkeypatch.setattr(conversation_trie, "TASK_TURNS", task_turns)
    monkeypatch.setattr(conversation_trie, "LIST_IDS", list_ids)
    rng = random.Random(task_turns)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["é", "hello", "", "ok"]))
    conversations = {c: tuple(turn() for _ in range(rng.choice([1, 1, 2, 3, 5]))) for c in range(0, 300, 3)}
    conversations |= {c: (("user", "the same"), ("assistant", "answer")) for c in range(1, 200, 3)}
    conversations[1000] = (("user", "hello"),) * 600
    rows = [(c, i if i else None, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id long, turn int, role string, text string")
    got = conversation_trie.prefix_tree(conversation_trie.sequences(table)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_prefixes(conversations)
    assert len(got) == len({(r.conv_id, r.depth) for r in got})


def test_wide_nodes_and_conversations_without_turns(spark):
    conversations = {c: (("user", f"question {c}"),) for c in range(2000)}
    table = spark.createDataFrame([(c, 0, *t[0]) for c, t in conversations.items()], "conv_id long, turn int, role string, text string")
    known = conversation_trie.sequences(table)
    bare = spark.range(5000, 5003).select(F.col("id").alias("conv_id"), F.array().cast(known.schema["turns"].dataType).alias("turns"))
    got = conversation_trie.prefix_tree(known.unionByName(bare)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_prefixes(conversations | {c: () for c in range(5000, 5003)})
    assert conversation_trie.prefix_tree(known.limit(0)).count() == 0

"""Near copies, repeated paragraphs and repeated strings against brute force on invented texts."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledger_recon.llm import buckets, jobs, paragraphs, passages, repeated_spans, simhash
from ledger_recon.llm.suffix_runs import decoded, front_coded, merged
from ledger_recon.session import saved


def invented(rnd, words):
    return " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(words))


class Groups:
    """Plain union-find that names a group by its smallest member."""

    def __init__(self, items):
        self.up = {i: i for i in items}

    def find(self, i):
        while self.up[i] != i:
            i = self.up[i]
        return i

    def link(self, a, b):
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, fingerprint int, spans string").repartition(3)


def test_fingerprint_of_short_and_empty_texts():
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n\t", 4) == 0
    # One shingle: the fingerprint is its hash, whatever the case and white space.
    assert simhash.fingerprint("One  two\x0bTHREE", 4) == simhash.fingerprint("one two three", 4)
    assert simhash.fingerprint("É a b", 4) != simhash.fingerprint("é a b", 4)


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(1)
    base = invented(rnd, 400).split()
    texts = [None, "", "one", "one", *(invented(rnd, rnd.randint(1, 60)) for _ in range(40))]
    for _ in range(40):
        words = list(base)
        words[rnd.randrange(400)] = "other"
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: simhash.fingerprint(t, 4) % 2**64 for i, t in enumerate(texts)}
    want = Groups(prints)
    for a in prints:
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                want.link(a, b)
    assert {i: r.component_id for i, r in got.items()} == {i: want.find(i) for i in prints}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert len(set(want.find(i) for i in prints)) < len(prints) - 10


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "tiled", lambda rows, *names: __import__(
        "ledger_recon.llm.buckets", fromlist=["tiled"]).tiled(rows, *names, size=3))
    values = [1 << i for i in range(20)] + [0xFF << 40]
    links = simhash.hamming_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    groups = Groups(values)
    for a, b in links:
        assert (a ^ b).bit_count() <= 4
        groups.link(a, b)
    assert len({groups.find(v) for v in values}) == 2


def test_tiles_need_no_task_for_a_whole_bucket(spark):
    rows = spark.range(3000).selectExpr("id % 2 AS bucket", "id AS item")
    dealt = buckets.tiled(rows, "bucket", "item", size=100)
    assert "Window" not in dealt._jdf.queryExecution().optimizedPlan().toString()
    tiles = defaultdict(set)
    for r in dealt.collect():
        tiles[r.bucket, r.tile].add(r.item)
    assert max(map(len, tiles.values())) < 400
    met = {(a, b) for t in tiles.values() for a in t for b in t}
    assert len(met) == 2 * 1500 ** 2


def test_repeated_paragraphs_match_all_pairs(spark):
    rnd = random.Random(2)
    lines = [invented(rnd, 60) for _ in range(6)]
    texts = [None, "", "short line\nshort line"]
    for _ in range(40):
        words = rnd.choice(lines).split()
        words[rnd.randrange(60)] = "other"
        texts.append(invented(rnd, 30) + "\n" + " ".join(words) + "\n\n" + rnd.choice([lines[0].upper(), ""]))
    found = [(i, n, paragraphs.shingles(line.lower().split())) for i, t in enumerate(texts)
             for n, line in enumerate((t or "").encode().split(b"\n")) if len(line.split()) >= paragraphs.FEWEST_WORDS]
    want = Groups(range(len(found)))
    for a, (_, _, x) in enumerate(found):
        for b in range(a):
            if len(x & found[b][2]) >= 0.8 * len(x | found[b][2]):
                want.link(a, b)
    sizes = Counter(want.find(k) for k in range(len(found)))
    expected = {found[k][:2]: (found[want.find(k)][0], sizes[want.find(k)], want.find(k) != k)
                for k in range(len(found)) if sizes[want.find(k)] > 1}
    got = paragraphs.repeated_paragraphs(table(spark, texts)).collect()
    assert {(r.doc_id, r.paragraph): (r.group_id, r.places, r.removed) for r in got} == expected


def test_repeated_passages_match_all_windows(spark):
    rnd = random.Random(5)
    shared = [invented(rnd, n).split() for n in (20, 24, 55, 90)]
    texts = [None, "", invented(rnd, 19), "again " * 30, invented(rnd, 20)]
    for _ in range(40):
        words = rnd.choice(shared)
        words = words[rnd.choice([0, 0, 3]):]
        texts.append(f"{invented(rnd, rnd.randint(0, 70))} {' '.join(words)} {invented(rnd, rnd.randint(0, 70))}")
    texts += [texts[4], texts[9], texts[9].encode().upper().decode(), texts[12] + "\n" + texts[12]]
    found = defaultdict(list)
    for i, t in enumerate(texts):
        words = (t or "").encode().lower().split()
        for p in range(len(words) - 19):
            found[tuple(words[p:p + 20])].append((i, p))
    expected = defaultdict(set)
    for places in found.values():
        for i, p in places if len(places) > 1 else ():
            expected[i, (i, p) != min(places)].update(range(p, p + 20))
    got = defaultdict(set)
    for r in passages.repeated_passages(table(spark, texts)).collect():
        got[r.doc_id, r.removed].update(range(r.first_word, r.end_word))
        assert r.places > 1 and r.group_id <= r.doc_id
    assert got == expected


def test_passage_within_longer_lines_is_listed(spark, tmp_path):
    rnd = random.Random(6)
    passage = invented(rnd, 55)
    texts = [f"{invented(rnd, 21)} {passage} {invented(rnd, 21)}", f"{invented(rnd, 60)} {passage}", invented(rnd, 90)]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.first_word, r.end_word, r.group_id, r.places, r.removed)
           for r in jobs.repeated_paragraphs(spark, str(tmp_path)).collect()}
    assert got == {(0, 21, 76, 0, 2, False), (1, 60, 115, 0, 2, True)}


def test_passage_in_short_lines_is_listed(spark, tmp_path):
    rnd = random.Random(7)
    words = invented(rnd, 160).split()
    wrapped = ["\n".join(" ".join(words[i:i + n]) for i in range(0, 160, n)) for n in (15, 16)]
    texts = [invented(rnd, 12) + "\n" + wrapped[0], wrapped[1] + "\n" + invented(rnd, 12)]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.first_word, r.end_word, r.removed) for r in jobs.repeated_paragraphs(spark, str(tmp_path)).collect()}
    assert got == {(0, 12, 172, False), (1, 0, 160, True)}


def without_repeats(texts, length):
    places = defaultdict(list)
    data = [(t or "").encode() for t in texts]
    for i, b in enumerate(data):
        for p in range(len(b) - length + 1):
            places[b[p:p + length]].append((i, p))
    cut = [bytearray(len(b)) for b in data]
    for found in places.values():
        for i, p in found if len(found) > 1 else ():
            cut[i][p:p + length] = b"\1" * length
    return [bytes(c for c, gone in zip(b, mask) if not gone) for b, mask in zip(data, cut)]


@pytest.mark.parametrize("most_in_group", [4096, 5])
def test_repeated_strings_match_brute_force(spark, monkeypatch, most_in_group):
    monkeypatch.setattr(repeated_spans.repeated_spans, "__defaults__", ("text", 400, most_in_group))
    rnd = random.Random(3)
    passages = [invented(rnd, n) for n in (100, 130, 85)]
    texts = [None, "", invented(rnd, 60), invented(rnd, 300)]
    texts += [f"{invented(rnd, rnd.randint(0, 80))} {rnd.choice(passages)} {invented(rnd, rnd.randint(0, 80))}" for _ in range(25)]
    texts += [texts[7]] * 3 + ["ab" * 1000, "x" * 900, passages[0] + "\n" + passages[0], "x" * 399, "x" * 400,
                               texts[9][:700] + "Q" + texts[9][701:], texts[3][5:1000]]
    got = repeated_spans.without_repeats(table(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == dict(enumerate(without_repeats(texts, 400)))
    for r in got:
        spans = [x for s in r.removed for x in s]
        assert spans == sorted(set(spans)) and r.n_bytes - len(r.kept) == sum(spans[1::2]) - sum(spans[::2])


def test_copies_of_a_text_do_not_break_up_its_spans(spark):
    text = " ".join(map(str, range(300)))
    rows = spark.createDataFrame([(text,)] * 20, "text string").coalesce(1)
    found = repeated_spans.repeated_spans(rows, most_in_group=5).collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[(0, len(text))]]


def test_merging_front_coded_runs():
    rnd = random.Random(4)
    for _ in range(300):
        runs = [sorted(bytes(rnd.choice(b"ab") for _ in range(rnd.randint(0, 40))) for _ in range(rnd.randint(0, 12)))
                for _ in range(rnd.choice([1, 2, 3, 5, 8]))]
        got = list(merged([decoded(*front_coded(r)) for r in runs]))
        assert [s for _, s, _ in got] == sorted(s for r in runs for s in r)
        for (_, a, _), (n, b, _) in zip(got, got[1:]):
            assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(empty).count() == 0
    assert paragraphs.repeated_paragraphs(empty).count() == 0
    assert passages.repeated_passages(empty).count() == 0
    assert repeated_spans.without_repeats(empty).count() == 0


def test_bucket_sizes_are_never_broadcast(spark):
    """A small table can explode to any number of buckets, which must not be gathered on the driver."""
    items = saved(spark.range(100).select(F.col("id").alias("item")), "items")
    rows = items.select("item", F.explode(F.sequence(F.col("item"), F.col("item") + 60)).alias("key"))
    dealt = buckets.tiled(rows, "key", "item")
    assert "Broadcast" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert dealt.count() == 61 * 100 - 2


def test_links_of_fingerprints_need_no_broadcast(spark):
    prints = saved(spark.range(100).select(F.xxhash64("id").alias("fingerprint")), "fingerprints")
    assert "Broadcast" not in simhash.hamming_links(prints)._jdf.queryExecution().executedPlan().toString()

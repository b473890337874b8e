"""Token ids, token files and packing: exact round trips on invented and odd texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledger_recon.llm import byte_bpe, packing, token_files
from ledger_recon.llm.huffman import Code, code_lengths
from ledger_recon.session import new_run_dir

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Made-up texts with rare white space, control characters and very long runs.
TEXTS = [None, "", " " * 300_000 + "a", "x" + " " * 5000 + "\n\tb  c", "a\x1c\x1d b!\x1c c \x85 \xa0 d　 e it's we'll",
         "<|endoftext|> is text", " " * 9000, "日本語。" * 5000 + "\U0001f600", "word " * 20_000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_byte_bpe_round_trip(docs, ids):
    got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert {r.doc_id: r.ids for r in got} == dict(enumerate(ids))
    assert {r.doc_id: bytes(r.decoded) for r in got} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, docs, ids, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    path = new_run_dir(spark, "test-token-files")
    token_files.write(docs, path, JSON, end_id=0)
    got = {r.id: (r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in token_files.read(spark, path).collect()}
    start = 0
    for i, own in enumerate(ids):
        assert got[i] == (start, own + [0])
        start += len(own) + 1
    firsts = [b.ids[0] for b in spark.read.parquet(f"{path}/blocks").orderBy("part", "first_token").collect()]
    assert firsts == sorted(firsts)


def test_empty_token_files(spark, docs):
    path = new_run_dir(spark, "test-token-files")
    token_files.write(docs.limit(0), path, JSON, end_id=0)
    assert token_files.read(spark, path).count() == 0


def test_packing_is_complete_and_tight(docs, ids):
    rows = packing.packed(docs, JSON, end_id=2, capacity=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    for i, own in enumerate(ids):
        own, start = np.array(own + [2], "<u4"), 0
        for k, (piece, at, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, at, crc) == (k, start, zlib.crc32(own[start:start + length].tobytes()))
            assert length == 256 or k == 0
            start += length
        assert start == len(own)
    assert len(sequences) == -(-sum(r.length for r in rows) // 256)


def test_best_fit_fills_the_smallest_gap():
    placed, sequences = packing.best_fit({7: 1, 6: 1, 3: 2, 4: 1}, 10)
    assert sequences == 3 and (4, 0, 1, 6) in placed and (3, 0, 0, 7) in placed
    assert packing.best_fit({}, 10) == ([], 0)


@pytest.mark.parametrize("n", [1, 2, 3, 700])
def test_huffman_round_trip_and_limit(n):
    rng = np.random.default_rng(n)
    counts = np.minimum(rng.zipf(1.2, n), 10**9)
    lengths = code_lengths(counts, 12)
    assert lengths.max() <= 12 and sum(2.0 ** -int(x) for x in lengths) <= 1
    code, ids = Code(lengths, 12), rng.integers(0, n, 5000)
    bits, checkpoints = code.encode(ids)
    assert (code.decode(bits, checkpoints, len(ids)) == ids).all()

"""Token ids of a corpus in compressed files, in the order of document ids.

A folder holds ``codes`` (the code length of each id) and ``blocks``. A block
is a row with the ids of some documents in a row, Huffman-coded by the corpus'
own id counts. It can be decoded without any other block, and from every
checkpoint within it. Both are Parquet, so any file system that Spark reaches
will do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledger_recon.llm.huffman import Code, code_lengths
from ledger_recon.llm.tokenizing import chunk_encoder
from ledger_recon.session import saved

#: Longest code in bits; the decoding table has two to this power entries.
LIMIT = 18
BLOCK_TOKENS = 1 << 19


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Ids of each document, closed by ``end_id``: ``id`` and ``ids`` (little-endian 16 or 32 bits each)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        encoder = chunk_encoder(tokenizer_file)
        kind = id_kind(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        close = np.array([end_id], kind).tobytes()
        for b in batches:
            ids = [np.frombuffer(i, "<u4").astype(kind).tobytes() + close for i in encoder.encode(b["text"].to_pylist())]
            yield pa.record_batch([b["id"], pa.array(ids, pa.binary()), np.full(len(ids), int(kind[-1]), np.int32)],
                                  ["id", "ids", "width"])
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, width int")


def id_kind(ids: int) -> str:
    return "<u2" if ids <= 1 << 16 else "<u4"


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
          text_col: str = "text") -> None:
    """Tokenise ``docs`` and write them to the new folder ``path`` in ascending order of ``id_col``.

    A null text is written as an empty one, with only its ``end_id``. Null ids
    come first; documents with equal ids follow each other.
    """
    ids = saved(tokenised(docs, tokenizer_file, end_id, id_col, text_col), "token-ids")
    counts = ids.mapInArrow(_counts, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    pairs = np.array(sorted(map(tuple, counts.collect())), np.int64).reshape(-1, 2)
    by_id = np.zeros(int(pairs[-1, 0]) + 1 if len(pairs) else 1, np.int64)
    by_id[pairs[:, 0]] = pairs[:, 1]
    limit = max(LIMIT, int(len(pairs)).bit_length())
    lengths = code_lengths(by_id, limit)
    spark = docs.sparkSession
    spark.createDataFrame([(limit, lengths.tobytes())], "longest int, lengths binary").coalesce(1).write.parquet(f"{path}/codes")
    kind = ids.schema["id"].dataType.simpleString()
    (ids.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(lambda b: _blocks(b, lengths, limit),
                 f"part int, first_token bigint, ids array<{kind}>, sizes array<bigint>, bits binary, checkpoints binary")
     .write.parquet(f"{path}/blocks"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: ``id``, ``start`` (ids of all documents before it) and ``tokens`` (binary).

    ``tokens`` holds little-endian unsigned 32-bit ids.
    """
    codes = spark.read.parquet(f"{path}/codes").first()
    lengths, limit = np.frombuffer(codes.lengths, np.uint8), codes.longest
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    docs = blocks.mapInArrow(lambda b: _documents(b, lengths, limit),
                             f"part int, id {kind}, start bigint, tokens binary")
    return docs.join(F.broadcast(parts), "part").select("id", (F.col("before") + F.col("start")).alias("start"), "tokens")


def _counts(batches):
    total = np.zeros(0, np.int64)
    for b in batches:
        for width in set(b["width"].to_pylist()):
            ids = np.frombuffer(b"".join(b["ids"].to_pylist()), f"<u{width}")
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.record_batch([used, total[used]], ["token", "n"])


def _blocks(batches, lengths, limit):
    code, part, first = Code(lengths, limit), TaskContext.get().partitionId(), 0
    ids, tokens, held = [], [], 0

    def block():
        sizes = [len(t) for t in tokens]
        bits, checkpoints = code.encode(np.concatenate(tokens))
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([first], pa.int64()),
                                pa.array([ids], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int64())),
                                pa.array([bits], pa.binary()), pa.array([checkpoints.astype("<i8").tobytes()], pa.binary())],
                               ["part", "first_token", "ids", "sizes", "bits", "checkpoints"])
    for b in batches:
        kind = b["id"].type
        for i, data, width in zip(b["id"].to_pylist(), b["ids"].to_pylist(), b["width"].to_pylist()):
            ids.append(i)
            tokens.append(np.frombuffer(data, f"<u{width}"))
            held += len(tokens[-1])
            if held >= BLOCK_TOKENS:
                yield block()
                first, ids, tokens, held = first + held, [], [], 0
    if ids:
        yield block()


def _documents(batches, lengths, limit):
    code = Code(lengths, limit)
    for b in batches:
        for row in range(b.num_rows):
            ids = b["ids"].slice(row, 1).flatten()
            sizes = b["sizes"].slice(row, 1).flatten().to_numpy()
            ends = np.cumsum(sizes)
            tokens = code.decode(b["bits"][row].as_py(), np.frombuffer(b["checkpoints"][row].as_py(), "<i8"),
                                 int(ends[-1])).astype("<u4").tobytes()
            found = [tokens[4 * (z - n):4 * z] for z, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.record_batch([pa.array([b["part"][row].as_py()] * len(ids), pa.int32()), ids,
                                   ends - sizes + b["first_token"][row].as_py(), pa.array(found, pa.binary())],
                                  ["part", "id", "start", "tokens"])

"""Pack tokenised documents into as few fixed-size training sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.llm.tokenizing import chunk_encoder
from ledger_recon.session import saved


def best_fit(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Place pieces of given lengths in sequences of ``capacity`` by best fit, longest first.

    ``counts`` says how many pieces each length has. All pieces of a length
    are alike, and so are all gaps of a size, so a round takes as many pieces
    as there are sequences with the smallest gap that holds them and places
    them at once, the first piece in the first sequence and so on. What is
    left over goes on to the next larger gap, or to new sequences.

    Returns placements (length, rank of the first piece, its sequence, offset),
    each of which holds until the next rank listed for that length, and the
    number of sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    placed, opened = [], 0

    def add(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            m = min(n, left)
            placed.append((length, rank, first, capacity - gap))
            add(gap, first + m, n - m)
            add(gap - length, first, m)
            rank, left = rank + m, left - m
    return placed, opened


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Tokenise documents, close each with ``end_id`` and cut those longer than ``capacity``.

    Returns per piece ``id_col``, ``piece``, ``start`` (the document's ids
    before it), ``length`` and ``ids_crc32``, with ``task`` and ``nth``: the
    piece is the ``nth`` of its length that the task made.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    close = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = chunk_encoder(tokenizer_file).encode
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for b in batches:
            row, out = [], []
            for i, ids in enumerate(encode(b["text"].to_pylist())):
                ids += close
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    out.append((k, start, end - start, zlib.crc32(ids[4 * start:4 * end]), task, seen[end - start]))
                    seen[end - start] += 1
            columns = zip(*out) if out else [[]] * 6
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.record_batch([b["id"].take(pa.array(row, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, "
                                "nth bigint").withColumnRenamed("id", id_col)


def packed(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Assign every piece of every document to a sequence and a place in it.

    Returns the columns of :func:`pieces` up to ``ids_crc32``, and
    ``sequence_id`` and ``offset``; sequences are filled from offset 0 without
    gaps. A null text is a document that holds only ``end_id``. Repeated rows
    are packed as often as they occur.

    Pieces stay where they are. Only counts per task and length are summed up,
    to number the pieces of a length throughout, and the packing itself is
    decided on at most ``capacity`` counts.
    """
    made = saved(pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), "pieces")
    per_task = made.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = dict(per_task.groupBy("length").agg(F.sum("n")).collect())
    placed, _ = best_fit(counts, capacity)
    placed = np.array(sorted(placed), np.int64).reshape(-1, 4)
    keys = placed[:, 0] << 48 | placed[:, 1]

    def place(batches):
        for b in batches:
            length, rank = b["length"].to_numpy(), b["rank"].to_numpy()
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            out = b.drop_columns(["rank"])
            yield pa.record_batch([*out.columns, placed[at, 2] + rank - placed[at, 1], placed[at, 3]],
                                  [*out.schema.names, "sequence_id", "offset"])
    rows = (made.join(ranks.drop("n"), ["task", "length"])
            .select(F.col(id_col).alias("id"), "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(place, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                  "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)

"""Compare the rows of a bucket with each other, however large the bucket is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 1024


def tiled(rows: DataFrame, bucket: str, item: str, size: int = TILE) -> DataFrame:
    """Deal buckets of two rows or more out as tiles, each held by one task at a time.

    A bucket of up to ``size`` rows is one tile. A larger one is dealt by hash of
    ``item`` into blocks of about ``size`` rows, and each pair of blocks makes a
    tile, so any two rows of a bucket meet in some tile and no task holds more
    than two blocks at once. Rows come sorted by ``bucket`` and ``tile``.

    There can be as many buckets as rows, but Spark takes exploded rows to be no
    larger than those they come from. The join is a merge, so that it never
    gathers the table of buckets on the driver to broadcast it.
    """
    counts = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_members")).filter("_members > 1")
    blocks = F.ceil(F.col("_members") / size)
    block = F.pmod(F.xxhash64(item), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return (rows.join(counts.hint("merge"), bucket)
            .select(*rows.columns, block.alias("_block"), blocks.alias("_blocks"), other.alias("_other"))
            .withColumn("tile", F.least("_block", "_other") * F.col("_blocks") + F.greatest("_block", "_other"))
            .drop("_block", "_blocks", "_other")
            .repartition(bucket, "tile").sortWithinPartitions(bucket, "tile", item))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that rows equal in ``keys`` come together.

    Yields tables of whole groups with the row numbers at which groups begin,
    followed by the number of rows.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        starts = _starts(table, keys)
        if len(starts) > 1:
            last = int(starts[-1])
            yield table.slice(0, last), starts
        rest = table.slice(int(starts[-1])) if len(starts) else table
    if rest is not None and rest.num_rows:
        yield rest, np.array([0, rest.num_rows])


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in keys:
        v = table[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def spanning_links(n: int, near) -> Iterator[tuple[int, int]]:
    """Links that connect the rows 0..n-1 as all their links would, at most n - 1.

    ``near(i, others)`` gives those of the later rows ``others`` to which row
    ``i`` is linked; rows that are connected with ``i`` already aren't asked for.
    """
    label = np.arange(n)
    for i in range(n - 1):
        others = np.flatnonzero(label[i + 1:] != label[i]) + i + 1
        for j in near(i, others) if len(others) else ():
            if label[j] != label[i]:
                yield i, int(j)
                label[label == label[j]] = label[i]

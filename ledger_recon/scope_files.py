"""Write a folder for each filer and period, each with a small file of its own.

On a local or mounted file system Hadoop starts a process for every folder and
file that it creates, which takes far longer than writing a small file. There
the tasks create the files themselves. Other stores get them from Spark's writer.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledger_recon.session import WITHOUT_CHECKSUM_FILES


def _text(file, batches: Iterable[pa.RecordBatch]) -> None:
    for b in batches:
        file.write("".join(f"{line or ''}\n" for line in b[0].to_pylist()).encode())


def _parquet(file, batches: Iterable[pa.RecordBatch]) -> None:
    batches = iter(batches)
    first = next(batches)
    with pq.ParquetWriter(file, first.schema, store_schema=False) as out:
        out.write_batch(first)
        for b in batches:
            out.write_batch(b)


FORMATS = {"text": _text, "parquet": _parquet}


#: Characters that partitioned tables escape in the names of their folders.
_ESCAPED = str.maketrans({c: f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\x7f"]})


def folder_name(column: str, value: str | None) -> str:
    """The folder of a value, as partitioned tables name it."""
    return f"{column}={value.translate(_ESCAPED) if value else '__HIVE_DEFAULT_PARTITION__'}"


def _pieces(batches: Iterable[pa.RecordBatch], by: tuple[str, ...]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut batches where the values of ``by`` change."""
    for b in batches:
        keys = list(zip(*(b[c].to_pylist() for c in by)))
        rest = b.select([c for c in b.schema.names if c not in by])
        first = 0
        for key, same in groupby(keys):
            n = sum(1 for _ in same)
            yield key, rest.slice(first, n)
            first += n


def _local_path(df: DataFrame, path: str) -> str | None:
    """``path`` for Python's file calls, or None if it is in a store that only Spark reaches."""
    spark = df.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(place).toUri().getPath() if store.getUri().getScheme() == "file" else None


def replace_folders(rows: DataFrame, path: str, by: tuple[str, ...], kind: str) -> None:
    """Replace what is at ``path`` with ``rows``, in a folder for each value of the text columns ``by``.

    Each task writes one file for each folder that it has rows of, in the
    order of its rows; the rows of a folder must follow each other. New files
    come into place only when all are complete.
    """
    def save(df: DataFrame) -> None:
        (df.write.mode("overwrite").options(partitionOverwriteMode="static", **WITHOUT_CHECKSUM_FILES).partitionBy(*by)
         .format(kind).save(path))

    target = _local_path(rows, path)
    if target is None:
        save(rows)
        return
    parent, name = os.path.split(target)
    run = uuid.uuid4().hex[:12]
    new = os.path.join(parent, f"_{name}-{run}")

    def write(batches):
        task = TaskContext.get()
        file_name, files = f"part-{task.partitionId():05d}-{run}.{'txt' if kind == 'text' else kind}", 0
        for key, parts in groupby(_pieces(batches, by), itemgetter(0)):
            folder = os.path.join(new, *map(folder_name, by, key))
            os.makedirs(folder, exist_ok=True)
            # A second attempt of the task must not touch a complete file.
            unfinished = os.path.join(folder, f"_{file_name}-{task.taskAttemptId()}")
            with open(unfinished, "wb") as file:
                FORMATS[kind](file, map(itemgetter(1), parts))
            os.replace(unfinished, os.path.join(folder, file_name))
            files += 1
        yield pa.record_batch([pa.array([files], pa.int64())], ["files"])

    os.makedirs(new)
    rows.mapInArrow(write, "files bigint").count()
    save(rows.limit(0))
    for folder in os.listdir(new):
        os.rename(os.path.join(new, folder), os.path.join(target, folder))
    os.rmdir(new)

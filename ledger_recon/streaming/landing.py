"""Streams of landed rows, and the keyed merge that keeps incremental results current.

Every job here runs from a checkpoint folder of its own. Sources are file
streams with fixed schemas; sinks are Parquet tables. A restart resumes from
the checkpoint, and the writes inside each micro-batch are idempotent, so a
batch that is run again after a stop adds nothing twice.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_recon.schemas import TABLES


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table (a Parquet file or folder) read as a stream with its fixed schema."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream takes a folder or a pattern; this pattern matches exactly the one path.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_end(query) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_distinct(spark: SparkSession, source: str, name: str, out_dir: str, checkpoint: str) -> None:
    """Append each landing id of a stream once to ``out_dir``.

    Streaming deduplication keeps the ids seen so far in the state store,
    so a copy is dropped however late it arrives; the file sink's commit log
    makes the append exactly-once across restarts.
    """
    df = stream_table(spark, source, name).dropDuplicates(["line_id"])
    q = (df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def superset_schema(names) -> T.StructType:
    """All columns of several tables, so their streams can be unioned."""
    fields, seen = [T.StructField("table_name", T.StringType(), False)], {"table_name"}
    for n in names:
        for f in TABLES[n].fields:
            if f.name not in seen:
                seen.add(f.name)
                fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def union_streams(spark: SparkSession, sources: dict, max_files: int | None = None) -> DataFrame:
    """Several table streams as one, each row tagged with its table_name."""
    schema = superset_schema(sources)
    frames = []
    for name, path in sources.items():
        s = stream_table(spark, path, name, max_files)
        own = set(TABLES[name].fieldNames())
        frames.append(s.select(*[F.lit(name).alias("table_name") if f.name == "table_name"
                                 else (F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
                                 for f in schema.fields]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def split_tables(batch: DataFrame, names) -> dict:
    return {n: batch.filter(F.col("table_name") == n).select(*TABLES[n].fieldNames()) for n in names}


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` on any file system, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def same_partitions(table: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The partitions of ``table`` whose ``column`` has a value that ``rows`` holds too.

    The values become a partition filter of the scan. ``column`` must be one
    with few values, such as the period, the day or the table's name.
    """
    values = [r[0] for r in rows.select(column).distinct().collect()]
    return table.filter(F.col(column).isin(values))


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, keys=("line_id",),
                    partition_by=("return_period",)) -> None:
    """Append rows whose key is not yet in the table at ``path``; copies within the batch once.

    Copies agree in all columns, so keys are looked up only under the values
    that the batch has in the last partition column. Partition columns must
    have few values, as each value gets a file of its own.
    """
    existing = same_partitions(read_or_empty(spark, path, rows.schema), rows, partition_by[-1]).select(*keys)
    new = rows.dropDuplicates(list(keys)).join(existing, list(keys), "left_anti").checkpoint()
    new.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_scopes(result: DataFrame, touched: DataFrame, path: str, scope, batch_id: int) -> None:
    """Make ``result`` the current rows of exactly the touched scopes in the table at ``path``.

    Each batch writes one folder, whatever the number of scopes, and leaves the
    others as they are. :func:`read_current` takes a scope's rows from the last
    batch that touched it. A marker row per touched scope (``_marker`` true) makes
    this hold for a scope whose result became empty too. A batch that is run
    again replaces its own folder, so ``result`` must not read from that.
    """
    cols = [c for c in result.columns if c not in scope]
    markers = touched.select(*scope, *[F.lit(None).cast(result.schema[c].dataType).alias(c) for c in cols])
    out = result.withColumn("_marker", F.lit(False)).unionByName(markers.withColumn("_marker", F.lit(True)))
    (out.hint("rebalance", scope[-1]).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(scope[-1]).parquet(f"{path}/batch_id={batch_id}"))


def read_current(spark: SparkSession, path: str, schema: T.StructType, columns, scope, before: int | None = None) -> DataFrame:
    """The current rows of a table kept by :func:`replace_scopes`, or those before a batch."""
    full = T.StructType([*schema.fields, T.StructField("_marker", T.BooleanType()), T.StructField("batch_id", T.LongType())])
    rows = read_or_empty(spark, path, full)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    last = rows.filter("_marker").groupBy(*scope).agg(F.max("batch_id").alias("batch_id"))
    return rows.filter("not _marker").join(last, [*scope, "batch_id"], "left_semi").select(*columns)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler`` on each micro-batch until the available input is consumed."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)

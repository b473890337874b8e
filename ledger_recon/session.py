"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Writer options for very many small files. On a local or mounted file system Hadoop puts a checksum file
#: beside each file, and starts a process for every file it creates. Without checksum files a third of these
#: processes goes. Object stores and HDFS are not affected.
WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def build_session(master: str | None = None, app_name: str = "ledger-recon",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for the reconciliation jobs.

    AQE re-plans joins from measured stage sizes: small flagged-supplier or
    rejected-scope lists become broadcast joins only when their measured size
    is below the threshold, and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streams remember every landing id, which must not have to fit in memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from ``spark.checkpoint.dir``.

    Only a session on one machine may do without the setting: it gets a fresh
    temporary folder. On a cluster that folder would differ between machines,
    so a missing setting is an error there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledger-recon-ckpt-"))
        current = spark.sparkContext.getCheckpointDir()
    return current


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/ledger_recon/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Later steps start from the written rows, so that a lost executor repeats
    reads, not the work before them, and every reader sees the same rows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)

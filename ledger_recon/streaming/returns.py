"""Alerts for returns of which only the books or only the portal download has landed in time.

Each scope has a timer for its deadline. It rings once the landing times of
its ledger have passed the deadline, whether or not a further row of the scope
comes, and the scope is then forgotten, so that it is reported once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledger_recon.functions import periods
from ledger_recon.streaming.landing import read_or_empty, run_to_end, union_streams

LEDGERS = {"sales": ("sales_books", "sales_portal"), "purchases": ("purchase_books", "portal_invoices", "portal_notes")}
DAYS = 20
ALERT = "ledger string, filer_gstin string, return_period string, missing string, deadline timestamp"


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Note which sides of a scope have landed; when its timer rings, name the one that has not."""
    filer, period, deadline = key
    if state.hasTimedOut:
        books, portal = state.get
        state.remove()
        if books != portal:
            yield pd.DataFrame({"filer_gstin": [filer], "return_period": [period], "missing": ["portal" if books else "books"],
                                "deadline_ms": [deadline]})
        return
    books, portal = state.get if state.exists else (False, False)
    for rows in batches:
        books, portal = books or bool(rows["books"].any()), portal or not rows["books"].all()
    state.update((books, portal))
    state.setTimeoutTimestamp(int(deadline))


def missing_return_alerts(spark: SparkSession, sources: dict[str, str], out_dir: str, days: int = DAYS,
                          max_files: int | None = None) -> None:
    """Append an alert to ``out_dir`` for each ledger and scope with only one side by its deadline.

    A deadline is ``days`` days after the end of the period. ``sources`` maps
    the five ledger tables to their paths; their files have to come in order
    of ``loaded_at``. A restart goes on from the checkpoint and repeats no alert.
    """
    for ledger, names in LEDGERS.items():
        # Rows that landed at the latest time seen so far must still count when they come in the next batch.
        rows = union_streams(spark, {n: sources[n] for n in names}, max_files).withWatermark("loaded_at", "1 millisecond")
        deadline = F.unix_millis(periods.period_end("return_period") + F.make_dt_interval(F.lit(days)))
        found = (rows.select("filer_gstin", "return_period", deadline.alias("deadline_ms"), "loaded_at",
                             F.col("table_name").endswith("_books").alias("books"))
                 .filter(F.unix_millis("loaded_at") <= F.col("deadline_ms"))
                 .groupBy("filer_gstin", "return_period", "deadline_ms")
                 .applyInPandasWithState(_watch, "filer_gstin string, return_period string, missing string, deadline_ms long",
                                         "books boolean, portal boolean", "append", GroupStateTimeout.EventTimeTimeout))
        run_to_end(found.select(F.lit(ledger).alias("ledger"), "filer_gstin", "return_period", "missing",
                                F.timestamp_millis("deadline_ms").alias("deadline"))
                   .writeStream.format("parquet").option("path", os.path.join(out_dir, ledger))
                   .option("checkpointLocation", os.path.join(out_dir, "_checkpoint", ledger)).trigger(availableNow=True).start())


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    schema = spark.createDataFrame([], ALERT).schema
    sales, purchases = (read_or_empty(spark, os.path.join(out_dir, ledger), schema) for ledger in LEDGERS)
    return sales.unionByName(purchases)

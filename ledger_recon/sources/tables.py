"""Read the landed ledger tables with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledger_recon.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table; filters and column choices reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class Ledgers:
    """Lazy access to the five ledgers and the raw sheet rows of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, period: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.period = period

    def _read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.tables_dir, name)
        if self.period is not None and name != "sheet_rows":
            df = df.filter(df.return_period == self.period)
        return df

    @property
    def sales_books(self) -> DataFrame:
        return self._read("sales_books")

    @property
    def sales_portal(self) -> DataFrame:
        return self._read("sales_portal")

    @property
    def purchase_books(self) -> DataFrame:
        return self._read("purchase_books")

    @property
    def portal_invoices(self) -> DataFrame:
        return self._read("portal_invoices")

    @property
    def portal_notes(self) -> DataFrame:
        return self._read("portal_notes")

    @property
    def sheet_rows(self) -> DataFrame:
        return self._read("sheet_rows")

"""Analyses over many periods: mismatch history, runs, rollups and ageing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon import SCOPE
from ledger_recon.functions import periods
from ledger_recon.functions.gstin import pan
from ledger_recon.functions.money import bucket, total_tax
from ledger_recon.operators.lines import PURCHASE_KEY

GAP = "decimal(38,2)"


def supplier_mismatch_history(summary: DataFrame) -> DataFrame:
    """Per filer and supplier: periods present, periods flagged, total absolute taxable gap."""
    idx = periods.month_index("return_period")
    return summary.groupBy("filer_gstin", "party_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(~F.col("is_same")).alias("flagged_periods"),
        F.sum(F.abs(F.col("taxable_books") - F.col("taxable_portal"))).cast(GAP).alias("abs_taxable_gap"),
        F.min_by("return_period", idx).alias("first_period"),
        F.max_by("return_period", idx).alias("last_period"))


def top_mismatched_suppliers(history: DataFrame, k: int = 10) -> DataFrame:
    """Per filer, the k suppliers with the largest total gap; the limit is the report.

    Spark turns the rank filter into a per-partition top-k before the
    window's shuffle, so each filer sends at most k rows per map task.
    """
    w = Window.partitionBy("filer_gstin").orderBy(F.col("abs_taxable_gap").desc(), F.col("party_id").asc())
    return (history.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("filer_gstin", F.col("rank").cast("int"), "party_id", "abs_taxable_gap"))


def recurring_flagged_suppliers(summary: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` calendar-consecutive flagged months per filer and supplier.

    Gaps and islands: month index minus the rank among flagged months is
    constant within a run. Each window holds one supplier's flagged months.
    """
    flagged = summary.filter(~F.col("is_same")).select(
        "filer_gstin", "party_id", "return_period", periods.month_index("return_period").alias("idx"))
    w = Window.partitionBy("filer_gstin", "party_id").orderBy("idx")
    runs = (flagged.withColumn("run", F.col("idx") - F.row_number().over(w))
            .groupBy("filer_gstin", "party_id", "run")
            .agg(F.min("idx").alias("first"), F.max("idx").alias("last"), F.count(F.lit(1)).alias("months")))
    return (runs.filter(F.col("months") >= min_months)
            .select("filer_gstin", "party_id",
                    periods.period_of_index(F.col("first")).alias("first_period"),
                    periods.period_of_index(F.col("last")).alias("last_period"),
                    F.col("months").cast("int")))


def cross_period_matches(exceptions: DataFrame, portal_lines: DataFrame) -> DataFrame:
    """Books-only lines whose bucket appears for the supplier on the next period's portal."""
    nxt = periods.period_of_index(periods.month_index("return_period") + 1)
    books_only = (exceptions.filter(F.col("side") == "books_only")
                  .select(*SCOPE, *PURCHASE_KEY)
                  .withColumn("next_period", nxt).withColumn("bucket", bucket("taxable")))
    portal = (portal_lines.select("filer_gstin", F.col("return_period").alias("next_period"), "party_id",
                                  bucket("taxable").alias("bucket"), "line_id")
              .groupBy("filer_gstin", "next_period", "party_id", "bucket")
              .agg(F.count(F.lit(1)).alias("portal_lines")))
    return (books_only.join(portal, ["filer_gstin", "next_period", "party_id", "bucket"], "inner")
            .select(*SCOPE, *PURCHASE_KEY, "next_period", "portal_lines"))


def pan_level_summary(summary: DataFrame) -> DataFrame:
    """Supplier totals per legal entity (PAN), across its state registrations."""
    return (summary.filter(F.length("party_id") == 15).withColumn("pan", pan("party_id"))
            .groupBy(*SCOPE, "pan").agg(
                F.countDistinct("party_id").alias("gstins"),
                F.sum("taxable_books").cast(GAP).alias("taxable_books"),
                F.sum("taxable_portal").cast(GAP).alias("taxable_portal"),
                F.count_if(~F.col("is_same")).alias("flagged")))


def period_rollup(books_lines: DataFrame, portal_lines: DataFrame) -> DataFrame:
    """Per filer, taxable value and tax on each side by month, quarter and financial year.

    Lines are first summed per filer and month; the grouping sets then run
    over that small table.
    """
    def side(df, name):
        return df.select("filer_gstin", "return_period",
                         F.col("taxable").alias(f"taxable_{name}"), total_tax().alias(f"tax_{name}"),
                         *[F.lit(None).cast("decimal(18,2)").alias(f"{c}_{o}") for c in ("taxable", "tax")
                           for o in ({"books", "portal"} - {name})])
    lines = side(books_lines, "books").unionByName(side(portal_lines, "portal"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(GAP).alias(c)
            for c in ("taxable_books", "tax_books", "taxable_portal", "tax_portal")]
    monthly = lines.groupBy("filer_gstin", "return_period").agg(*sums)
    monthly = (monthly.withColumn("quarter", periods.quarter_label("return_period"))
               .withColumn("year", periods.financial_year_label("return_period")))
    sums2 = [F.sum(c).cast(GAP).alias(c) for c in ("taxable_books", "tax_books", "taxable_portal", "tax_portal")]
    rolled = monthly.groupingSets(
        [["filer_gstin", "year", "quarter", "return_period"], ["filer_gstin", "year", "quarter"],
         ["filer_gstin", "year"]],
        "filer_gstin", "year", "quarter", "return_period").agg(*sums2)
    grain = (F.when(F.col("return_period").isNotNull(), F.lit("month"))
             .when(F.col("quarter").isNotNull(), F.lit("quarter")).otherwise(F.lit("year")))
    label = F.coalesce("return_period", "quarter", "year")
    return rolled.select("filer_gstin", grain.alias("grain"), label.alias("label"),
                         "taxable_books", "tax_books", "taxable_portal", "tax_portal")


# The date the ageing report is taken at when none is given.
DEFAULT_AS_OF = dt.date(2025, 4, 30)


def exception_aging(exceptions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Books-only purchase exceptions per filer by age band at ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    band = (F.when(F.col("invoice_date").isNull(), F.lit("unknown"))
            .when(age <= 30, F.lit("0-30")).when(age <= 90, F.lit("31-90"))
            .when(age <= 180, F.lit("91-180")).otherwise(F.lit("181+")))
    return (exceptions.filter(F.col("side") == "books_only").withColumn("bucket", band)
            .groupBy("filer_gstin", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(total_tax()).cast(GAP).alias("tax")))

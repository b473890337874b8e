"""Which suppliers will probably be flagged in the next period, learned from past periods.

An example is a supplier of a filer in one period, described only by that
period and earlier ones; its label is whether the supplier is flagged when it
next appears. A prediction for the future so uses nothing that training lacked.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions import periods
from ledger_recon.functions.money import total_tax
from ledger_recon.session import saved

FEATURES = ("flagged_now", "own_rate", "supplier_rate", "filer_rate", "periods_seen", "taxable_gap", "tax_gap", "turnover")
#: A rate counts as if so many more periods had been seen at the average rate.
PRIOR_PERIODS = 2.0


def examples(summary: DataFrame) -> DataFrame:
    """One row for each scope and supplier: ``month``, ``FEATURES``, and ``next_month`` and ``label`` if it appears again.

    Windows run over the months of one supplier or filer, of which there are few.
    """
    size = lambda c: F.log1p(F.abs(c).cast("double"))
    rows = summary.select(
        "filer_gstin", "party_id", periods.month_index("return_period").alias("month"), (~F.col("is_same")).cast("double").alias("flagged_now"),
        size(F.col("taxable_books") - F.col("taxable_portal")).alias("taxable_gap"),
        size(total_tax(suffix="_books") - total_tax(suffix="_portal")).alias("tax_gap"),
        size(F.greatest("taxable_books", "taxable_portal")).alias("turnover"))

    def rate(keys, name):
        """The share of flagged rows of a key up to each month."""
        upto = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        monthly = rows.groupBy(*keys, "month").agg(F.sum("flagged_now").alias("flagged"), F.count(F.lit(1)).alias("n"))
        share = (F.sum("flagged").over(upto) + PRIOR_PERIODS / 2) / (F.sum("n").over(upto) + PRIOR_PERIODS)
        return monthly.select(*keys, "month", share.alias(name))
    own = Window.partitionBy("filer_gstin", "party_id").orderBy("month")
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    seen = F.count(F.lit(1)).over(upto)
    return (rows.withColumns({
        "own_rate": (F.sum("flagged_now").over(upto) + PRIOR_PERIODS / 2) / (seen + PRIOR_PERIODS), "periods_seen": F.log1p(seen.cast("double")),
        "next_month": F.lead("month").over(own), "label": F.lead("flagged_now").over(own)})
        .join(rate(["party_id"], "supplier_rate"), ["party_id", "month"]).join(rate(["filer_gstin"], "filer_rate"), ["filer_gstin", "month"]))


def fit(known: DataFrame, until: int | None = None) -> PipelineModel:
    """Learn from examples whose label was known by the month ``until`` (a month index), or from all that have one."""
    known = known.filter("label is not null")
    known = saved((known if until is None else known.filter(F.col("next_month") <= until)).select("label", *FEATURES), "risk-examples")
    if known.isEmpty():
        raise ValueError("no supplier appears in two periods, so there is nothing to learn from")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(regParam=0.001)]).fit(known)


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``risk``, the probability that the supplier is flagged when it next appears."""
    return model.transform(rows).withColumn("risk", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def supplier_risks(summary: DataFrame) -> DataFrame:
    """Each filer's suppliers as last seen, with their risk: ``last_period``, ``flagged_now`` and ``risk``."""
    rows = saved(examples(summary), "risk-history")
    return scored(fit(rows), rows.filter("next_month is null")).select(
        "filer_gstin", "party_id", periods.period_of_index(F.col("month")).alias("last_period"),
        (F.col("flagged_now") == 1).alias("flagged_now"), "risk")

"""Propose which register entry and which portal invoice are the same document, as reviewers would decide.

Both lines of a mistyped invoice are exceptions, and a reviewer has to find the
pair. A logistic regression learns from earlier decisions how much equal or
similar numbers, dates and amounts tell, and ranks the pairs that are left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.functions.money import total_tax
from ledger_recon.plans.purchases import PARTY, PurchaseLines, flagged_lines, supplier_summary, unmatched_lines
from ledger_recon.plans.suggestions import normalised_number
from ledger_recon.session import saved

#: Dates further apart than this tell nothing more.
FAR_DAYS = 31
LINE = ("line_id", "number", "invoice_date", "taxable", "tax")
FEATURES = ("same_number", "number_distance", "same_day", "day_gap", "value_ratio", "tax_ratio")


def _described(lines: DataFrame, side: str) -> DataFrame:
    """Lines with what pairs are compared on; the bill number follows the voucher code in the register."""
    number = F.expr("substr(invoice_no, instr(invoice_no, '/') + 1)") if side == "books" else F.col("invoice_no")
    return lines.select(*PARTY, "line_id", F.coalesce(normalised_number(number), F.lit("")).alias("number"), "invoice_date",
                        "taxable", total_tax().alias("tax"))


def _side(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.select(*PARTY, *[F.col(c).alias(f"{prefix}_{c}") for c in LINE])


def with_features(pairs: DataFrame) -> DataFrame:
    """Add ``FEATURES``, all from 0 to 1 or logarithms; a missing date or amount counts as far apart."""
    longest = F.greatest(F.length("b_number"), F.length("p_number"), F.lit(1))
    gap = F.coalesce(F.least(F.abs(F.datediff("b_invoice_date", "p_invoice_date")), F.lit(FAR_DAYS)), F.lit(FAR_DAYS))

    def ratio(c):
        size = lambda side: F.abs(F.col(f"{side}_{c}").cast("double")) + 1
        return F.coalesce(F.least(F.abs(F.log(size("b") / size("p"))), F.lit(5.0)), F.lit(5.0))
    same = (F.col("b_number") == F.col("p_number")) & (F.col("b_number") != "")
    return pairs.withColumns({
        "same_number": same.cast("double"), "number_distance": F.levenshtein("b_number", "p_number") / longest,
        "same_day": (gap == 0).cast("double"), "day_gap": gap / FAR_DAYS, "value_ratio": ratio("taxable"), "tax_ratio": ratio("tax")})


def reviewed_pairs(lines: PurchaseLines, reviews: DataFrame) -> DataFrame:
    """Pairs with a decision, described for learning: ``accepted`` (0 or 1) is the last one made, ``reviewed_at`` its time.

    Of decisions at the same time the later review counts; undecided ones don't.
    """
    made = F.struct("reviewed_at", "review_id", "accepted")
    last = (reviews.filter("accepted is not null").groupBy("books_line_id", "invoice_line_id").agg(F.max(made).alias("made"))
            .select(F.col("books_line_id").alias("b_line_id"), F.col("invoice_line_id").alias("p_line_id"),
                    F.col("made.reviewed_at").alias("reviewed_at"), F.col("made.accepted").cast("double").alias("accepted")))
    books = _side(_described(lines.books, "books"), "b")
    # Dealt by id, so that neither dropping re-delivered copies nor the join shuffles them again.
    invoices = (_side(_described(lines.portal_all.filter("part = 0"), "portal"), "p").drop(*PARTY)
                .repartition("p_line_id").distinct())
    return with_features(last.join(books, "b_line_id").join(invoices, "p_line_id"))


def fit(reviewed: DataFrame, until: dt.datetime | None = None) -> PipelineModel:
    """Learn from decisions made before ``until``, or from all; there must be some."""
    known = saved((reviewed if until is None else reviewed.filter(F.col("reviewed_at") < F.lit(until))).select("accepted", *FEATURES), "reviewed")
    if known.isEmpty():
        raise ValueError("there are no decided reviews to learn from")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(labelCol="accepted", regParam=0.001)]).fit(known)


def scored(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a reviewer accepts the pair."""
    return (model.transform(pairs).withColumn("score", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def _without_one(number) -> F.Column:
    """A number and what is left of it when one character goes; two numbers with a common one are similar."""
    n = F.length(number)
    return F.array_distinct(F.transform(F.sequence(F.lit(0), n), lambda i: F.when(i == 0, number).otherwise(
        F.concat(F.substr(number, F.lit(1), i - 1), F.substr(number, i + 1, n)))))


def candidate_pairs(lines: PurchaseLines) -> DataFrame:
    """Unmatched entries and invoices of one supplier and period with a similar number, the same date or the same amount."""
    summary = saved(supplier_summary(lines), "supplier-summary")
    left = saved(unmatched_lines(*flagged_lines(lines, summary, distinct=True)), "unmatched-lines")
    books = _described(left.filter("side = 'books_only'"), "books")
    invoices = _described(left.filter("side = 'portal_only'"), "portal").join(
        lines.portal_all.filter("part = 0").select("line_id"), "line_id", "left_semi").select(*PARTY, *LINE)

    def signs(df):
        number = F.when(F.col("number") != "", F.transform(_without_one(F.col("number")), lambda n: F.concat(F.lit("n"), n)))
        return F.explode(F.array_compact(F.concat(
            F.coalesce(number, F.array().cast("array<string>")),
            F.array(F.concat(F.lit("d"), F.col("invoice_date").cast("string")), F.concat(F.lit("v"), F.col("taxable").cast("string"))))))
    met = (books.select(*PARTY, F.col("line_id").alias("b_line_id"), signs(books).alias("sign"))
           .join(invoices.select(*PARTY, F.col("line_id").alias("p_line_id"), signs(invoices).alias("sign")), [*PARTY, "sign"])
           .select(*PARTY, "b_line_id", "p_line_id").distinct())
    return with_features(met.join(_side(books, "b"), [*PARTY, "b_line_id"]).join(_side(invoices, "p"), [*PARTY, "p_line_id"]))


def match_suggestions(lines: PurchaseLines, reviews: DataFrame) -> DataFrame:
    """Pairs of unmatched lines with the probability that a reviewer accepts them.

    ``rank`` orders the invoices proposed for one register entry from 1, ties
    by invoice. Pairs that reviewers have decided on are left out.
    """
    model = fit(reviewed_pairs(lines, reviews))
    decided = reviews.filter("accepted is not null").select(F.col("books_line_id").alias("b_line_id"), F.col("invoice_line_id").alias("p_line_id"))
    rank = F.row_number().over(Window.partitionBy("b_line_id").orderBy(F.desc("score"), "p_line_id"))
    return scored(model, candidate_pairs(lines).join(decided, ["b_line_id", "p_line_id"], "left_anti")).select(
        *PARTY, F.col("b_line_id").alias("books_line_id"), F.col("p_line_id").alias("invoice_line_id"), "score", rank.alias("rank"))

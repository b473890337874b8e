"""Purchase reconciliation: supplier totals, a tolerance test, then a bucket match.

Stage 1 totals taxable value and tax per scope and supplier on both sides,
with portal credit notes netted off, and flags suppliers whose totals differ
by more than the tolerance. Stage 2 looks only at flagged suppliers and
reports lines whose taxable value, rounded to tens, has no counterpart on the
other side; invoice number and date play no part in that match.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon import SCOPE
from ledger_recon.functions.money import MONEY, bucket, total_tax, zero_if_null
from ledger_recon.operators.lines import (
    AMOUNTS, PURCHASE_KEY, books_purchase_lines, distinct_lines, name_order,
    portal_purchase_lines,
)
from ledger_recon.operators.matching import key_condition, unmatched
from ledger_recon.session import saved

TOLERANCE = 10
BUCKET_DIGITS = -1
PARTY = (*SCOPE, "party_id")
SIDES = ("books_only", "portal_only")
EXCEPTION_COLUMNS = ("filer_gstin", "return_period", "side", "party_id", "party_name",
                     "invoice_no", "invoice_date", "taxable", "cgst", "sgst", "igst")


class PurchaseLines:
    """Books and portal purchase lines of one set of ledgers, built once and reused."""

    def __init__(self, books: DataFrame, invoices: DataFrame, notes: DataFrame):
        self.books_raw, self.invoices_raw, self.notes_raw = books, invoices, notes
        self.books = books_purchase_lines(books).filter(F.col("party_id").isNotNull())
        self._set_portal(portal_purchase_lines(invoices, notes).filter(F.col("party_id").isNotNull()))

    def _set_portal(self, lines: DataFrame) -> None:
        # Copies are kept here: existence tests do not need them removed.
        self.portal_all = lines
        self.portal = distinct_lines(lines, ("part", "line_id"))
        # Only what totals need, since all of it is compared to remove copies. Copies share
        # a supplier, so rows dealt by supplier are not shuffled again for its totals.
        self.portal_amounts = distinct_lines(
            lines.select("part", "line_id", *PARTY, *AMOUNTS).repartition(*PARTY), ("part", "line_id"))

    def without_copies(self, portal: DataFrame) -> DataFrame:
        """Drop re-delivered copies from a selection of ``portal_all`` that has ``part`` and ``line_id``.

        All columns are compared and shuffled for it, so select only those needed.
        """
        return portal if self.portal is self.portal_all else distinct_lines(portal, ("part", "line_id"))

    @classmethod
    def typed(cls, books: DataFrame, portal: DataFrame) -> PurchaseLines:
        """From lines that are typed already and hold no re-delivered copies."""
        lines = cls.__new__(cls)
        lines.books = books.filter(F.col("party_id").isNotNull())
        lines.portal = lines.portal_all = lines.portal_amounts = portal.filter(F.col("party_id").isNotNull())
        return lines

    def written(self) -> PurchaseLines:
        """The same lines, written once, for ledgers whose rows are costly to select."""
        lines = PurchaseLines.__new__(PurchaseLines)
        lines.books = saved(self.books, "books-lines", "zstd")
        lines._set_portal(saved(self.portal_all.drop("doc_type"), "portal-lines", "zstd"))
        return lines


def _side_totals(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.groupBy(*PARTY).agg(
        F.count(F.lit(1)).alias(f"lines_{suffix}"),
        *[zero_if_null(F.sum(c)).alias(f"{c}_{suffix}") for c in AMOUNTS])


def supplier_names(portal_all: DataFrame) -> DataFrame:
    """The name on each supplier's last portal row in the scope, null or blank included.

    Re-delivered copies are equal, so they cannot change the last row and
    are not removed first.
    """
    return portal_all.groupBy(*PARTY).agg(F.max_by("party_name", name_order()).alias("party_name"))


def supplier_totals(lines: PurchaseLines) -> DataFrame:
    """Per scope, side and supplier: line count and sums, duplicates included."""
    def side(df, name):
        t = _side_totals(df, "x")
        return t.select(*SCOPE, F.lit(name).alias("side"), "party_id",
                        F.col("lines_x").alias("lines"), *[F.col(f"{c}_x").alias(c) for c in AMOUNTS])
    return side(lines.books, "books").unionByName(side(lines.portal_amounts, "portal"))


def is_same_expr(tolerance=TOLERANCE):
    taxable_gap = F.abs(F.col("taxable_books") - F.col("taxable_portal"))
    tax_gap = F.abs(total_tax(suffix="_books") - total_tax(suffix="_portal"))
    return (taxable_gap <= tolerance) & (tax_gap <= tolerance)


def supplier_summary(lines: PurchaseLines, tolerance=TOLERANCE) -> DataFrame:
    """Books and portal totals per scope and supplier, with the within-tolerance verdict.

    Both sides aggregate map-side first; the full outer join then reuses the
    aggregates' partitioning on (scope, supplier), so it adds no shuffle.
    """
    books = _side_totals(lines.books, "books")
    portal = _side_totals(lines.portal_amounts, "portal").join(supplier_names(lines.portal_all), list(PARTY), "left")
    out = books.join(portal, list(PARTY), "full_outer")
    for c in AMOUNTS:
        for s in ("books", "portal"):
            out = out.withColumn(f"{c}_{s}", zero_if_null(f"{c}_{s}"))
    name = F.when(F.col("lines_portal").isNull(), F.lit("")).otherwise(F.col("party_name"))
    return out.select(*PARTY, name.alias("party_name"),
                      *[f"{c}_books" for c in AMOUNTS], *[f"{c}_portal" for c in AMOUNTS],
                      is_same_expr(tolerance).alias("is_same"))


def flagged_suppliers(summary: DataFrame) -> DataFrame:
    """Suppliers failing the tolerance test, with the gaps books minus portal."""
    return summary.filter(~F.col("is_same")).select(
        *PARTY, "party_name",
        (F.col("taxable_books") - F.col("taxable_portal")).cast("decimal(29,2)").alias("taxable_diff"),
        (total_tax(suffix="_books") - total_tax(suffix="_portal")).cast("decimal(30,2)").alias("tax_diff"))


def flagged_lines(lines: PurchaseLines, summary: DataFrame, digits=BUCKET_DIGITS, distinct=False):
    """Books and portal lines of flagged suppliers, each with its amount bucket and name.

    The flagged list has one row per scope and supplier, so the inner join
    is a semi join that also brings the supplier's name along. ``distinct``
    drops re-delivered copies, after the join, when few lines are left.
    """
    flagged = summary.filter(~F.col("is_same")).select(*PARTY, "party_name")
    cols = ("line_id", *PARTY, *PURCHASE_KEY[1:])
    b = lines.books.select(*cols).join(flagged, list(PARTY), "inner")
    p = lines.portal_all.select("part", *cols).join(flagged, list(PARTY), "inner")
    p = (lines.without_copies(p) if distinct else p).drop("part")
    return (b.withColumn("bucket", bucket("taxable", digits)),
            p.withColumn("bucket", bucket("taxable", digits)))


def unmatched_lines(b: DataFrame, p: DataFrame) -> DataFrame:
    """Lines with no other-side line of the same scope, supplier and bucket."""
    books_only = unmatched(b, p, exact=PARTY, null_safe=("bucket",)).withColumn("side", F.lit(SIDES[0]))
    portal_only = unmatched(p, b, exact=PARTY, null_safe=("bucket",)).withColumn("side", F.lit(SIDES[1]))
    return books_only.unionByName(portal_only)


def collapse(exceptions: DataFrame, extra=()) -> DataFrame:
    """Exception rows equal in side, scope and the seven line columns become one.

    The supplier's name depends on scope and supplier only, so it rides
    along in the distinct rows without changing which rows are equal.
    """
    return exceptions.select("side", *SCOPE, *PURCHASE_KEY, "party_name", *extra).distinct()


def purchase_reconciliation(lines: PurchaseLines, tolerance=TOLERANCE, digits=BUCKET_DIGITS) -> DataFrame:
    """Books-only and portal-only lines of flagged suppliers, equal rows collapsed."""
    return purchase_reconciliation_from(lines, supplier_summary(lines, tolerance), digits)


def purchase_reconciliation_from(lines: PurchaseLines, summary: DataFrame, digits=BUCKET_DIGITS) -> DataFrame:
    """The bucket match for the suppliers that ``summary`` flags."""
    b, p = flagged_lines(lines, summary, digits)
    return collapse(unmatched_lines(b, p)).select(*EXCEPTION_COLUMNS)


def without_near_amount(lines: DataFrame, others: DataFrame, tolerance) -> DataFrame:
    """Lines whose ``taxable`` differs by more than ``tolerance`` from that of every line of the same party in ``others``.

    Amounts fall into cells as wide as the tolerance, so a near amount lies in
    the same cell or a neighbouring one, and of a cell only the smallest and
    largest amount matter. Only a null amount is near a null amount.
    """
    width = F.lit(max(Decimal(str(tolerance)), Decimal("0.01"))).cast(MONEY)
    cell = F.floor(F.col("taxable") / width).cast("bigint")
    reach = (others.groupBy(*PARTY, cell.alias("cell")).agg(F.min("taxable").alias("low"), F.max("taxable").alias("high"))
             .withColumn("cell", F.explode(F.when(F.col("cell").isNull(), F.array(F.lit(None).cast("bigint")))
                                           .otherwise(F.sequence(F.col("cell") - 1, F.col("cell") + 1)))))
    lines = lines.withColumn("cell", cell)
    near = lines.taxable.isNull() | lines.taxable.between(reach.low - F.lit(tolerance), reach.high + F.lit(tolerance))
    return lines.join(reach, key_condition(lines, reach, PARTY, ("cell",)) & near, "left_anti").drop("cell")


def purchase_tolerance_reconciliation(lines: PurchaseLines, summary: DataFrame, tolerance=TOLERANCE) -> DataFrame:
    """Lines of flagged suppliers without a counterpart within ``tolerance`` rupees, equal rows collapsed."""
    b, p = flagged_lines(lines, summary)
    return collapse(without_near_amount(b, p, tolerance).withColumn("side", F.lit(SIDES[0])).unionByName(
        without_near_amount(p, b, tolerance).withColumn("side", F.lit(SIDES[1])))).select(*EXCEPTION_COLUMNS)


def purchase_exceptions_before_dedup(lines: PurchaseLines) -> DataFrame:
    """Unmatched lines, one row per landed line, before equal rows are collapsed."""
    b, p = flagged_lines(lines, supplier_summary(lines))
    out = unmatched_lines(b, p)
    out = out.filter(F.col("side") == SIDES[0]).unionByName(
        distinct_lines(out.filter(F.col("side") == SIDES[1])))
    return out.select("line_id", "side", *PARTY, *PURCHASE_KEY[1:])


def flagged_supplier_lines(lines: PurchaseLines) -> DataFrame:
    """All lines of flagged suppliers with their buckets: the input of the bucket match."""
    b, p = flagged_lines(lines, supplier_summary(lines), distinct=True)
    cols = ("line_id", "side", *PARTY, *PURCHASE_KEY[1:], "bucket")
    return (b.withColumn("side", F.lit("books")).select(*cols)
            .unionByName(p.withColumn("side", F.lit("portal")).select(*cols)))


def bucket_matched_lines(lines: PurchaseLines) -> DataFrame:
    """Lines that meet at least one other-side line of the same bucket, and how many."""
    b, p = flagged_lines(lines, supplier_summary(lines), distinct=True)
    key = (*PARTY, "bucket")

    def with_partners(left, right, side):
        counts = right.groupBy(*key).agg(F.count(F.lit(1)).alias("partners"))
        cond = ((left.filer_gstin == counts.filer_gstin) & (left.return_period == counts.return_period)
                & (left.party_id == counts.party_id) & left.bucket.eqNullSafe(counts.bucket))
        return left.join(counts, cond, "inner").select(
            left.line_id, F.lit(side).alias("side"), left.filer_gstin, left.return_period,
            left.party_id, left.bucket, counts.partners)
    return with_partners(b, p, "books").unionByName(with_partners(p, b, "portal"))


def purchase_exception_counts(exceptions: DataFrame) -> DataFrame:
    """Per scope and reported supplier, collapsed exception rows on each side."""
    return exceptions.groupBy(*PARTY, "party_name").agg(
        F.count_if(F.col("side") == SIDES[0]).alias("books_only"),
        F.count_if(F.col("side") == SIDES[1]).alias("portal_only"))


def tolerance_sweep(summary: DataFrame, tolerances=(0, 1, 10, 100, 1000)) -> DataFrame:
    """Suppliers flagged per scope at each candidate tolerance, in one aggregate."""
    taxable_gap = F.abs(F.col("taxable_books") - F.col("taxable_portal"))
    tax_gap = F.abs(total_tax(suffix="_books") - total_tax(suffix="_portal"))
    wide = summary.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("suppliers"),
        *[F.count_if((taxable_gap > t) | (tax_gap > t)).alias(f"t{t}") for t in tolerances])
    long = wide.select(*SCOPE, "suppliers", F.explode(F.array(*[
        F.struct(F.lit(t).alias("tolerance"), F.col(f"t{t}").alias("flagged")) for t in tolerances
    ])).alias("x"))
    return long.select(*SCOPE, F.col("x.tolerance").alias("tolerance"), "suppliers",
                       F.col("x.flagged").alias("flagged"))


def bucket_scale_sweep(lines: PurchaseLines, units=(1, 10, 100)) -> DataFrame:
    """Collapsed exception rows per scope for each bucket size, matched in one pass.

    Each line is repeated once per unit with that unit's bucket, and the
    unit joins the match key, so all sizes share one pair of shuffles.
    """
    summary = supplier_summary(lines)
    b, p = flagged_lines(lines, summary)

    def per_unit(df):
        return (df.withColumn("u", F.explode(F.array(*[
            F.struct(F.lit(u).alias("unit"), bucket("taxable", -len(str(u)) + 1).alias("b"))
            for u in units])))
            .withColumn("unit", F.col("u.unit")).withColumn("bucket", F.col("u.b")).drop("u"))
    b, p = per_unit(b), per_unit(p)
    key = (*PARTY, "unit")
    books_only = unmatched(b, p, exact=key, null_safe=("bucket",)).withColumn("side", F.lit(SIDES[0]))
    portal_only = unmatched(p, b, exact=key, null_safe=("bucket",)).withColumn("side", F.lit(SIDES[1]))
    ex = collapse(books_only.unionByName(portal_only), extra=("unit",))
    counts = ex.groupBy(*SCOPE, "unit").agg(
        F.count_if(F.col("side") == SIDES[0]).alias("books_only"),
        F.count_if(F.col("side") == SIDES[1]).alias("portal_only"))
    scopes = (summary.filter(~F.col("is_same")).select(*SCOPE).distinct()
              .withColumn("unit", F.explode(F.array(*[F.lit(u) for u in units]))))
    return (scopes.join(counts, [*SCOPE, "unit"], "left")
            .fillna(0, subset=["books_only", "portal_only"])
            .select(*SCOPE, "unit", "books_only", "portal_only"))


def itc_at_risk(exceptions: DataFrame) -> DataFrame:
    """Input tax on books-only lines (at risk) and portal-only lines (not yet booked)."""
    tax = total_tax()

    def side(name):
        on = F.col("side") == name
        return [F.count_if(on).alias(f"{name}_rows"),
                F.coalesce(F.sum(F.when(on, tax)), F.lit(0).cast(MONEY)).cast("decimal(28,2)")
                .alias(f"{name}_tax")]
    return exceptions.groupBy(*SCOPE).agg(*side(SIDES[0]), *side(SIDES[1]))

"""Finer matches that help a reviewer explain what the bucket match leaves over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon import SCOPE
from ledger_recon.functions.gstin import pan
from ledger_recon.functions.text import stripped
from ledger_recon.operators.components import connected_components
from ledger_recon.operators.lines import PURCHASE_KEY, books_purchase_lines, distinct_lines
from ledger_recon.plans.purchases import PARTY, PurchaseLines, flagged_lines, supplier_summary

SUM = "decimal(28,2)"


def normalised_number(c) -> F.Column:
    """Upper-cased, letters and digits only, leading zeros removed."""
    cleaned = F.regexp_replace(F.upper(F.col(c) if isinstance(c, str) else c), r"[^A-Z0-9]", "")
    return F.regexp_replace(cleaned, r"^0+", "")


def invoice_level_purchase_match(lines: PurchaseLines) -> DataFrame:
    """Per scope, supplier and normalised invoice number: totals on each side and a status."""
    books = (books_purchase_lines(lines.books_raw, extra=("bill_no",)).filter(F.col("party_id").isNotNull())
             .withColumn("norm_no", normalised_number("bill_no")))
    portal = lines.portal.withColumn("norm_no", normalised_number("invoice_no"))

    def side(df, name):
        return (df.filter(F.col("norm_no").isNotNull() & (F.col("norm_no") != ""))
                .groupBy(*PARTY, "norm_no")
                .agg(F.coalesce(F.sum("taxable"), F.lit(0)).cast(SUM).alias(f"{name}_taxable")))
    out = side(books, "books").join(side(portal, "portal"), [*PARTY, "norm_no"], "full_outer")
    b, p = F.col("books_taxable"), F.col("portal_taxable")
    status = (F.when(p.isNull(), F.lit("books_only")).when(b.isNull(), F.lit("portal_only"))
              .when(F.abs(b - p) <= 1, F.lit("matched")).otherwise(F.lit("amount_differs")))
    return out.select(*PARTY, "norm_no", "books_taxable", "portal_taxable", status.alias("status"))


def _deletion_keys(s: F.Column) -> F.Column:
    """The text itself and every text with one character deleted.

    Two texts are within one edit exactly when their key sets meet, so
    candidate pairs come from an equi-join instead of comparing all pairs.
    """
    n = F.length(s)
    return F.transform(F.sequence(F.lit(0), n), lambda i: F.when(i == 0, s).otherwise(
        F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1, n))))


def near_match_invoice_numbers(exceptions: DataFrame) -> DataFrame:
    """Books-only and portal-only rows of one supplier whose numbers are at most one edit apart."""
    after_slash = F.expr("substr(invoice_no, instr(invoice_no, '/') + 1)")
    books = (exceptions.filter(F.col("side") == "books_only")
             .select(*PARTY, after_slash.alias("books_no"), F.col("taxable").alias("books_taxable"))
             .withColumn("bn", F.upper(stripped("books_no"))).filter(F.col("bn").isNotNull()))
    portal = (exceptions.filter(F.col("side") == "portal_only")
              .select(*PARTY, F.col("invoice_no").alias("portal_no"), F.col("taxable").alias("portal_taxable"))
              .withColumn("pn", F.upper(stripped("portal_no"))).filter(F.col("pn").isNotNull()))
    bk = books.withColumn("key", F.explode(F.array_distinct(_deletion_keys(F.col("bn")))))
    pk = portal.withColumn("key", F.explode(F.array_distinct(_deletion_keys(F.col("pn")))))
    pairs = bk.join(pk, [*PARTY, "key"], "inner").withColumn("distance", F.levenshtein("bn", "pn"))
    return (pairs.filter(F.col("distance") <= 1)
            .select(*PARTY, "books_no", "books_taxable", "portal_no", "portal_taxable",
                    F.col("distance").cast("int")).distinct())


def one_to_one_line_pairing(lines: PurchaseLines) -> DataFrame:
    """Lines left over when each books line pairs with at most one equal-bucket portal line.

    Within a group the k-th line of each side, by taxable then landing id,
    pairs with the k-th opposite. Only groups where both sides are present
    and their counts differ need ranks; one-sided groups are unpaired whole.
    """
    b, p = flagged_lines(lines, supplier_summary(lines), distinct=True)
    cols = ("line_id", *PARTY, "bucket", "invoice_no", "taxable")
    all_lines = (b.select(*cols).withColumn("side", F.lit("books"))
                 .unionByName(p.select(*cols).withColumn("side", F.lit("portal")))
                 .withColumn("bnull", F.col("bucket").isNull())
                 .withColumn("bkey", F.coalesce("bucket", F.lit(0).cast("decimal(18,0)"))))
    group = (*PARTY, "bnull", "bkey")
    counts = all_lines.groupBy(*group).agg(F.count_if(F.col("side") == "books").alias("nb"),
                                           F.count_if(F.col("side") == "portal").alias("np"))
    df = all_lines.join(counts, list(group))
    own = F.when(F.col("side") == "books", F.col("nb")).otherwise(F.col("np"))
    other = F.when(F.col("side") == "books", F.col("np")).otherwise(F.col("nb"))
    whole = df.filter(other == 0)
    ranked = df.filter((other > 0) & (own > other))
    w = Window.partitionBy(*group, "side").orderBy(F.col("taxable").asc_nulls_last(), "line_id")
    surplus = ranked.withColumn("k", F.row_number().over(w)).filter(F.col("k") > other).drop("k")
    out_cols = ("line_id", "side", *PARTY, "bucket", "invoice_no", "taxable")
    return whole.select(*out_cols).unionByName(surplus.select(*out_cols))


def exception_audit_sample(exceptions: DataFrame, seed: int = 0, fraction: float = 0.05) -> DataFrame:
    """Each exception row kept with probability ``fraction``, decided by a seeded hash.

    The decision depends only on the seed and the row, not on partitioning
    or filer size, so the same seed and data give the same sample.
    """
    resolution = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), "side", *SCOPE, *PURCHASE_KEY), F.lit(resolution))
    return exceptions.filter(h < F.lit(int(fraction * resolution)))


def normalised_name(c) -> F.Column:
    """Trimmed, inner white space made one space, lower-cased, a leading 'm/s ' removed."""
    s = F.lower(F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), r"\s+", " "))
    return F.regexp_replace(s, r"^m/s ", "")


def related_supplier_groups(invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """Connected components of suppliers linked by a shared PAN or normalised trade name.

    Every supplier with a PAN or name is linked to the first supplier that has
    it, so a name shared by many costs one link each, not one per pair.
    """
    rows = (invoices.select("supplier_gstin", "trade_name").unionByName(notes.select("supplier_gstin", "trade_name"))
            .filter(F.col("supplier_gstin").isNotNull()))
    nodes = rows.select(F.col("supplier_gstin").alias("node")).distinct()
    by_pan = nodes.select("node", F.concat(F.lit("p:"), pan("node")).alias("attr")).filter(F.col("attr").isNotNull())
    by_name = (rows.select(F.col("supplier_gstin").alias("node"), normalised_name("trade_name").alias("n"))
               .filter(F.col("n").isNotNull() & (F.col("n") != ""))
               .select("node", F.concat(F.lit("n:"), F.col("n")).alias("attr")))
    shared = by_pan.unionByName(by_name).distinct()
    first = shared.groupBy("attr").agg(F.min("node").alias("first"))
    groups = connected_components(shared.join(first, "attr").select("node", "first"), "node", "first")
    labels = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("supplier_gstin"),
                                              F.col("label").alias("group_id"), "group_size")

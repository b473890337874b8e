"""Invoices that one ledger lists in one row and the other in several.

The amount match leaves both the one row and the several as exceptions. Here
sets of two to four lines whose taxable values add up to a single line
opposite are found by meeting in the middle: sums of one or two lines are
joined on what they lack of the single line's value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.functions.money import total_tax
from ledger_recon.operators.matching import unmatched
from ledger_recon.plans.purchases import PARTY, PurchaseLines, flagged_lines, supplier_summary
from ledger_recon.plans.suggestions import normalised_number
from ledger_recon.session import saved

OPPOSITE = {"books": "portal", "portal": "books"}
KEY = (*PARTY, "day")


def sums(ones: DataFrame, parts: DataFrame, keys=KEY) -> DataFrame:
    """Every set of two to four ``parts`` whose values add up to a line of ``ones`` with the same keys.

    Both have the columns ``keys``, ``line_id`` (unique) and ``taxable``; no
    key is null. Returns the keys, ``line_id`` and ``parts``, the ids of the set
    in ascending order.
    """
    on = lambda a, b: reduce(lambda x, y: x & y, (F.col(f"{a}.{k}") == F.col(f"{b}.{k}") for k in keys))
    value = F.col("taxable").cast("decimal(20,2)")
    single = parts.select(*keys, F.array("line_id").alias("ids"), value.alias("total"))
    last, first = F.element_at("a.ids", -1), F.col("b.ids")[0]
    own = [F.col(f"a.{k}") for k in keys]
    double = saved(single.alias("a").join(single.alias("b"), on("a", "b") & (last < first)).select(
        *own, F.concat("a.ids", "b.ids").alias("ids"), (F.col("a.total") + F.col("b.total")).cast("decimal(20,2)").alias("total")),
        "sums-of-two")

    def met(low: DataFrame, high: DataFrame) -> DataFrame:
        lacking = (ones.select("line_id", *keys, value.alias("value")).alias("t").join(low.alias("a"), on("t", "a"))
                   .select("t.line_id", *own, "a.ids", (F.col("value") - F.col("total")).cast("decimal(20,2)").alias("total")))
        return lacking.alias("a").join(high.alias("b"), on("a", "b") & (F.col("a.total") == F.col("b.total")) & (last < first)).select(
            *own, "a.line_id", F.concat("a.ids", "b.ids").alias("parts"))
    return met(single, single).unionByName(met(single, double)).unionByName(met(double, double))


def without_overlaps(sets: DataFrame, members: Column, rank: Column) -> DataFrame:
    """Keep sets that share no member, better ones (smaller ``rank``, without ties) first.

    In each round the sets that are the best of all their members stay, and
    those that share a member with them go. The best set of all always stays,
    so rounds end.
    """
    left = saved(sets.withColumn("_rank", rank).withColumn("_members", members), "sets")
    kept = []
    while not left.isEmpty():
        member = F.explode("_members").alias("member")
        best = left.select("_rank", member).groupBy("member").agg(F.min("_rank").alias("_rank"))
        won = best.groupBy("_rank").agg(F.count(F.lit(1)).alias("n"))
        stay = saved(left.join(won, "_rank").filter(F.col("n") == F.size("_members")).drop("n"), "kept-sets")
        kept.append(stay)
        taken = left.select("_rank", member).join(stay.select(member).distinct(), "member", "left_semi").select("_rank").distinct()
        left = saved(left.join(taken, "_rank", "left_anti"), "sets")
    return reduce(DataFrame.unionByName, kept, left).drop("_rank", "_members")


def split_invoices(lines: PurchaseLines) -> DataFrame:
    """Name the lines that together make up a single unmatched line of the other ledger.

    Only lines of flagged suppliers with the same date are added up. A line
    is part of one explanation at most; sets whose invoice numbers are that of
    the single line come first, then smaller ones and those with less
    difference in tax. Returns one row for each explained line: scope, supplier, ``side``
    (where the single line stands), ``line_id``, ``invoice_no``, ``taxable``,
    ``part_line_ids``, ``same_number`` (parts with the same invoice number) and
    ``tax_diff`` (tax of the parts less that of the single line).
    """
    summary = saved(supplier_summary(lines), "supplier-summary")
    day = F.coalesce("invoice_date", F.lit("0001-01-01").cast("date")).alias("day")
    sides = dict(zip(OPPOSITE, flagged_lines(lines, summary, distinct=True)))
    # The bill number follows the voucher code in the register.
    number = {"books": normalised_number(F.expr("substr(invoice_no, instr(invoice_no, '/') + 1)")),
              "portal": normalised_number("invoice_no")}
    flagged = {s: saved(df.filter("taxable is not null").select(*PARTY, day, "line_id", "invoice_no", number[s].alias("number"), "taxable",
                                                                total_tax().alias("tax"), "bucket"), f"flagged-{s}")
               for s, df in sides.items()}
    found = []
    for side, other in OPPOSITE.items():
        ones = unmatched(flagged[side], flagged[other], exact=(*PARTY, "bucket"))
        sets = sums(ones, flagged[other]).withColumn("part", F.explode("parts"))
        part = flagged[other].select(*KEY, F.col("line_id").alias("part"), F.col("number").alias("part_number"), F.col("tax").alias("part_tax"))
        one = ones.select(*KEY, "line_id", "invoice_no", "number", "taxable", "tax")
        found.append(sets.join(part, [*KEY, "part"]).join(one, [*KEY, "line_id"])
                     .groupBy(*PARTY, F.lit(side).alias("side"), "line_id", "invoice_no", "taxable", F.col("parts").alias("part_line_ids"))
                     .agg(F.count_if(F.col("part_number") == F.col("number")).alias("same_number"),
                          (F.sum("part_tax") - F.first("tax")).cast("decimal(28,2)").alias("tax_diff")))
    sets = found[0].unionByName(found[1])
    members = F.concat(F.array(F.struct("side", "line_id")), F.transform("part_line_ids", lambda i: F.struct(
        F.when(F.col("side") == "books", "portal").otherwise("books").alias("side"), i.alias("line_id"))))
    size = F.size("part_line_ids")
    rank = F.struct((size - F.col("same_number")).alias("other_numbers"), size.alias("size"), F.abs("tax_diff").alias("tax"),
                    "side", "line_id", "part_line_ids")
    return without_overlaps(sets, members, rank)

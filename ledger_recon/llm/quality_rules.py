"""Rule-based quality filter whose rules run as a short-circuit cascade.

Once a rule rejects a text, the later ones are not evaluated for it. On a
small sample each rule's running time and share of rejected texts are
measured, and rules that reject most for their cost come first. The order
never changes which texts are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.text_statistics import with_statistics
from ledger_recon.session import saved

#: Rows that the order of the rules is estimated on.
SAMPLE_ROWS = 300
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20


def base_failed(stats: Column) -> Column:
    """Too short, or too many words in windows that the text repeats."""
    return (stats.n_words < FEWEST_WORDS) | (100 * stats.n_repeat_words > MOST_REPEATED_PERCENT * stats.n_words)


def further_rules(text: str, stats: str) -> dict[str, Column]:
    """Conditions under which a text that passed the base rules is rejected, by name."""
    t, s = F.col(text), F.col(stats)
    return {
        "symbols": 10 * s.n_symbols > s.n_words,
        "repeated_lines": 10 * s.n_dup_lines > 4 * s.n_lines,
        "word_length": (s.word_chars < 2 * s.n_words) | (s.word_chars > 15 * s.n_words),
        "capitals": 2 * F.regexp_count(t, F.lit(r"\p{Lu}")) > s.word_chars,
        "exclamations": 2 * F.regexp_count(t, F.lit("[!?]")) > s.n_words,
    }


def ordered_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules by rejected rows per second on ``sample``, highest first."""
    def rate(rule: Column) -> float:
        for _ in range(2):  # the first run also compiles the expression
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule)).first()[0]
            took = time.perf_counter() - began
        return rejected / took
    rates = {name: rate(rule) for name, rule in rules.items()}
    return sorted(rates, key=lambda name: (-rates[name], name))


def judged(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``stats``, ``base_failed``, ``rejected_by`` and ``kept`` to every row.

    ``rejected_by`` names the rule that a text failed first (``base`` for the
    base rules), null if it is kept. A null text has no words and is rejected.
    """
    measured = with_statistics(docs, text_col)
    rules = further_rules(text_col, "stats")
    texts = docs.sparkSession.createDataFrame(docs.select(text_col).take(sample_rows), f"`{text_col}` string")
    # Each text ten times over, so that the evaluation outweighs the start of a job.
    sample = with_statistics(texts, text_col).withColumn("_time", F.explode(F.sequence(F.lit(1), F.lit(10))))
    names = ordered_rules(saved(sample, "rule-sample"), rules)
    verdict = F.when(F.col("base_failed"), "base")
    for name in names:
        verdict = verdict.when(rules[name], name)
    return (measured.withColumn("base_failed", base_failed(F.col("stats")))
            .withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull()))

"""Quality classifier: a sparse set of readable rules over text statistics.

Shallow trees are fitted to labelled texts, and every path in them is taken as
a rule, such as "few capitals and no repeated lines". A logistic regression
with an L1 penalty gives most rules the weight zero. The few that are left are
compiled to one column expression, so that scoring needs no model on the
executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_recon.llm.text_statistics import with_statistics
from ledger_recon.session import saved

#: Labelled rows that a model is fitted on at the most.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.002

#: Features as SQL over ``stats``; texts without words or lines count as having one.
FEATURES = {
    "words": "ln(1 + stats.n_words)",
    "word_length": "stats.word_chars / greatest(stats.n_words, 1)",
    "symbols": "stats.n_symbols / greatest(stats.n_words, 1)",
    "repeated_lines": "stats.n_dup_lines / greatest(stats.n_lines, 1)",
    "repeated_words": "stats.n_repeat_words / greatest(stats.n_words, 1)",
    "distinct_words": "stats.n_distinct_words / greatest(stats.n_words, 1)",
    "capitals": "stats.n_capitals / greatest(stats.word_chars, 1)",
    "marks": "stats.n_marks / greatest(stats.n_words, 1)",
    "digits": "stats.n_digits / greatest(stats.word_chars, 1)",
    "stops": "stats.n_stops / greatest(stats.n_words, 1)",
    "line_words": "stats.n_words / greatest(stats.n_lines, 1)",
}
_NODE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)$", re.M)


@dataclass
class RuleModel:
    """Rules as SQL conditions over ``features``, their weights, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self) -> Column:
        """Probability that a text is good, from its ``features``."""
        terms = [f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()]
        return F.expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``stats`` and the struct ``features`` (doubles) to every row."""
    features = F.struct(*[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()])
    return with_statistics(docs, text_col, more=True).withColumn("features", features)


def tree_rules(description: str) -> list[str]:
    """Every path from a root to a node in the printed trees, as a condition over ``features``."""
    names, path, rules = list(FEATURES), [], {}
    for indent, feature, sign, threshold in _NODE.findall(description):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), f"features.{names[int(feature)]} {sign} {float(threshold)!r}D"))
        rules[" AND ".join(condition for _, condition in path)] = True
    return list(rules)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        most_rows: int = TRAINING_ROWS, seed: int = 7) -> RuleModel:
    """Fit a model to the texts that ``labels`` marks 1 (good) or 0.

    Of more than ``most_rows`` labels a fixed random selection is used. Rows
    with a null id or label are left out. If only one label occurs, the model
    is its smoothed frequency; without any labels every score is a half.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = saved(with_features(texts.join(F.broadcast(chosen), "id")).select("label", "features"), "labelled-features")
    n, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel({}, log((good + 1) / (n - good + 1)))
    vectors = rows.select("label", array_to_vector(F.array(*[f"features.{f}" for f in FEATURES])).alias("x"))
    forest = RandomForestClassifier(featuresCol="x", numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(vectors)
    rules = tree_rules(forest.toDebugString)
    flags = rows.select("label", array_to_vector(F.array(*[F.expr(f"if({r}, 1D, 0D)") for r in rules])).alias("x"))
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=PENALTY, maxIter=100).fit(flags)
    return RuleModel({r: float(w) for r, w in zip(rules, lasso.coefficients) if w}, float(lasso.intercept))


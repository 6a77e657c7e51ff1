"""Quality classifier: a sparse ensemble of rules that runs as a column expression.

A random forest over text statistics proposes rules: every path from a root to
a node is a conjunction of thresholds.  Logistic regression with a lasso
penalty weighs the rules and drops most.  What is left is compiled into one
Spark expression, so scoring needs no model on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.quality_rules import text_statistics
from shoplens.llm.text import store

TREES, DEPTH = 10, 3
LASSO = 0.002
SEED = 7

#: Statistic, whether it must lie above the threshold, threshold.
Condition = tuple[str, bool, float]

#: Statistics that rules may test, as a count and what it is divided by.
SHARES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}


@dataclass
class RuleEnsemble:
    """Rules with their weights, and the intercept."""

    rules: dict[tuple[Condition, ...], float]
    intercept: float

    def score(self) -> Column:
        """Chance of label 1 as an expression over the statistics' columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules.items():
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: tuple[Condition, ...]) -> Column:
    tests = [F.col(name) > at if above else F.col(name) <= at for name, above, at in rule]
    return reduce(lambda a, b: a & b, tests)


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text."""
    shares = [(F.col(count) / (F.greatest(F.col(of), F.lit(1)) if of else 1)).cast("double").alias(name)
              for name, (count, of) in SHARES.items()]
    return text_statistics(docs).select("doc_id", *shares)


def _paths(node, names: list[str], so_far: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """Conditions that lead to each node below a node of a fitted tree."""
    if node.numDescendants() == 0:
        return []
    name, at = names[node.split().featureIndex()], node.split().threshold()
    found = []
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        path = (*so_far, (name, above, at))
        found += [path, *_paths(child, names, path)]
    return found


def fit(labelled: DataFrame, lasso: float = LASSO) -> RuleEnsemble:
    """Learn rules from statistics with a column ``label`` (0 or 1), all rows of it.

    Without labels every text scores one half; if all labels are equal, that label.
    """
    names = list(SHARES)
    rows = store(labelled.where(F.col("label").isNotNull())
                 .select(F.col("label").cast("double"), array_to_vector(F.array(*names)).alias("features"), *names), "rule-labels")
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleEnsemble({}, {None: 0.0, 0.0: -5.0, 1.0: 5.0}[share])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=SEED, labelCol="label").fit(rows)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), names)})
    if not rules:
        return RuleEnsemble({}, 5.0 if share >= 0.5 else -5.0)
    met = F.array(*[_holds(rule).cast("double") for rule in rules])
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, standardization=False, maxIter=60, labelCol="label").fit(
        rows.select("label", array_to_vector(met).alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleEnsemble(weights, float(fitted.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from one half).

    Learns from ``labels`` (doc_id, label) of documents for which ``learn``,
    a condition on doc_id, holds.  Null and empty texts are scored by their
    statistics, which are zero.  One row comes back for each row of ``docs``.
    """
    counted = store(statistics(docs), "rule-statistics")
    ensemble = fit(counted.where(learn).join(labels.select("doc_id", "label"), "doc_id"))
    scored = counted.select("doc_id", ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""A quality classifier made of rules: sparse weights on conjunctions over text statistics.

Shallow trees are grown on labelled texts. Each path from a root becomes a rule, a
conjunction of comparisons. A logistic regression with an L1 penalty then weighs the
rules and drops most of them. What is left compiles into one Spark column expression,
which scores any number of texts without Python and can be read and changed by hand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One comparison of a rule: statistic, whether it must be above, threshold.
Test = tuple[str, bool, float]
_CHOICE = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def paths(tree: str, names: list[str]) -> set[frozenset[Test]]:
    """All paths from the root, of any length, in a tree's printed form (``toDebugString``)."""
    found, path = set(), []
    for line in tree.splitlines():
        if choice := _CHOICE.match(line):
            indent, feature, sign, value = choice.groups()
            path = [(depth, test) for depth, test in path if depth < len(indent)]
            path.append((len(indent), (names[int(feature)], sign == ">", float(value))))
            found.add(frozenset(test for _, test in path))
    return found


def holds(rule: frozenset[Test]) -> Column:
    """1.0 where a row meets all tests of a rule, else 0.0."""
    tests = [F.col(name) > value if above else F.col(name) <= value for name, above, value in sorted(rule)]
    return reduce(Column.__and__, tests).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """``weights`` of the rules on the log-odds that a text is good, and the odds without any."""

    weights: dict[frozenset[Test], float]
    intercept: float

    def score(self) -> Column:
        """Probability that a text is good, as an expression over its statistics."""
        odds = sum((holds(rule) * weight for rule, weight in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def fit(labelled: DataFrame, names: list[str], label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Learn from all rows of ``labelled``: statistics ``names`` and a label of 0 or 1.

    Rows with a NULL label are ignored. With labels of one kind only, or none, every text
    gets the same score: that label, or 0.5.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *names).persist()
    try:
        kinds = [r[0] for r in rows.select("label").distinct().collect()]
        if len(kinds) < 2:
            return RuleEnsemble({}, {(): 0.0, (0.0,): -20.0, (1.0,): 20.0}[tuple(kinds)])
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(vectors)
        rules = sorted(set().union(*(paths(t.toDebugString, names) for t in forest.trees)), key=sorted)
        if not rules:
            return RuleEnsemble({}, 0.0)
        # Texts that meet the same rules count as one row with their number as its weight.
        met = rows.groupBy("label", F.array(*map(holds, rules)).alias("met")).agg(F.count("*").cast("double").alias("texts"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100, weightCol="texts")
        model = lasso.fit(met.select("label", "texts", array_to_vector("met").alias("features")))
        weights = {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray(), strict=True) if w}
        return RuleEnsemble(weights, float(model.intercept))
    finally:
        rows.unpersist()

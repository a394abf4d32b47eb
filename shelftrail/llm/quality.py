"""Score document quality with a small set of interpretable weighted rules.

Implements RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). Every
path in a forest of shallow trees is a candidate rule over text statistics. A logistic regression with
an L1 (lasso) penalty selects a sparse subset, which is compiled into a single column expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, exp, expr

from shelftrail.llm.corpus import bounded_sample, sanitized_text
from shelftrail.llm.text_statistics import TextStatistics, text_statistics
from shelftrail.session import checkpoint_to_parquet

MAX_TRAINING_ROWS = 20_000
NUM_TREES = 16
MAX_DEPTH = 3
LASSO_PENALTY = 0.003

# Matches a branch line in a tree's debug string; the indentation gives the depth.
_BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class Condition(NamedTuple):
    """A threshold predicate on a text statistic, using either ``>`` or ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def score(self, stats_col: str) -> Column:
        """Return an expression for the probability of good quality, given the struct column ``stats_col``."""
        terms = [
            f"{weight!r}D * {_rule_indicator_sql(rule, stats_col)}"
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    lasso_penalty: float = LASSO_PENALTY,
) -> RuleEnsemble:
    """Fit a model on at most ``max_training_rows`` documents (``doc_id, text``) with labels (``doc_id, quality``).

    Labels with a null id or a value other than 0 or 1 are ignored. Duplicate rows count once, and conflicting
    labels are both kept. If either class is missing, the model predicts only the smoothed class prior.
    """
    examples = _build_training_examples(docs, labels, max_training_rows)
    n_positive, n_negative = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    rules = (
        _generate_candidate_rules(examples, n_trees, max_depth)
        if n_positive and n_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=lasso_penalty, maxIter=60, tol=1e-5
    )
    model = lasso.fit(
        _with_features(
            examples, [_rule_indicator_sql(rule, "statistics") for rule in rules]
        )
    )
    weights = {
        rule: weight
        for rule, weight in zip(rules, model.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(model.intercept, weights)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a quality ``score`` between 0 and 1 for each row's ``text``; higher is better.

    Null text is scored as empty, and long text is not truncated. Rows are scored independently and
    other columns are ignored. An existing ``score`` column is overwritten. Requires no shuffle.
    """
    return docs.withColumn("score", text_statistics(sanitized_text())).withColumn(
        "score", model.score("score")
    )


def tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse a Spark tree's debug string and yield the rule for each node, omitting redundant conditions."""
    path: dict[int, Condition] = {}
    for indent, feature, operator, threshold in _BRANCH.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            TextStatistics._fields[int(feature)], operator == ">", float(threshold)
        )
        tightest_bounds = {
            (condition.statistic, condition.is_above): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest_bounds.values()))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", col("quality").cast("double").alias("label")
    ).distinct()
    labeled = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(valid_labels, ["doc_id"], max_rows)), "doc_id"
    )
    doc_stats = labeled.select(
        "doc_id", "label", text_statistics(sanitized_text()).alias("statistics")
    ).distinct()
    # Sample again because duplicate document ids can fan out the join.
    sampled = bounded_sample(
        checkpoint_to_parquet(doc_stats, "measured"), ["doc_id", "statistics"], max_rows
    )
    return checkpoint_to_parquet(sampled, "examples")


def _generate_candidate_rules(
    examples: DataFrame, n_trees: int, max_depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, minInstancesPerNode=5, seed=0
    )
    model = forest.fit(
        _with_features(
            examples, [f"statistics.{name}" for name in TextStatistics._fields]
        )
    )
    return sorted(
        {rule for tree in model.trees for rule in tree_paths(tree.toDebugString)}
    )


def _rule_indicator_sql(rule: Rule, stats_col: str) -> str:
    """Return a SQL expression that is 1 if the rule matches and 0 otherwise."""
    return (
        "double("
        + " and ".join(f"{stats_col}.{condition}D" for condition in rule)
        + ")"
    )


def _with_features(examples: DataFrame, features: list[str]) -> DataFrame:
    return examples.select(
        "label",
        array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
    )

"""Quality classifier: a sparse ensemble of rules that runs as Spark column expressions.

Trees over text statistics propose rules: the conjunctions along their paths. A lasso logistic regression weighs the
rules and drops most of them; the rest become one expression that scores a text without leaving the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickframe.llm.tables import bounded_sample
from clickframe.session import reliable_checkpoint

SAMPLE_ROWS = 10_000
GOOD_SCORE = 0.7
STATISTICS = ("words", "word_length", "distinct_share", "mark_share", "capital_share", "digit_share", "line_length")

Rule = tuple[tuple[str, bool, float], ...]


@dataclass
class RuleModel:
    """Weighted rules; a rule is a conjunction of (statistic, above?, bound)."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, from columns named as in ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def condition(rule: Rule) -> Column:
    """The rule as a boolean column."""
    parts = [F.col(name) > bound if above else F.col(name) <= bound for name, above, bound in rule]
    both = parts[0]
    for part in parts[1:]:
        both &= part
    return both


def with_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its statistics, over the whole text; all are 0 for a text that is null or empty."""
    text = F.coalesce("text", F.lit(""))
    size, words = F.greatest(F.length("_text"), F.lit(1)), F.greatest(F.size("_words"), F.lit(1))
    split = docs.withColumn("_text", text).withColumn(
        "_words", F.filter(F.split(F.lower("_text"), r"\s+"), lambda word: word != ""))
    return split.select(
        *(c for c in docs.columns if c != "text"),
        F.size("_words").cast("double").alias("words"), (F.length("_text") / words).alias("word_length"),
        (F.size(F.array_distinct("_words")) / words).alias("distinct_share"),
        (F.regexp_count("_text", F.lit(r"[^\p{L}\p{N}\s]")) / size).alias("mark_share"),
        (F.regexp_count("_text", F.lit(r"\p{Lu}")) / size).alias("capital_share"),
        (F.regexp_count("_text", F.lit(r"\p{N}")) / size).alias("digit_share"),
        (F.length("_text") / (F.regexp_count("_text", F.lit("\n")) + 1)).alias("line_length"))


def fit_quality(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_ROWS, trees: int = 24, depth: int = 3,
                penalty: float = 0.001) -> RuleModel | None:
    """Learn rules from about ``size`` labelled documents, drawn by a hash of doc_id; None without labels.

    ``labels`` has doc_id and quality (0 or 1). With labels of one kind only, the model is that label's share.
    """
    labels = bounded_sample(labels.where("quality is not null"), F.col("doc_id"), size).select("doc_id", "quality")
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    rows = reliable_checkpoint(rows.repartition(4, "doc_id").sortWithinPartitions("doc_id"))
    total, good = rows.agg(F.count(F.lit(1)), F.sum("quality")).first()
    if not total:
        return None
    if good in (0, total):
        share = (good + 0.5) / (total + 1)
        return RuleModel([], math.log(share / (1 - share)))
    forest = RandomForestClassifier(labelCol="quality", numTrees=trees, maxDepth=depth, seed=4, minInstancesPerNode=5,
                                    featureSubsetStrategy="0.6")
    statistics = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    rules = sorted({rule for tree in forest.fit(statistics.transform(rows)).trees
                    for rule in _paths(tree._java_obj.rootNode(), ())})
    names = [f"rule{k}" for k in range(len(rules))]
    matched = rows.select("quality", *(condition(r).cast("double").alias(n) for r, n in zip(rules, names, strict=True)))
    matched = VectorAssembler(inputCols=names, outputCol="features").transform(matched).select("quality", "features")
    lasso = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=penalty, maxIter=60,
                               standardization=False).fit(matched.cache())
    matched.unpersist()
    weighted = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if abs(w) > 1e-6]
    return RuleModel(weighted, float(lasso.intercept))


def _paths(node, path: Rule) -> list[Rule]:
    """The conjunctions from the root to every node below, one bound per statistic and side."""
    found = [tuple(sorted(path))] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, bound = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            rest = tuple(part for part in path if part[:2] != (name, above))
            found += _paths(child, (*rest, (name, above, bound)))
    return found


def score_quality(docs: DataFrame, model: RuleModel | None) -> DataFrame:
    """doc_id and quality from 0 to 1; at 0.7 and above a text is good.

    Null and empty texts are scored by their statistics, which are 0; without a model all get 0.5.
    """
    score = model.score() if model else F.lit(0.5)
    return with_statistics(docs.select("doc_id", "text")).select("doc_id", score.alias("quality"))

"""Text quality by a sparse ensemble of rules over text statistics.

Every text is described by a dozen statistics, as column expressions. Shallow
trees are grown on labelled documents; each path from a root is a rule, a
conjunction of limits on statistics. A logistic regression with a lasso penalty
weighs the rules, most of them with zero. The rules left are compiled into one
column expression, which scores the corpus without leaving the JVM.

Null text counts as empty; empty texts have all statistics zero and are scored
like any other. If the labels lack one of the classes, every score is the share
of good labels, or 0.5 without any label.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.corpus import WORD, read_table, whole_text
from farebox.llm.labelled import fold, training_sample
from farebox.session import shared_dir

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 20_000
FOLDS, HELD_OUT_FOLD = 5, 0
#: Score from which a document counts as good.
THRESHOLD = 0.3
TREES, DEPTH, LASSO = 20, 3, 0.002

#: Statistics that are the share of a text's characters in a class.
CHARACTER_SHARES = {
    "letters": r"[^\p{L}]+", "capitals": r"[^\p{Lu}]+", "digits": r"[^0-9]+", "stops": r"[^.,;:?]+",
    "shouts": r"[^!]+", "bars": r"[^|<>{}=/\\]+", "signs": r"[^#$%&*@^~+_]+", "lines": r"[^\n]+",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text, each a double."""
    text = whole_text(docs["text"])
    size = F.greatest(F.char_length(text), F.lit(1))
    shares = {name: F.char_length(F.regexp_replace(text, other, "")) / size for name, other in CHARACTER_SHARES.items()}
    rows = docs.select(
        "doc_id", F.log1p(F.char_length(text)).alias("size"), *(share.alias(name) for name, share in shares.items()),
        F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)).alias("words"),
    )
    n = F.greatest(F.size("words"), F.lit(1))
    return rows.select(
        "doc_id", "size", *CHARACTER_SHARES, (F.exp("size") / n).alias("word_size"),
        (F.size(F.array_distinct("words")) / n).alias("distinct_words"),
        (F.size(F.array_distinct("words")) / F.sqrt(n)).alias("variety"),
    )


def tree_rules(forest: str, names: list[str]) -> set[tuple[tuple[str, str, float], ...]]:
    """All paths of a forest's printed trees, as conjunctions of (statistic, ``<=`` or ``>``, limit)."""
    rules, path = set(), []
    for line in forest.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = (len(found[1]) - 4) // 1
            path = [step for step in path if step[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(tuple(sorted(step[1] for step in path)))
    return rules


def holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    """A rule as a column: 1 where all its limits hold, else 0."""
    met = F.lit(True)
    for name, side, limit in rule:
        met &= F.col(name) <= limit if side == "<=" else F.col(name) > limit
    return met.cast("double")


def fit_rules(sample: DataFrame, names: list[str]) -> tuple[float, dict]:
    """Intercept and non-zero weights of the rules learnt from ``sample`` (statistics and the label ``y``)."""
    counts = dict(sample.groupBy("y").count().collect())
    if len(counts) < 2:
        return (30.0 if 1.0 in counts else -30.0) if counts else 0.0, {}
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(labelCol="y", numTrees=TREES, maxDepth=DEPTH, seed=11, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    if not rules:
        return math.log(counts[1.0] / counts[0.0]), {}
    flags = sample.select("y", *(holds(rule).alias(f"r{i}") for i, rule in enumerate(rules)))
    flags = VectorAssembler(inputCols=flags.columns[1:], outputCol="features").transform(flags).select("y", "features")
    lasso = LogisticRegression(labelCol="y", elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(flags)
    return lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6}


def score_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every row, learnt from at most ``most`` labelled rows outside the held-out fold."""
    shared_dir(docs.sparkSession)
    rows = text_statistics(docs).withColumn("held_out", fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).checkpoint()
    names = [c for c in rows.columns if c not in ("doc_id", "held_out")]
    sample = training_sample(rows, labels, "quality", ~F.col("held_out"), most).drop("doc_id", "held_out").checkpoint()
    intercept, weights = fit_rules(sample, names)
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total += holds(rule) * weight
    return rows.select("doc_id", "held_out", (1 / (1 + F.exp(-total))).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it was held out from learning."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

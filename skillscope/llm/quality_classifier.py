"""Text quality as a sparse ensemble of readable rules.

Trees grown on text statistics of labelled documents give their paths as
conjunctive rules; a lasso logistic model keeps the useful ones and weighs them.
The kept rules compile to one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ["log_words", "word_length", "symbols", "upper_case", "digits", "exclamations", "other_marks", "distinct_words", "top_word", "repeated_lines"]
SYMBOLS = b"#*$%&|<>"
STEP = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)")

Rule = tuple[tuple[int, str, float], ...]  # (statistic, <= or >, threshold), all of which must hold


@dataclass
class RuleModel:
    intercept: float
    rules: list[tuple[Rule, float]]  # with weights


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS for one whole text; a null or blank text has zeros."""
    text = text or ""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    visible = max(1, int(seen[33:].sum()))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    symbols = int(seen[list(SYMBOLS)].sum())
    marks = int(seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum())
    return (
        float(np.log(len(words))), visible / len(words), symbols / visible, float(seen[65:91].sum()) / visible, float(seen[48:58].sum()) / visible,
        float(seen[33]) / visible, (marks - symbols - int(seen[33])) / visible, len(counts) / len(words), counts.most_common(1)[0][1] / len(words), 1 - len(set(lines)) / len(lines),
    )


def measured(text: str) -> Column:
    """The statistics of a text column as a struct of doubles."""
    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=STATISTICS, dtype=float)

    return measure(text)


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The kept columns and one double column per statistic of the column text."""
    return docs.select(*keep, measured("text").alias("measured")).select(*keep, "measured.*")


def tree_paths(printed: str) -> set[Rule]:
    """Every path of printed trees, from the root to each inner node and leaf, as a rule."""
    rules: set[Rule] = set()
    path: list[tuple[int, int, str, float]] = []
    for line in printed.splitlines():
        if not (step := STEP.search(line)):
            continue
        depth = len(line) - len(line.lstrip())
        path = [p for p in path if p[0] < depth] + [(depth, int(step[2]), step[3], float(step[4]))]
        rules.add(tuple(sorted(p[1:] for p in path)))
    return rules


def holds(rule: Rule, within: str = "") -> Column:
    parts = [F.col(within + STATISTICS[i]) <= at if sign == "<=" else F.col(within + STATISTICS[i]) > at for i, sign, at in rule]
    return reduce(Column.__and__, parts)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 6000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Learn from docs (doc_id, text) and labels (doc_id, quality 0 or 1).

    About ``max_rows`` labelled rows are used, picked by a hash of doc_id. Rows
    without a label teach nothing. With one class or no labels, the model gives every
    text the same score.
    """
    labels = labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null")
    share = min(1.0, max_rows / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample is bounded by max_rows, so it can be broadcast.
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "quality").persist()
    try:
        total, good = rows.agg(F.count("*"), F.coalesce(F.sum("quality"), F.lit(0))).first()
        if good in (0, total):
            return RuleModel(float(np.log((good + 0.5) / (total - good + 0.5))), [])
        vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
        forest = RandomForestClassifier(labelCol="quality", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(vectors)
        rules = sorted(tree_paths(forest.toDebugString))
        if not rules:
            return RuleModel(float(np.log(good / (total - good))), [])
        names = [f"rule_{i}" for i in range(len(rules))]
        fired = rows.select("quality", *[holds(r).cast("double").alias(n) for r, n in zip(rules, names)])
        lasso = LogisticRegression(labelCol="quality", regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(fired))
        return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w])
    finally:
        rows.unpersist()


def score_column(model: RuleModel, within: str = "") -> Column:
    """The model as a column expression over the statistics: the chance of label 1. ``within`` is the prefix of their names."""
    total = reduce(Column.__add__, [F.when(holds(rule, within), weight).otherwise(0.0) for rule, weight in model.rules], F.lit(model.intercept))
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """Quality of every row's text: (doc_id, score 0 to 1, predicted 0 or 1). Null and empty texts are scored too."""
    scored = with_statistics(docs, "doc_id").select("doc_id", score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """The rows of docs, all columns kept, whose text scores at least ``threshold``."""
    spare = "measured_" + "_".join(docs.columns)  # no column has this name
    return docs.withColumn(spare, measured("text")).where(score_column(model, f"`{spare}`.") >= threshold).drop(spare)

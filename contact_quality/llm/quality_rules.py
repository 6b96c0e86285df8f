"""Text quality by a sparse ensemble of readable rules.

1. Statistics of each text, such as the share of repeated words, are computed
   once over the whole text and saved.
2. Shallow trees are grown on labelled documents, and each path from a root to
   a node becomes a rule: a conjunction of comparisons of statistics.
3. A logistic regression with an L1 penalty keeps the few rules that matter
   and weighs them.
4. The kept rules are compiled into one Spark column expression.

Defined results: null and empty texts are scored like any other, by their
statistics; without labels of both kinds the score is the share of good
labels, or 0.5 without labels; repeated labels count repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.llm.language_id import held_out
from contact_quality.llm.text_bytes import IS_SPACE, text_runs, word_hashes, word_starts
from contact_quality.session import new_run_dir

TREES, DEPTH, PENALTY = 12, 3, 0.002
THRESHOLD = 0.3

STATISTICS = (
    "log_words",
    "word_bytes",
    "repeated_next",
    "distinct_words",
    "bars",
    "symbols",
    "digits",
    "stops",
    "line_words",
    "capitals",
    "top_word",
)

_BARS, _STOPS, _LINES, _DIGITS = b"|", b".!?", b"\n", b"0123456789"
_SYMBOLS = b"#$%&*+/<=>@\\^_`{}~[]"
_CAPITALS = bytes(range(65, 91))


def _byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_CLASSES = [_byte_set(x) for x in (_BARS, _SYMBOLS, _DIGITS, _STOPS, _LINES, _CAPITALS)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and one column per name in ``STATISTICS``, over whole texts."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, len(STATISTICS)))
            for row, offsets, data in text_runs(batch.column(1)):
                out[row : row + len(offsets) - 1] = _measure(offsets, data)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0)} | dict(zip(STATISTICS, out.T.copy(), strict=True))
            )

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)


def _measure(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    space = IS_SPACE[data]
    starts = word_starts(space, offsets)
    words = word_hashes(data, starts)
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    most = np.maximum(count, 1)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[bounds[:-1][bounds[:-1] < len(words)]] = False
    distinct, top = np.zeros(len(count)), np.zeros(len(count))
    for at, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if high > low:
            runs = np.diff(np.flatnonzero(np.diff(np.sort(words[low:high]))), prepend=-1)
            distinct[at] = len(runs) + 1
            top[at] = max(runs.max(initial=0), high - low - runs.sum())
    bars, symbols, digits, stops, lines, capitals = (
        per_text(members[data], offsets) for members in _CLASSES
    )
    return np.stack(
        [
            np.log1p(count),
            per_text(~space, offsets) / most,
            per_text(same, bounds) / most,
            distinct / most,
            bars / most,
            symbols / most,
            digits / most,
            stops / most,
            np.minimum(count / (lines + 1), 1000),
            capitals / most,
            top / most,
        ],
        axis=1,
    )


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleModel:
    base: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The chance of good quality, as an expression over the statistics."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total = total + F.when(matches(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def matches(rule: Rule) -> Column:
    return reduce(and_, [condition.column() for condition in rule])


def tree_rules(node, path: Rule = ()) -> Iterator[Rule]:
    """The conjunction that leads to each node below the root of a fitted tree."""
    if path:
        yield path
    if node.subtreeDepth() > 0:
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        yield from tree_rules(node.leftChild(), (*path, Condition(name, False, threshold)))
        yield from tree_rules(node.rightChild(), (*path, Condition(name, True, threshold)))


def fit_rules(labelled: DataFrame) -> RuleModel:
    """Fit on all rows of the statistics with a 0/1 column ``label``."""
    labelled = labelled.where(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("double")
    )
    seen = {row.label: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(seen) < 2:
        share = min(max(seen.get(1.0, 0) / max(sum(seen.values()), 1), 0.01), 0.99) if seen else 0.5
        return RuleModel(float(np.log(share / (1 - share))), [])
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7
    ).fit(features.transform(labelled))
    # Both sides of a root's split say the same with opposite signs: one is enough.
    rules = dict.fromkeys(
        rule
        for tree in forest.trees
        for rule in tree_rules(tree._call_java("rootNode"))
        if len(rule) > 1 or rule[0].above
    )
    if not rules:
        share = seen[1.0] / sum(seen.values())
        return RuleModel(float(np.log(share / (1 - share))), [])
    flags = labelled.select(
        "label",
        *[matches(rule).cast("double").alias(f"rule_{at}") for at, rule in enumerate(rules)],
    )
    vectors = VectorAssembler(
        inputCols=[f"rule_{at}" for at in range(len(rules))], outputCol="features"
    )
    fitted = LogisticRegression(
        regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60
    ).fit(vectors.transform(flags))
    kept = [
        (rule, float(weight))
        for rule, weight in zip(rules, fitted.coefficients.toArray(), strict=True)
        if weight
    ]
    return RuleModel(float(fitted.intercept), kept)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from four of five folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    path = new_run_dir(spark, "text-statistics")
    text_statistics(docs).write.parquet(path)
    statistics = spark.read.parquet(path)
    learnt = labels.select(F.col("doc_id").cast("long"), F.col("quality").alias("label"))
    model = fit_rules(statistics.join(learnt, "doc_id").where(~held_out(5, 0)))
    score = model.score()
    return statistics.select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )

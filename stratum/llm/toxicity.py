"""Toxicity by ordinal regression on sparse text features.

Texts have severity grades 0 (clean), 1 and 2.  One weight per feature serves
all grades: the weighted sum of a text's features is compared with increasing
thresholds, and each threshold passed is one grade more.  The score is the
expected grade.

Features are words and word beginnings, so that inflected forms of an offence
count together.  Labels tell only whether a text is toxic; a toxic text is of
grade 2 if telling features occur in it more often than in the median toxic text.
The model is fitted on at most ``FIT_ROWS`` labelled texts; every text is scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.vocabularies import RecentWords
from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import read_table

#: Labelled texts that the model is fitted on, at most.
FIT_ROWS = 4000
#: Features that the model weighs, and labelled texts that must hold each.
MAX_FEATURES = 300
MIN_TEXTS = 3
PENALTY = 1e-4
STEPS = 400
LETTERS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class SeverityModel:
    """Weight of each feature and of the text's length, and the grades' thresholds."""

    weights: dict[str, float]
    length_weight: float
    thresholds: tuple[float, ...]


def features_of(word: str) -> tuple[str, ...]:
    """A lower-case word and its beginnings, marked by a leading hyphen."""
    return (word, *(f"-{word[:size]}" for size in BEGINNINGS if len(word) > size))


def feature_counts(text: str | None) -> tuple[int, Counter]:
    words = Counter(LETTERS.findall((text or "").lower()))
    features: Counter = Counter()
    for word, count in words.items():
        for feature in features_of(word):
            features[feature] += count
    return words.total(), features


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> SeverityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    Labels that are null, or that repeat an id with another verdict, are not
    used.  Without a toxic label nothing is toxic.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = (
        labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [feature_counts(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["toxic"], pa.array([length for length, _ in rows], pa.int64()),
                    pa.array([list(counts.items()) for _, counts in rows], pa.map_(pa.string(), pa.int32())),
                ],
                ["doc_id", "toxic", "length", "features"],
            )

    # The sample is at most fit_rows rows of two numbers.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
    counts = texts.mapInArrow(counted, "doc_id long, toxic int, length long, features map<string,int>").checkpoint()
    lengths = {row.doc_id: row for row in counts.select("doc_id", "toxic", "length").collect()}
    expected = sum(row.length for row in lengths.values() if row.toxic) / max(1, sum(row.length for row in lengths.values()))
    entries = counts.select("doc_id", "toxic", F.explode("features").alias("feature", "n"))
    seen, found = F.sum("n"), F.sum(F.col("n") * F.col("toxic"))
    surplus = found * F.log(found / (seen * expected)) - found + seen * expected
    telling = (
        entries.groupBy("feature").agg(F.count("*").alias("texts"), seen.alias("seen"), found.alias("found"), surplus.alias("surplus"))
        .where((F.col("texts") >= MIN_TEXTS) & (F.col("found") > F.col("seen") * expected))
        .orderBy(F.desc("surplus"), "feature").limit(MAX_FEATURES).select("feature")
    ) if expected else entries.select("feature").limit(0)
    telling = telling.checkpoint()
    features = sorted(row.feature for row in telling.collect())
    hits = entries.join(F.broadcast(telling), "feature").select("doc_id", "feature", "n").toArrow()
    return _fit_grades(lengths, features, hits)


def _fit_grades(texts: dict, features: list[str], hits: pa.Table) -> SeverityModel:
    if not features:
        return SeverityModel({}, 0.0, (math.inf, math.inf))
    order = sorted(texts, key=lambda doc: (doc is None, doc))
    row_of, column_of = {doc: i for i, doc in enumerate(order)}, {feature: i for i, feature in enumerate(features)}
    rows = np.array([row_of[doc] for doc in hits["doc_id"].to_pylist()], int)
    columns = np.array([column_of[feature] for feature in hits["feature"].to_pylist()], int)
    counts = hits["n"].to_numpy().astype(float)
    toxic = np.array([texts[doc].toxic for doc in order]) == 1
    length = np.array([max(1, texts[doc].length) for doc in order], float)
    found = np.bincount(rows, counts, len(order))
    grades = np.where(toxic, 1 + (found > np.median(found[toxic])), 0)
    values, sizes = np.log1p(counts), np.log(length)
    weights, length_weight, thresholds = ordinal_regression(rows, columns, values, sizes, grades, len(features))
    return SeverityModel(dict(zip(features, map(float, weights), strict=True)), float(length_weight), tuple(map(float, thresholds)))


def ordinal_regression(rows, columns, values, sizes, grades, n_features: int, penalty: float = PENALTY, steps: int = STEPS):
    """Weights and thresholds of a cumulative-link model by gradient steps (Adam).

    Entry ``i`` of the sparse matrix is ``values[i]`` at (``rows[i]``,
    ``columns[i]``); ``sizes`` is one more, dense feature.  The chance of a grade
    of at most ``k`` is the logistic function of ``thresholds[k]`` less the
    weighted sum.  Thresholds stay in order since each is the last plus a
    positive gap.
    """
    n, top = len(grades), int(max(2, grades.max(initial=0)))
    at = np.zeros(n_features + 1 + top)
    at[n_features + 1] = 2.0
    first, second = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        weights, length_weight, gaps = at[:n_features], at[n_features], np.exp(at[n_features + 2 :])
        thresholds = at[n_features + 1] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, values * weights[columns], n) + length_weight * sizes
        below = 1 / (1 + np.exp(-np.clip(thresholds[None, :] - score[:, None], -30, 30)))
        ends = np.column_stack([np.zeros(n), below, np.ones(n)])
        lower, upper = ends[np.arange(n), grades], ends[np.arange(n), grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        pull = 1 - lower - upper  # of the negative log likelihood, along the score
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades + 1, -upper * (1 - upper) / chance)
        np.add.at(by_threshold, grades, lower * (1 - lower) / chance)
        by_threshold = by_threshold[1 : top + 1] / n
        slope = np.concatenate([
            np.bincount(columns, values * pull[rows], n_features) / n + penalty * weights,
            [(pull * sizes).mean(), by_threshold.sum()],
            gaps * np.cumsum(by_threshold[::-1])[::-1][1:],
        ])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        at = at - 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(at[n_features + 2 :])
    return at[:n_features], at[n_features], at[n_features + 1] + np.concatenate([[0.0], np.cumsum(gaps)])


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, with ``severity`` (0 to 2) and ``toxic``.

    ``severity`` is the expected grade; a text is toxic if grade 1 or more is
    likelier than not.  A text without a telling feature, null and empty ones
    included, is not toxic.
    """
    weights, thresholds = model.weights, model.thresholds

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = RecentWords(lambda word: tuple(f for f in features_of(word) if f in weights))
        for batch in batches:
            severity, toxic = [], []
            for text in batch["text"]:
                words = LETTERS.findall((text.as_py() or "").lower())
                counts: Counter = Counter()
                for word, count in Counter(words).items():
                    for feature in telling[word]:
                        counts[feature] += count
                total = sum(weights[feature] * math.log1p(count) for feature, count in counts.items())
                total += model.length_weight * math.log(max(1, len(words)))
                chances = [1 / (1 + math.exp(min(500.0, threshold - total))) if counts else 0.0 for threshold in thresholds]
                severity.append(sum(chances))
                toxic.append(chances[0] >= 0.5)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in batch.schema.names if name != "text"), pa.array(severity, pa.float64()), pa.array(toxic)],
                [*(name for name in batch.schema.names if name != "text"), "severity", "toxic"],
            )

    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.drop("text").schema.add("severity", "double").add("toxic", "boolean")
    return rows.mapInArrow(scored, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on ``labels`` does not find toxic."""
    return score(docs, fit(docs, labels)).where("NOT toxic").select("row.*")


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, table_dir, "labels"))
    return score(docs.select("doc_id", "text"), model).select("row.doc_id", "severity", "toxic")

"""The factorisation machine against a sum over all pairs, and on labels it has not seen."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import quality_model


def test_linear_time_score_equals_the_sum_over_pairs():
    random = np.random.default_rng(2)
    machine = quality_model.FactorisationMachine(0.3, random.normal(size=50), random.normal(size=(50, 4)))
    features, values = random.permutation(50)[:12], random.normal(size=12)
    total = machine.bias + sum(machine.weights[i] * x for i, x in zip(features, values, strict=True))
    for a in range(12):
        for b in range(a):
            total += machine.factors[features[a]] @ machine.factors[features[b]] * values[a] * values[b]
    assert machine.score(features, values) == pytest.approx(1 / (1 + math.exp(-total)))


def test_pairs_are_learned():
    """Good exactly when two features occur together or not at all, which no weight per feature can tell."""
    random = np.random.default_rng(3)
    both = random.integers(0, 2, (800, 2))
    rows = [(np.flatnonzero([1, a, b]), np.ones(1 + a + b)) for a, b in both]
    good = (both[:, 0] == both[:, 1]).astype(float)
    machine = quality_model.fit_machine(rows * 8, np.tile(good, 8), 3)
    assert all((machine.score(*row) > 0.5) == bool(y) for row, y in zip(rows, good, strict=True))


def test_held_out_labels(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.1")
    scores = quality_model.document_quality_scores(spark, table_dir)
    labels = spark.read.parquet(os.path.join(table_dir, "labels.parquet")).where("quality IS NOT NULL").select("doc_id", "quality")
    found = {tuple(r)[:2]: r["count"] for r in scores.where("held_out").join(labels, "doc_id").groupBy("quality", "predicted").count().collect()}
    assert found[0, 0] / (found[0, 0] + found.get((0, 1), 0)) > 0.95
    assert found[1, 1] / (found[1, 1] + found.get((1, 0), 0)) > 0.99


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "fine words here", None), (1, "other words", 3.0), (None, None, math.nan), (3, "", 1.0), (4, "x" * 1_000_000, -2.0)],
        "doc_id long, text string, score double",
    )
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, 1), (4, 0), (None, 1), (9, None)], "doc_id long, quality int")
    machine = quality_model.fit(docs, labels, ("score",))
    rows = quality_model.score(docs, machine, ("score",)).collect()
    assert [r.doc_id for r in rows] == [1, 1, None, 3, 4]
    assert all(0 <= r.score <= 1 for r in rows)
    untaught = quality_model.fit(docs, labels.limit(0))
    assert {r.score for r in quality_model.score(docs, untaught).collect()} == {0.5}
    assert quality_model.score(docs.limit(0).withColumn("row", F.lit(1)), machine, ("score",)).count() == 0

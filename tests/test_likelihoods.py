"""Likelihoods per feature against direct sums, the kernel search, and the study of combined groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.operators.likelihoods import KernelDensity, Normal
from stratum.plans import modelling


def test_kernel_density_equals_the_sum_over_all_values(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=2000), rng.exponential(2, 500), [0.0] * 100, [30.0]])
    rows = spark.createDataFrame([(1, float(x)) for x in values], "label int, x double")
    at = np.concatenate([np.linspace(-12, 45, 500), values[:50], [200.0]])
    for width in (1.0, 0.3):
        density = KernelDensity(width)
        found = density.log_density(density.fit(rows)[1], at)
        with np.errstate(divide="ignore"):
            expected = np.log(np.exp(-(((at[:, None] - values) / width) ** 2) / 2).sum(1) / (len(values) * width * np.sqrt(2 * np.pi)))
        assert np.isneginf(found[-1]) and np.isneginf(expected[-1])
        near = expected > -300
        assert near.sum() > 200 and np.allclose(found[near], expected[near], atol=1e-8)


def _chances(scored):
    return {r.policy_id: (r.prob_1, r.prediction) for r in scored.collect()}


def test_one_law_for_all_features_gives_the_known_models(spark, small_dir):
    normal = _chances(modelling.naive_bayes_by_feature(spark, small_dir, [Normal()] * 4))
    known = _chances(modelling.naive_bayes_predict(spark, small_dir))
    assert normal.keys() == known.keys()
    assert all(normal[i] == (pytest.approx(known[i][0], abs=1e-9), known[i][1]) for i in known)
    mixed = modelling.naive_bayes_by_feature(spark, small_dir)
    assert mixed.where((F.col("prob_1") > 0.5) != (F.col("prediction") == 1)).isEmpty()
    assert mixed.where("label = prediction").count() > 0.85 * mixed.count()
    with pytest.raises(ValueError):
        modelling.naive_bayes_by_feature(spark, small_dir, [Normal()] * 3)


def test_kernel_search_is_refitted_and_stored(spark, small_dir, tmp_path):
    found = {r.kernel: r for r in modelling.run_svm_kernel_search(spark, small_dir, str(tmp_path)).collect()}
    assert sorted(found) == sorted(["linear", "rbf", "poly", "sigmoid"]) and found["linear"].mean_accuracy >= 0.9
    best = [r for r in found.values() if r.best]
    assert len(best) == 1 and best[0].mean_accuracy == max(r.mean_accuracy for r in found.values())
    scored = spark.read.parquet(str(tmp_path / "predictions"))
    assert scored.where("label = prediction").count() >= 0.9 * scored.count()
    assert scored.count() == modelling.model_rows(spark, small_dir).where("split = 'test'").count()
    assert spark.read.parquet(str(tmp_path / "confusion_matrix")).agg(F.sum("n")).first()[0] == scored.count()
    assert spark.read.parquet(str(tmp_path / "classification_report")).count() == 5

"""Models and clusterings whose cost must not grow with rounds or pairs that are moved between tasks."""

import numpy as np
import pytest

from stratum.operators import models


@pytest.fixture(scope="module")
def two_groups(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(v) for v in rng.normal(i % 2, 0.7, 3) * [1, 100, 0.01]], i % 2) for i in range(900)]
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def test_support_vector_classifier_takes_few_passes_to_the_lowest_hinge_loss(spark):
    rng = np.random.default_rng(4)
    label = (np.arange(1500) % 5 == 0).astype(int)
    x = 1e6 + rng.normal(2.0 * label, 1.0)
    rows = spark.createDataFrame([(i, [float(v), 7.0], int(y)) for i, (v, y) in enumerate(zip(x, label))], "id long, features array<double>, label int")
    spark.sparkContext.setJobGroup("svm", "support vector classifier")
    found = models.linear_svm(rows, rows, "id").orderBy("id").toPandas()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("svm")
    spark.sparkContext.setJobGroup("other", "other tests")
    assert len(jobs) < 100

    def loss(slope, at):
        return slope ** 2 / 2 / len(x) + np.maximum(0, 1 - np.where(label == 1, 1, -1) * (slope * z + at)).mean()
    z = (x - x.mean()) / x.std()
    lowest = min(loss(slope, at) for slope in np.arange(0, 4, 0.02) for at in np.arange(-4, 1, 0.02))
    slope, at = np.polyfit(z, found["margin"], 1)
    assert loss(slope, at) <= 1.01 * lowest
    assert (found["prediction"] == (found["margin"] > 0)).all()

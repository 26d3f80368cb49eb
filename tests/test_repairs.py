"""Loads run twice, splits of the same table, and groups too small to test."""

import pytest
from pyspark.sql import functions as F

from stratum.operators import clean
from stratum.operators.dbscan import dbscan


def test_samples_do_not_depend_on_the_split(spark):
    rows = spark.range(500).select((F.col("id") % 97).alias("a"), (F.col("id") % 5).cast("double").alias("b"))
    one, many = rows.coalesce(1), rows.repartition(7)
    for draw in (lambda df: clean.sample_exact(df, 40), clean.train_test_split, lambda df: clean.bootstrap_means(df, "a", reps=20)):
        assert sorted(draw(one).collect()) == sorted(draw(many).collect())


def test_chain_is_one_density_cluster(spark):
    rows = spark.createDataFrame([(i, [i * 0.5]) for i in range(130)], "id long, features array<double>")
    assert {r.cluster for r in dbscan(rows, "id", 0.6, 2).collect()} == {0}

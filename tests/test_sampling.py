"""Sampling jobs: exact sizes, whole input rows, reproducibility and error bounds."""

import math
from collections import Counter

from stratum.plans import insurance as q


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_sample_exact(spark, odd_dir):
    table = q._records(spark, odd_dir)
    everything = _rows(table)
    a = q.sample_exact(spark, odd_dir)
    got = _rows(a)
    assert sum(got.values()) == min(140, sum(everything.values()))
    assert all(everything[r] >= n for r, n in got.items())
    assert got == _rows(q.sample_exact(spark, odd_dir))


def test_train_test_split(spark, odd_dir):
    out = q.train_test_split(spark, odd_dir)
    n = q._records(spark, odd_dir).count()
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts.get("test", 0) == math.ceil(0.2 * n)
    assert sum(counts.values()) == n
    again = q.train_test_split(spark, odd_dir)
    assert _rows(out) == _rows(again)


def test_bootstrap_bounds(spark, small_dir):
    r = q.bootstrap_means(spark, small_dir).first()
    stats = q._records(spark, small_dir).selectExpr("avg(charges) m", "stddev_pop(charges) s").first()
    assert r["reps"] == 300 and r["size"] == 12
    assert abs(r["mean_of_means"] - stats["m"]) <= 4 * stats["s"] / math.sqrt(3600)
    assert abs(r["std_of_means"] - stats["s"] / math.sqrt(12)) <= 0.25 * stats["s"] / math.sqrt(12)
    assert q.bootstrap_means(spark, small_dir).first() == r

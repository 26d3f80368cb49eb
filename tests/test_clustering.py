"""Clustering checked against brute force in NumPy on the small table set."""

import numpy as np
import pytest
from stratum.operators.dbscan import dbscan


def _dist(x):
    d = np.zeros((len(x), len(x)))
    for j in range(x.shape[1]):
        diff = x[:, j][:, None] - x[:, j][None, :]
        d += diff * diff
    return np.sqrt(d)


def _kmeanspp_best(x, k, starts=10):
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(starts):
        c = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d2 = np.min([((x - ci) ** 2).sum(1) for ci in c], axis=0)
            c.append(x[rng.choice(len(x), p=d2 / d2.sum())])
        c = np.array(c)
        for _ in range(300):
            lab = np.argmin([((x - ci) ** 2).sum(1) for ci in c], axis=0)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, sum(((x[lab == j] - c[j]) ** 2).sum() for j in range(k)))
    return best


def _silhouette(d, lab):
    s = []
    for i in range(len(lab)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in np.unique(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def _dbscan(ids, x, eps, min_samples):
    """Cluster and whether it is core, by id."""
    within = _dist(x) <= eps
    core = within.sum(1) >= min_samples
    label = np.full(len(ids), -1, dtype=np.int64)
    seen = np.zeros(len(ids), bool)
    for s in np.where(core)[0]:
        if seen[s]:
            continue
        comp, stack = [], [s]
        seen[s] = True
        while stack:
            i = stack.pop()
            comp.append(i)
            for j in np.where(within[i] & core & ~seen)[0]:
                seen[j] = True
                stack.append(j)
        label[comp] = ids[comp].min()
    for i in np.where(~core)[0]:
        near = within[i] & core
        if near.any():
            label[i] = label[near].min()
    return {int(i): (int(c), bool(k)) for i, c, k in zip(ids, label, core)}


@pytest.mark.parametrize("gap", [0.9, 1.1], ids=["touching", "apart"])
def test_dbscan_on_full_cells_near_the_radius(spark, gap):
    """Two dense squares about one radius apart, some copies of a row, scattered rows between and beyond."""
    random = np.random.default_rng(3)
    left, right = random.uniform(0, 2, (400, 2)), random.uniform(0, 2, (400, 2)) + [2 + gap, 0]
    x = np.concatenate([left, right, np.repeat([[20.0, 20.0]], 30, 0), random.uniform(-8, 16, (80, 2))])
    ids = random.permutation(len(x)) - 5
    rows = spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in zip(ids, x)] + [(5000, [None, 1.0])],
                                 "id long, features array<double>")
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in dbscan(rows, "id", 1.0, 6).collect()}
    assert got == _dbscan(ids, x, 1.0, 6) | {5000: (-1, False)}
    assert dbscan(rows.limit(0), "id").collect() == []

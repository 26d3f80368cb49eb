"""Gaussian kernel density on a grid.

Each partition adds up its own contribution to every grid point with NumPy
(a points x batch matrix at a time), so only ``points`` partial sums per
partition cross the shuffle, however many rows there are and however they
are skewed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import present
from .clean import with_stats

_PARTIAL_SCHEMA = "point int, partial double"


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    acc = None
    for pdf in batches:
        if pdf.empty:
            continue
        lo, hi, h, points = pdf["_lo"].iat[0], pdf["_hi"].iat[0], pdf["_h"].iat[0], int(pdf["_points"].iat[0])
        grid = lo + (hi - lo) * np.arange(points) / (points - 1)
        grid[-1] = hi
        if acc is None:
            acc = np.zeros(points)
        values = pdf["_x"].to_numpy(dtype=float)
        for start in range(0, len(values), 4096):
            chunk = values[start:start + 4096]
            u = (grid[:, None] - chunk[None, :]) / h
            acc += np.exp(-0.5 * u * u).sum(axis=1)
    if acc is not None:
        yield pd.DataFrame({"point": np.arange(1, len(acc) + 1, dtype=np.int32), "partial": acc})


def kde_on_grid(df: DataFrame, col: str, points: int = 1000, bandwidth: float | None = None) -> DataFrame:
    """Density at ``points`` evenly spaced values from min to max (inclusive).

    The bandwidth defaults to Scott's rule, ``s * n ** (-1/5)`` with the
    sample deviation ``s``.  Output: point (1-based), x, density, bandwidth.
    """
    data = df.where(present(col)).select(F.col(col).cast("double").alias("_x"))
    h = F.lit(float(bandwidth)) if bandwidth else F.stddev_samp("_x") * F.pow(F.count(F.lit(1)), F.lit(-0.2))
    stats = data.agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
                     h.alias("_h")).withColumn("_points", F.lit(points))
    partial = with_stats(data, stats).mapInPandas(_partial_sums, _PARTIAL_SCHEMA)
    sums = partial.groupBy("point").agg(F.sum("partial").alias("_sum"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = F.when(F.col("point") == points, F.col("_hi")).otherwise(
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("point") - 1) / float(points - 1))
    density = F.coalesce(F.col("_sum"), F.lit(0.0)) / math.sqrt(2 * math.pi) / (F.col("_n") * F.col("_h"))
    return grid.join(sums, "point", "left").select(F.col("point").cast("int"), x.alias("x"), density.alias("density"),
                                                   F.col("_h").alias("bandwidth"))

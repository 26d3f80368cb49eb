"""Likelihoods for naive Bayes: how likely a value of a feature is within a class.

A likelihood has two methods.  ``fit`` reduces the training values to parameters per
class with one aggregation, and ``log_density`` evaluates them on a batch of values.
Any object with these two can stand for a feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)


class Likelihood(Protocol):
    def fit(self, values: DataFrame) -> dict[int, object]:
        """Parameters of each class from ``values`` (label, x)."""

    def log_density(self, parameters: object, x: np.ndarray) -> np.ndarray:
        """Log density of every value in one class; minus infinity where it is zero."""


@dataclass(frozen=True)
class Normal:
    """A normal distribution with the class's mean and population deviation."""

    def fit(self, values: DataFrame) -> dict[int, object]:
        rows = values.groupBy("label").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std")).collect()
        return {row.label: (row["mean"], row["std"]) for row in rows}

    def log_density(self, parameters: object, x: np.ndarray) -> np.ndarray:
        mean, std = parameters
        if std == 0:  # all values of the class are equal
            return np.where(x == mean, 0.0, -np.inf)
        return -math.log(std) - LOG_SQRT_2PI - ((x - mean) / std) ** 2 / 2


@dataclass(frozen=True)
class KernelDensity:
    """The mean of normal curves around all values of the class, without comparing values in pairs.

    Values are put into cells an eighth of a bandwidth wide.  A cell keeps its sums of
    powers of the distance from its middle, from which the curves of its values add up
    as a Hermite series, to about the precision of doubles.  On standardised values
    few cells are far out, so their number grows with the cube root of the rows at most.
    """

    bandwidth: float = 1.0

    CELL = 1 / 8
    TERMS = 18

    def fit(self, values: DataFrame) -> dict[int, object]:
        scaled = F.col("x") / self.bandwidth
        cells = values.select("label", scaled.alias("x"), F.round(scaled / self.CELL).alias("cell"))
        off = F.col("x") - F.col("cell") * self.CELL
        powers = [F.sum(F.pow(off, F.lit(k)) / math.factorial(k)).alias(f"p{k}") for k in range(self.TERMS)]
        fitted: dict[int, list] = {}
        for label, cell, *sums in cells.groupBy("label", "cell").agg(*powers).collect():
            fitted.setdefault(label, []).append((cell * self.CELL, *sums))
        return {label: np.array(sorted(rows)) for label, rows in fitted.items()}

    def log_density(self, parameters: object, x: np.ndarray) -> np.ndarray:
        middles, sums = parameters[:, 0], parameters[:, 1:]
        total = np.empty(len(x))
        for start in range(0, len(x), 1024):
            away = x[start : start + 1024, None] / self.bandwidth - middles[None, :]
            before, now = np.zeros_like(away), np.ones_like(away)
            series = now * sums[:, 0]
            for k in range(1, self.TERMS):  # Hermite polynomials by their recursion
                before, now = now, away * now - (k - 1) * before
                series += now * sums[:, k]
            total[start : start + 1024] = (np.exp(-(away**2) / 2) * series).sum(1)
        with np.errstate(divide="ignore"):
            return np.log(np.maximum(total, 0) / (sums[:, 0].sum() * self.bandwidth)) - LOG_SQRT_2PI


def naive_bayes_by_feature(train: DataFrame, test: DataFrame, id_col: str, likelihoods: Sequence[Likelihood]) -> DataFrame:
    """Naive Bayes for classes 0 and 1 with a likelihood of its own for each feature.

    Features are standardised by the training rows; one that does not vary there says
    nothing.  ``prob_1`` is NULL where both classes have density zero, and the
    prediction is then 0.
    """
    width = train.select(F.max(F.size("features"))).first()[0]
    if width is not None and len(likelihoods) != width:
        raise ValueError(f"{width} features need as many likelihoods, not {len(likelihoods)}")
    columns = range(len(likelihoods))
    moments = train.agg(*(f(F.col("features")[i]) for i in columns for f in (F.avg, F.stddev_pop))).first()
    means, stds = moments[::2], moments[1::2]
    counts = {row.label: row["count"] for row in train.groupBy("label").count().collect()}
    varying = [i for i in columns if stds[i]]
    fitted = {i: likelihoods[i].fit(train.select("label", ((F.col("features")[i] - means[i]) / stds[i]).alias("x"))) for i in varying}

    @F.pandas_udf("double")
    def chance(features: pd.Series) -> pd.Series:
        rows = np.array(features.tolist(), float).reshape(-1, len(likelihoods))
        scores = np.full((2, len(rows)), -np.inf)
        for label in counts:
            scores[label] = math.log(counts[label] / sum(counts.values()))
            for i in varying:
                scores[label] += likelihoods[i].log_density(fitted[i][label], (rows[:, i] - means[i]) / stds[i])
        top = scores.max(0)
        odds = np.exp(scores - np.where(np.isfinite(top), top, 0))
        with np.errstate(invalid="ignore"):
            return pd.Series(odds[1] / odds.sum(0))

    scored = test.select(id_col, "label", F.nanvl(chance("features"), F.lit(None)).alias("prob_1"))
    return scored.withColumn("prediction", F.when(F.col("prob_1") > 0.5, 1).otherwise(0).cast("int"))

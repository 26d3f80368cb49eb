"""Document quality by a factorisation machine.

A text is described by its hashed words, by structure statistics such as the
share of capitals or repeated lines, and by metadata columns.  The score adds a
weight per feature and an interaction per pair of features: the product of two
short factor vectors, so that pairs never seen together still get a sensible
weight.  The sum over all pairs equals half the difference between the square of
the sum and the sum of squares, factor by factor, so scoring takes time in
proportion to the number of features, not of pairs.

The machine is fitted on at most ``FIT_ROWS`` labelled texts; every text is scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import stored
from stratum.sources.tables import read_table

#: Labelled texts that the machine is fitted on, at most.
FIT_ROWS = 4000
#: Buckets of hashed words; steps of each statistic or metadata column.
WORD_BUCKETS = 1 << 14
STEPS = 20
FACTORS = 4
PENALTY = 1e-4
EPOCHS, BATCH_ROWS, RATE = 12, 64, 0.02
#: Texts that score at least this are good: a good text lost costs more than a bad one kept.
MIN_SCORE = 0.3
#: Bytes whose shares describe a text.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{|}~", b"!\"'(),-.:;?", b"\n")
N_STATISTICS = len(BYTE_KINDS) + 5

_KIND_OF_BYTE = np.zeros((256, len(BYTE_KINDS)))
for _i, _kind in enumerate(BYTE_KINDS):
    _KIND_OF_BYTE[list(_kind), _i] = 1


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, one weight per feature and one row of factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray, values: np.ndarray) -> float:
        """Chance that a text with these features is good."""
        factors = self.factors[features] * values[:, None]
        pairs = (factors.sum(0) ** 2).sum() - (factors**2).sum()
        total = self.bias + values @ self.weights[features] + pairs / 2
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def _step(number: float) -> int:
    return min(STEPS - 1, round(2 * math.log2(1 + max(0.0, number))))


def describe(text: str, metadata: tuple[object, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text, and the value of each: words share a unit length, statistics and metadata are 1.

    Metadata numbers fall into steps of their magnitude, other values are hashed
    like words, and a missing one has a step of its own.
    """
    content = text.encode(errors="replace")
    words, lines = content.split(), content.split(b"\n")
    kinds = np.bincount(np.frombuffer(content, np.uint8), minlength=256) @ _KIND_OF_BYTE
    distinct = set(words)
    statistics = [
        *(512 * kinds / max(1, len(content))), math.sqrt(len(words)), len(content) / max(1, len(words)),
        512 * len(distinct) / max(1, len(words)), 512 * (1 - len(set(lines)) / len(lines)), 8 * max(map(len, distinct), default=0) / 30,
    ]
    steps = list(map(_step, statistics))
    hashed = sorted({crc32(word) % WORD_BUCKETS for word in distinct})
    for value in metadata:
        numeric = isinstance(value, int | float) and math.isfinite(value)
        steps.append(_step(math.sqrt(abs(value))) if numeric else STEPS - 1 if value is None else crc32(str(value).encode()) % (STEPS - 1))
    offsets = WORD_BUCKETS + STEPS * np.arange(len(steps))
    values = np.ones(len(hashed) + len(steps))
    values[: len(hashed)] /= math.sqrt(max(1, len(hashed)))
    return np.concatenate([np.array(hashed, np.int64), offsets + steps]), values


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, n_features: int) -> FactorisationMachine:
    """Minimise the logistic loss over described texts by gradient steps (Adam) on small batches."""
    random = np.random.default_rng(1)
    at = np.concatenate([np.zeros((n_features, 1)), random.normal(0, 0.05, (n_features, FACTORS))], axis=1)
    bias = math.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    first, second, turn = np.zeros_like(at), np.zeros_like(at), 0
    batches = max(1, len(rows) // BATCH_ROWS)
    for _ in range(EPOCHS):
        for chosen in np.array_split(random.permutation(len(rows)), batches):
            turn += 1
            features, values = (np.concatenate(parts) for parts in zip(*(rows[i] for i in chosen), strict=True))
            sizes = np.array([len(rows[i][0]) for i in chosen])
            starts, of_row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(chosen)), sizes)
            entries = at[features] * values[:, None]
            sums = np.add.reduceat(entries, starts)
            pairs = (sums[:, 1:] ** 2 - np.add.reduceat(entries[:, 1:] ** 2, starts)).sum(1)
            error = 1 / (1 + np.exp(-np.clip(bias + sums[:, 0] + pairs / 2, -30, 30))) - good[chosen]
            pull = (error[of_row] * values)[:, None] * np.column_stack([np.ones(len(values)), sums[of_row, 1:] - entries[:, 1:]])
            slope = np.column_stack([np.bincount(features, column, n_features) for column in pull.T]) / len(chosen) + PENALTY * at
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            at -= RATE * first / (1 - 0.9**turn) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
            bias -= RATE * error.mean()
    return FactorisationMachine(float(bias), at[:, 0].astype(np.float32), at[:, 1:].astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), fit_rows: int = FIT_ROWS) -> FactorisationMachine:
    """Fit on ``docs`` (doc_id, text and the metadata columns) with ``labels`` (doc_id, quality 0/1).

    Labels that are null, or that repeat an id with another verdict, are not used.
    Of rows that repeat an id one is used.  Without labels every score is one half.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
        .where("good = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).select("doc_id", F.col("good").cast("int"))
    )
    row = F.struct(F.coalesce("text", F.lit("")).alias("text"), *(F.col(name).alias(f"_{i}") for i, name in enumerate(metadata)))
    # The sample is at most fit_rows rows of two numbers.
    texts = docs.select("doc_id", row.alias("row")).join(F.broadcast(sample), "doc_id").groupBy("doc_id", "good").agg(F.min("row").alias("row"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(text, tuple(others)) for text, *others in (row.values() for row in batch["row"].to_pylist())]
            columns = [pa.array([part.tolist() for part in parts], pa.list_(kind)) for parts, kind in zip(zip(*rows, strict=True), (pa.int32(), pa.float64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["good"], *columns], ["doc_id", "good", "features", "values"])

    found = texts.mapInArrow(described, "doc_id long, good int, features array<int>, values array<double>")
    rows = sorted(stored(found).toArrow().to_pylist(), key=lambda row: row["doc_id"])
    n_features = WORD_BUCKETS + STEPS * (N_STATISTICS + len(metadata))
    if not rows:
        return FactorisationMachine(0.0, np.zeros(n_features), np.zeros((n_features, FACTORS)))
    good = np.array([row["good"] for row in rows], float)
    return fit_machine([(np.array(row["features"]), np.array(row["values"])) for row in rows], good, n_features)


def score(docs: DataFrame, machine: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    A null text counts as empty, which has a score like any other; null and
    repeated ids each keep their row.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = zip(*(batch[f"_{i}"].to_pylist() for i in range(len(metadata))), strict=True) if metadata else [()] * len(batch)
            scores = [machine.score(*describe(text.as_py(), other)) for text, other in zip(batch["text"], others, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    text = F.coalesce("text", F.lit("")).alias("text")
    rows = docs.select(F.col("doc_id").cast("long"), text, *(F.col(name).alias(f"_{i}") for i, name in enumerate(metadata)))
    return rows.mapInArrow(scored, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score of every document by a machine that never sees the labels of a fifth of them, which are marked."""
    docs, labels, metadata = read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"), ("n_chars",)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = fit(docs, labels.where(~held_out), metadata)
    return score(docs, machine, metadata).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )

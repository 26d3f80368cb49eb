"""Passages that repeat themselves with a fixed period, found and collapsed.

Generated and scraped texts often get stuck: a phrase, line or menu follows
itself many times over.  Such a run is a longest stretch of words in which words
one period apart are equal.

A dictionary of basic factors names all stretches whose length is a power of two
so that equal stretches share a name; the names of one length are ranked pairs of
names of half that length.  Where a stretch occurs again within twice its length,
the distance is proposed as a period.  In a run of three periods or more, one
stretch between half a period and a period long occurs only once per period, so
every run is proposed.  The names also tell how far each proposal extends, in
logarithmic steps, and proposals of the same run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3

RUNS = "array<struct<start:long,length:long,period:long>>"


def _extend(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words from each pair of places on are equal, forwards (step 1) or backwards (-1)."""
    length = np.zeros(len(left), np.int64)
    for level in reversed(range(len(names))):
        size, last = 1 << level, len(names[level]) - 1
        while True:  # only the longest stretches can match more than once
            at, other = (place + (length if step > 0 else -length - size) for place in (left, right))
            more = (at >= 0) & (other <= last)
            more[more] = names[level][at[more]] == names[level][other[more]]
            length[more] += size
            if level + 1 < len(names) or not more.any():
                break
    return length


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words`` (numbers that stand for words), by start and period.

    A run has at least ``min_words`` words and ``min_periods`` (3 or more) times
    its smallest period.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not all proposed")
    n = len(words)
    if n < max(min_words, min_periods):
        return []
    names: list[np.ndarray] = []
    proposed = []
    codes, size = np.asarray(words, np.int64), 1
    while size <= n // min_periods:
        order = np.argsort(codes, kind="stable")
        ranked = codes[order]
        new = ranked[1:] != ranked[:-1]
        if new.all():
            break  # nothing occurs twice, so nothing longer does
        name = np.empty(len(codes), np.int32)
        name[order] = np.concatenate([[0], np.cumsum(new)])
        names.append(name)
        gaps = order[1:] - order[:-1]
        near = ~new & (gaps >= size) & (gaps < 2 * size)
        if near.any():
            period_at = np.zeros(len(codes), np.int64)
            period_at[order[:-1][near]] = gaps[near]
            starts = np.flatnonzero((period_at > 0) & (period_at != np.concatenate([[0], period_at[:-1]])))
            proposed.append((starts, period_at[starts]))
        codes = name[:-size].astype(np.int64) * len(name) + name[size:]
        size *= 2
    if not proposed:
        return []
    at, period = map(np.concatenate, zip(*proposed, strict=True))
    start = at - _extend(names, at, at + period, -1)
    end = at + period + _extend(names, at, at + period, 1)
    long = end - start >= np.maximum(min_words, min_periods * period)
    smallest: dict[tuple[int, int], int] = {}
    for first, last, step in zip(start[long].tolist(), end[long].tolist(), period[long].tolist(), strict=True):
        smallest[first, last] = min(step, smallest.get((first, last), step))
    return sorted((first, last - first, step) for (first, last), step in smallest.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that any run repeats after its first period."""
    if runs:
        repeats = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            repeats[start + period] += 1
            repeats[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeats)[:-1] == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed`` text of every row.

    Words are what ASCII white space separates.  A null text has no words; null
    and repeated ids each keep their row; other columns are ignored.  Texts stay
    in the task that reads them.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                numbers = {word: i for i, word in enumerate(words)}
                of_text = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_words, min_periods)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in of_text])
                texts.append(collapse(words, of_text))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, f"doc_id long, runs {RUNS}, collapsed string")


def summarise(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods (the first of equals), and digests of runs and text."""
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

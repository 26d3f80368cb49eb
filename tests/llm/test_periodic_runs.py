"""Periodic runs against a search that tries every start and period."""

import random

import numpy as np
import pytest

from stratum.llm import periodic_runs


def _by_trying_all(words, min_words, min_periods):
    runs = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_periods * period):
                runs.setdefault((start, end), period)
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_the_full_search(letters):
    rng = random.Random(letters)
    found = 0
    for _ in range(1500):
        words = [rng.randrange(letters) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:  # let a stretch of it repeat
            at, period = rng.randrange(len(words)), rng.randrange(1, 15)
            words += (words[at : at + period] * 9)[: rng.randrange(3 * period, 5 * period)] + words[:at]
        expected = _by_trying_all(words, 6, 3)
        assert periodic_runs.find_runs(np.array(words, int), 6, 3) == expected, words
        found += len(expected)
    assert found > 500


def test_long_run_and_limits():
    words = np.arange(200_000) % 7919
    assert periodic_runs.find_runs(words) == [(0, 200_000, 7919)]
    assert periodic_runs.find_runs(np.zeros(23, int)) == []
    assert periodic_runs.find_runs(np.zeros(24, int)) == [(0, 24, 1)]
    with pytest.raises(ValueError):
        periodic_runs.find_runs(words, min_periods=2)


def test_documents_are_collapsed(spark):
    stuck = "before " + "one two three\n" * 10 + "one after"
    docs = spark.createDataFrame(
        [(1, stuck, "x"), (2, None, "x"), (None, " \t ", "x"), (4, "plain text here", None), (4, "", None)],
        "doc_id long, text string, runs string",
    )
    rows = periodic_runs.collapse_runs(docs).collect()
    assert [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in rows] == [
        (1, [(1, 31, 3)], "before one two three after"), (2, [], ""), (None, [], ""), (4, [], "plain text here"), (4, [], ""),
    ]
    first, second, *_ = periodic_runs.summarise(periodic_runs.collapse_runs(docs)).collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 31, 3, 10333)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0

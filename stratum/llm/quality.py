"""Document quality by weak supervision.

Each rule looks at one measure of a text and votes good (1), bad (-1) or
abstains (0).  No rule decides alone: expectation-maximisation estimates from
the agreement of the votes how far each rule can be trusted, and a document's
posterior probability of being good decides.  Every step is a DataFrame
expression; the estimation itself runs on the counts of distinct vote patterns,
of which there are at most ``3 ** number of rules`` however many documents vote.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SPACES = SPACE + "+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window; a window found twice marks its words as repeated.
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Share of all texts expected to be bad in any one way, and the weight of this
#: expectation against that of all documents.
EXPECTED_BAD, BAD_WEIGHT = 0.04, 50.0
#: Share of good texts that a rule is expected to fail; weighs as much as all documents.
EXPECTED_FALSE_ALARMS = 0.001
#: Share of texts bad in one way that another rule is expected to fail too, and its weight.
EXPECTED_ALSO, ALSO_WEIGHT = 0.1, 0.01
#: Documents at or above this posterior probability are kept.
MIN_POSTERIOR = 0.5


def _windows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``windows``: a hash of each run of five words of ``word_hashes``."""

    def joined(left: str, right: str, shift: int) -> Column:
        shifted = F.slice(right, F.lit(shift + 1), F.greatest(F.size(right) - shift, F.lit(0)))
        return F.zip_with(left, shifted, lambda a, b: F.xxhash64(a, b))

    return (
        docs.withColumn("pairs", joined("word_hashes", "word_hashes", 1))
        .withColumn("fours", joined("pairs", "pairs", 2))
        .withColumn("fives", joined("fours", "word_hashes", 4))
        .withColumn("windows", F.when(
            F.size("word_hashes") >= REPEAT_WINDOW,
            F.slice("fives", F.lit(1), F.size("word_hashes") - (REPEAT_WINDOW - 1)),
        ).otherwise(F.array().cast("array<long>")))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` in the struct ``row``, with the measures (long) of its text.

    A null text has no words.  Words and their windows are compared by 64-bit
    hashes within one text.  A word counts as repeated if a window that holds it
    occurs at least twice: the windows are sorted by hash, equal neighbours give
    the positions, and each position adds the words that the next one leaves.
    """
    text = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", SPACES), "")).withColumns({
        "word_hashes": F.transform("words", lambda word: F.xxhash64(word)),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
    })
    placed = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
    )

    def like(other: Column, x: Column) -> Column:
        return F.coalesce(other["window"] == x["window"], F.lit(False))

    repeated = F.filter("placed", lambda x, i: like(F.get("placed", i - 1), x) | like(F.get("placed", i + 1), x))
    covered = F.transform(
        "starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))
    )
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length("text") - F.regexp_count("text", F.lit(SPACE)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)),
        "n_distinct_words": F.size(F.array_distinct("word_hashes")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    return (
        _windows(words).withColumn("placed", placed).withColumn("repeated", repeated)
        .withColumn("starts", F.sort_array(F.transform("repeated", lambda x: x["at"])))
        .select("row", *(value.cast("long").alias(name) for name, value in measures.items()))
    )


def rules() -> dict[str, Column]:
    """Votes on the measures: 1 good, -1 bad, 0 no opinion."""

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, capitals = F.col("n_symbols") / chars, F.col("n_capitals") / chars
    repeated, varied, length = F.col("n_repeat_words") / words, F.col("n_distinct_words") / F.sqrt(2 * words), chars / words
    return {
        "symbols": vote(symbols > 0.05, symbols < 0.01),
        "capitals": vote(capitals > 0.3, capitals < 0.1),
        "repetition": vote(repeated > 0.2, repeated < 0.05),
        "same_lines": vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), F.col("n_dup_lines") == 0),
        "variety": vote((F.col("n_words") >= 50) & (varied < 2), varied > 3.5),
        "word_length": vote((length < 2) | (length > 25), (length > 3) & (length < 12)),
        "length": vote(F.col("n_words") < MIN_WORDS, F.col("n_words") >= 50),
    }


@dataclass(frozen=True)
class Accuracies:
    """What the agreement of the votes tells about rules and texts.

    ``bad`` is the share of all texts that are bad in the way each rule looks for,
    ``false_alarms`` the share of good texts that each rule votes bad, and
    ``also_failed[way][rule]`` that share of the texts which are bad in another way.
    """

    bad: list[float]
    false_alarms: list[float]
    also_failed: list[list[float]]


def estimate(patterns: list[tuple[tuple[int, ...], int]], turns: int = 100) -> Accuracies:
    """Estimate the rules' accuracies by expectation-maximisation.

    ``patterns`` are vote patterns with the number of documents that have them.
    Bad texts are bad in different ways: the rule that looks for a text's way never
    votes good on it, and others may fail it too.  A good text that fails a rule is a false alarm.
    Each turn judges the patterns by the accuracies so far, and these by the
    judged patterns.

    Where a rule fails texts that all others find good, votes alone cannot tell
    bad texts from false alarms.  There the expectation decides that few texts are
    bad in any one way: it weighs ``BAD_WEIGHT`` times as much as all documents, so
    a rule that fails a much larger share than ``EXPECTED_BAD`` is taken to be wrong.
    """
    total, n = sum(count for _, count in patterns), range(len(patterns[0][0]) if patterns else 0)
    found = Accuracies([EXPECTED_BAD for _ in n], [EXPECTED_FALSE_ALARMS for _ in n], [[EXPECTED_ALSO for _ in n] for _ in n])
    for _ in range(turns if total else 0):
        ways = [[count / total * way for way in bad_in_ways(pattern, found)] for pattern, count in patterns]
        good = [count / total - sum(of_pattern) for (_, count), of_pattern in zip(patterns, ways, strict=True)]

        def failed(rule: int, texts: list[float], expected: float, weight: float) -> float:
            """Share of ``texts`` (a weight per pattern) that a rule votes bad, of those on which it votes."""
            voted = sum(share for (pattern, _), share in zip(patterns, texts, strict=True) if pattern[rule])
            bad = sum(share for (pattern, _), share in zip(patterns, texts, strict=True) if pattern[rule] < 0)
            return (bad + weight * expected) / (voted + weight)

        of_ways = [list(of_way) for of_way in zip(*ways, strict=True)]
        found = Accuracies(
            [(sum(of_way) + BAD_WEIGHT * EXPECTED_BAD) / (1 + BAD_WEIGHT) for of_way in of_ways],
            [failed(rule, good, EXPECTED_FALSE_ALARMS, 1) for rule in n],
            [[failed(rule, of_way, EXPECTED_ALSO, ALSO_WEIGHT) for rule in n] for of_way in of_ways],
        )
    return found


def bad_in_ways(votes: tuple[int, ...], found: Accuracies) -> list[float]:
    """Posterior probability that a text with these votes is bad in each way."""

    def likelihood(failed: Sequence[float], but: int | None = None) -> float:
        chances = (1 - bad if vote > 0 else bad if vote < 0 else 1.0 for vote, bad in zip(votes, failed, strict=True))
        return math.prod(chance for rule, chance in enumerate(chances) if rule != but)

    as_good = (1 - sum(found.bad)) * likelihood(found.false_alarms)
    ways = [
        share * likelihood(also, way) if votes[way] <= 0 else 0.0 for way, (share, also) in enumerate(zip(found.bad, found.also_failed, strict=True))
    ]
    return [way / (as_good + sum(ways)) for way in ways]


def judged(measured: DataFrame) -> DataFrame:
    """``measured`` with ``posterior``, the probability of being good by the votes of all its texts.

    A vote pattern is a number with a digit per rule, which finds the pattern's
    posterior in an array of ``3 ** number of rules``.
    """
    votes = rules()
    patterns = measured.select(*(vote.alias(name) for name, vote in votes.items())).groupBy(*votes).count().collect()
    found = estimate([(tuple(row[name] for name in votes), row["count"]) for row in patterns])
    if not patterns:
        return measured.withColumn("posterior", F.lit(1.0))
    posteriors = [1 - sum(bad_in_ways(pattern, found)) for pattern in itertools.product((-1, 0, 1), repeat=len(votes))]
    number = F.lit(0)
    for vote in votes.values():
        number = 3 * number + vote + 1
    return measured.withColumn("posterior", F.get(F.lit(posteriors), number))


def base_failed() -> Column:
    """Too short, or mostly repeated: such a text is rejected whatever the votes say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and are probably good.

    The measured documents are stored beside the checkpoints, so that each text
    is measured once, before the votes can be weighed.
    """
    path = f"{ensure_checkpoint_dir(docs.sparkSession)}/measured-{uuid.uuid4().hex}"
    measure(docs).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return judged(measured).where(~base_failed() & (F.col("posterior") >= MIN_POSTERIOR)).select("row.*")


def document_quality_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measures of every document, the base rules' verdict and whether it is kept."""
    ensure_checkpoint_dir(spark)
    measured = measure(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    measured = measured.select("row.doc_id", *(name for name in measured.columns if name != "row")).checkpoint()
    return judged(measured).withColumn("base_failed", base_failed()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("posterior") >= MIN_POSTERIOR)).alias("kept"), "posterior",
    )

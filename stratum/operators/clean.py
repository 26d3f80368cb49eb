"""Cleaning, imputation, scaling and sampling.

Whole-column statistics (means, deviations, norms, medians) are computed as
one-row aggregates and joined back to the rows; a one-row table is always
broadcast, so the rows never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import missing, nan_to_null, present, yes_no_flag
from . import order_stats
from .profile import is_floating


def with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics table to every row (broadcast join on a constant key)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")


def clean_records(df: DataFrame, round_cols: Sequence[str], digits: int = 3,
                  nan_cols: Sequence[str] = (), flag_col: str | None = None) -> DataFrame:
    """NaN to NULL, half-even rounding, yes/no to 1/0, then exact repeats kept once."""
    out = df
    for c in nan_cols:
        out = out.withColumn(c, nan_to_null(c))
    for c in round_cols:
        out = out.withColumn(c, F.bround(F.col(c), digits))
    if flag_col:
        out = out.withColumn(flag_col, yes_no_flag(flag_col))
    return out.dropDuplicates()


def impute(df: DataFrame, text_cols: Sequence[str], numeric_cols: Sequence[str], fill: str = "other") -> DataFrame:
    """NULL text becomes ``fill``; missing numbers become the exact column median (as double)."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in numeric_cols]) \
        .unpivot([], list(numeric_cols), "column_name", "value").where(present("value"))
    med = order_stats.quantiles(long, "value", [0.5], ["median"], ["column_name"])
    # one row per numeric column, pivoted into a single row of medians
    medians = med.groupBy().pivot("column_name", list(numeric_cols)).agg(F.first("median"))
    medians = medians.select(*[F.col(c).alias("_med_" + c) for c in numeric_cols])
    out = with_stats(df, medians)
    cols = []
    for c in df.columns:
        if c in text_cols:
            cols.append(F.coalesce(F.col(c), F.lit(fill)).alias(c))
        elif c in numeric_cols:
            v = F.col(c).cast("double")
            cols.append(F.when(missing(v), F.col("_med_" + c)).otherwise(v).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def standardize(df: DataFrame, cols: Sequence[str], ddof: int = 1, keep: Sequence[str] = (),
                suffix: str = "_z") -> DataFrame:
    """Z-scores with the sample (ddof=1) or population (ddof=0) deviation; zero deviation gives NULL."""
    dev = F.stddev_samp if ddof == 1 else F.stddev_pop
    stats = df.agg(*[F.avg(nan_to_null(c)).alias("_m_" + c) for c in cols],
                   *[dev(nan_to_null(c)).alias("_s_" + c) for c in cols])
    out = with_stats(df, stats)
    z = [F.when(present(c) & (F.col("_s_" + c) > 0), (F.col(c) - F.col("_m_" + c)) / F.col("_s_" + c)).alias(c + suffix)
         for c in cols]
    return out.select(*keep, *z)


def l2_normalize(df: DataFrame, col: str, out: str, keep: Sequence[str] = ()) -> DataFrame:
    """Divide a whole column by its Euclidean norm; an all-zero column gives NULL."""
    stats = df.agg(F.sqrt(F.sum(F.col(col) * F.col(col))).alias("_norm"))
    return with_stats(df, stats).select(*keep, F.try_divide(F.col(col), F.when(F.col("_norm") > 0, F.col("_norm"))).alias(out))


def minmax_scale(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), suffix: str = "_scaled") -> DataFrame:
    """(value - min) / (max - min) per column; 0 when the column is constant, NULL when missing."""
    stats = df.agg(*[F.min(nan_to_null(c)).alias("_mn_" + c) for c in cols],
                   *[F.max(nan_to_null(c)).alias("_mx_" + c) for c in cols])
    out = with_stats(df, stats)
    exprs = []
    for c in cols:
        span = F.col("_mx_" + c) - F.col("_mn_" + c)
        scaled = F.when(missing(F.col(c).cast("double")), F.lit(None).cast("double")) \
            .when(span == 0, F.lit(0.0)).otherwise((F.col(c) - F.col("_mn_" + c)) / span)
        exprs.append(scaled.alias(c + suffix))
    return out.select(*keep, *exprs)


def with_random_key(df: DataFrame, seed: int, name: str = "_k") -> DataFrame:
    """Every row with a random number from 0 to 1 that depends only on the table's content and the seed.

    Equal rows are counted and given numbers of their own, so that copies draw
    independently; how the table is split into files or tasks does not matter.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    key = F.shiftrightunsigned(F.xxhash64(*columns, "_copy", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return copies.withColumn(name, key).drop("_copies", "_copy")


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely.

    The n smallest random keys are kept: every partition keeps its own n
    smallest and only those are merged (a top-k, not a sort of the table).
    """
    return with_random_key(df, seed).orderBy("_k").limit(n).drop("_k")


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, label: str = "split") -> DataFrame:
    """Unstratified split with exactly ceil(test_fraction * rows) test rows.

    Rows are placed by a random key; the key at the cut position is found
    with the bucketed order statistics, so no task sorts the whole table.
    """
    keyed = with_random_key(df, seed)
    runs = order_stats.value_runs(keyed, "_k")
    n_test = F.ceil(F.col("n") * F.lit(float(test_fraction)) - F.lit(1e-9))
    cut = runs.agg(order_stats.value_at(n_test - 1).alias("_cut"), F.first("n").alias("_n"))
    out = with_stats(keyed, cut)
    is_test = F.col("_k") <= F.col("_cut")
    return out.select(*df.columns, F.when(is_test, "test").otherwise("train").alias(label))


def bootstrap_means(df: DataFrame, value: str, reps: int = 300, size: int = 12, seed: int = 42,
                    margin: float = 60.0) -> DataFrame:
    """Means of ``reps`` samples of ``size`` distinct rows, and their mean and sample deviation.

    Each (row, replicate) gets a hashed uniform key; a replicate keeps the
    ``size`` rows with the smallest keys.  Rows are first pre-filtered to
    keys under a threshold that leaves about ``size + margin`` candidates
    per replicate; replicates left with too few candidates (vanishingly
    rare) are redone over all rows, so the result is always exact.
    """
    rows = with_random_key(df.select(F.col(value).alias("_v")), seed, "_uid")
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    rows = with_stats(rows, total)
    threshold = F.least(F.lit(1.0), (F.lit(float(size) + margin)) / F.col("_n"))
    reps_arr = F.sequence(F.lit(1), F.lit(reps))

    def key(r):
        h = F.xxhash64(F.lit(seed), r, F.col("_uid"))
        return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))

    picked = rows.select("_v", "_uid", "_n", F.explode(F.filter(reps_arr, lambda r: key(r) < threshold)).alias("rep"))
    picked = picked.withColumn("_key", key(F.col("rep")))
    counts = picked.groupBy("rep").agg(F.count(F.lit(1)).alias("_c"))
    short = F.broadcast(
        rows.select(F.first("_n").alias("_n")).select(F.explode(F.sequence(F.lit(1), F.lit(reps))).alias("rep"))
        .join(counts, "rep", "left").where(F.coalesce(F.col("_c"), F.lit(0)) < size).select("rep"))
    # replicates short of candidates: all rows are candidates again
    again = rows.withColumn("_one", F.lit(1)).join(short.withColumn("_one", F.lit(1)), "_one").drop("_one") \
        .withColumn("_key", key(F.col("rep")))
    good = picked.join(short, "rep", "left_anti")
    cand = good.select("rep", "_key", "_uid", "_v").unionByName(again.select("rep", "_key", "_uid", "_v"))
    w = Window.partitionBy("rep").orderBy("_key", "_uid")
    chosen = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= size)
    means = chosen.groupBy("rep").agg(F.avg("_v").alias("m"))
    return means.agg(F.lit(reps).alias("reps"), F.lit(size).alias("size"),
                     F.avg("m").alias("mean_of_means"), F.stddev_samp("m").alias("std_of_means"))

"""Window helpers that stay safe when one key holds a large share of rows.

``next_row`` pairs every row with the following row of its key in a given
order.  A plain ``lead`` over ``partitionBy(key)`` sorts each key in one
task; a process writing a third of a log would then sit in a single task.
Here the order column is cut into ranges: ``lead`` runs inside each
(key, range), and the last row of a range borrows the first row of the next
non-empty range of its key, found on a table with one row per
(key, range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .clean import with_stats


def next_row(df: DataFrame, key: str, order: str, carry: Sequence[str], ranges: int = 256,
             prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry`` (and the order column) from the next row of the key.

    ``order`` must be a unique integer column (such as a sequence id).  Rows
    without a following row get NULLs.
    """
    cols = [order] + [c for c in carry if c != order]
    bounds = df.agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(ranges)))
    keyed = with_stats(df, bounds).withColumn("_rg", F.floor((F.col(order) - F.col("_lo")) / width).cast("int")) \
        .drop("_lo", "_hi")
    w = Window.partitionBy(key, "_rg").orderBy(order)
    for c in cols:
        keyed = keyed.withColumn(prefix + c, F.lead(c).over(w))
    firsts = keyed.groupBy(key, "_rg").agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_first"))
    w_rg = Window.partitionBy(key).orderBy("_rg")
    following = firsts.select(key, "_rg", F.lead("_first").over(w_rg).alias("_follow"))
    out = keyed.join(following, [key, "_rg"]).withColumn("_last", F.col(prefix + order).isNull())
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_last"), F.col("_follow")[c]).otherwise(F.col(prefix + c)))
    return out.drop("_rg", "_follow", "_last")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, payload: Sequence[str]) -> DataFrame:
    """The row with the greatest ordering struct per key, as an aggregation.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so a busy key costs no more than a quiet one.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col("_best")[c].alias(c) for c in payload])

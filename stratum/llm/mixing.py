"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target in words.  As long as a target holds all words of its
source, the source is taken whole (a complete epoch).  For the rest, documents
are drawn by Efraimidis-Spirakis sampling: each gets an exponential random key
divided by its quality weight, the source's documents are sorted by key, and
they are taken until their words add up to what is left of the target.

No source is sorted in one task.  Keys fall into buckets, words are summed per
bucket, and only the bucket in which a source's target is reached is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
#: Documents that a bucket of keys holds on average.
BUCKET_ROWS = 1000
#: Sources up to which their plan is sent to every executor instead of being shuffled.
BROADCAST_SOURCES = 100_000
#: Quality weights of documents labelled good and bad; others weigh 1.
GOOD, BAD = 2.0, 0.5


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (one row per source: source, source_size) with ``target``.

    Sources by code point, null last, take ``weights`` in turn and share the
    total size.  No target exceeds ``max_epochs`` times its source's size; what
    is cut off goes to the others by weight.  With sources sorted by how soon
    they reach their limit, a prefix of them is cut off, so one pass finds the
    share at which the rest is even.  Works on one row per source.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    limit = F.col("source_size") * max_epochs
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = W.partitionBy()
    return (
        sizes.withColumns({"weight": weight, "limit": limit})
        .withColumns({
            "limits_before": F.coalesce(F.sum("limit").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)),
            "weights_left": F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing)),
            "total": F.sum("source_size").over(everything),
        })
        .withColumn("level", (F.col("total") - F.col("limits_before")) / F.col("weights_left"))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def plan_mix(docs: DataFrame) -> DataFrame:
    """How much to take of each source: one row per source.

    ``docs`` has source, size, key and quality, see ``keyed``.  Returns of (the
    source), source_size, target, epochs (complete ones) and, for the rest, the
    key at which the source's target is reached (cut) and the words to take of
    those that stand at that key (part of whole).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")).checkpoint()
    buckets = max(1, (sizes.agg(F.sum("rows")).first()[0] or 0) // BUCKET_ROWS)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes.select("source", "source_size")).withColumn("epochs", epochs)
    targets = targets.withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size")).checkpoint()
    # 1 - exp(-key) spreads the keys of weight 1 evenly over the buckets and keeps their order.
    placed = docs.withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * buckets))
    rest = targets.select(F.col("source").alias("of"), "rest")

    def reached(words: DataFrame, place: str, before: Column) -> DataFrame:
        """Of each source, the place at which its words add up to the rest."""
        in_order = W.partitionBy("source").orderBy(place)
        total = before + F.sum("words").over(in_order)
        return words.withColumn("before", total - F.col("words")).where(
            (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))
        )

    by_bucket = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words")).join(rest, F.col("source").eqNullSafe(F.col("of")))
    last = reached(by_bucket, "bucket", F.lit(0)).select("of", "rest", "bucket", F.col("before").alias("earlier"))
    at_key = (
        placed.join(last.withColumnRenamed("bucket", "last"), F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last")))
        .groupBy("source", "rest", "earlier", "key").agg(F.sum("size").alias("words"))
    )
    cuts = reached(at_key, "key", F.col("earlier")).select(
        "source", F.col("key").alias("cut"), (F.col("rest") - F.col("before")).alias("part"), F.col("words").alias("whole")
    )
    return targets.withColumnRenamed("source", "of").join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "of", "source_size", "target", "epochs", "cut", "part", "whole"
    ).checkpoint()


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with source_size, target and ``taken``, the words that the mix takes of each row.

    A source's taken words add up to its target, rounded down; only the document
    at which the target is reached may be taken in part.  A null source is a
    source of its own, rows that repeat an id are documents of their own, and
    documents without words are taken with none.  Keys depend on the ids and
    sizes, so reruns agree.
    """
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    part = (
        F.when(F.col("key") < F.col("cut"), F.col("size"))
        .when(F.col("key") == F.col("cut"), F.floor(F.col("size") * F.col("part") / F.col("whole")))
        .otherwise(0)
    )
    taken = (F.col("epochs") * F.col("size") + part).cast("long")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("taken", taken).drop("of", "epochs", "cut", "part", "whole")


def quality_weights(labels: DataFrame) -> DataFrame:
    """The weight ``quality`` of every labelled ``doc_id``; conflicting labels count as bad."""
    good = F.min("quality") == 1
    return labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.when(good, GOOD).otherwise(BAD).alias("quality"))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the weight ``quality`` of labelled ids, else null."""
    weights = quality_weights(labels).withColumnRenamed("doc_id", "of")
    return docs.join(weights, F.col("doc_id") == F.col("of"), "left").drop("of")


def sized(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, source and size in words (null text: none) of every row, and ``others``."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), *others)


def keyed(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, size and the weight ``quality``; null: 1) with the sampling key of every row."""
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return docs.withColumn("key", -F.log(chance) / F.coalesce("quality", F.lit(1.0))).drop("quality")


def draw(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, always whole.

    ``docs`` brings the weight ``quality`` along, see ``labelled``; the result is
    without it.  As the weights stand beside the texts, no text is shuffled.  The
    one document of a source that the mix takes in part counts as taken if the
    part is at least half of it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    plan = plan_mix(keyed(sized(docs, "quality")).checkpoint())
    row = F.struct(*(name for name in docs.columns if name != "quality"))
    rows = docs.select(row.alias("row"), "doc_id", "source", "text", "quality")
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    return mix(keyed(sized(rows, "row", "quality")), plan).select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    ensure_checkpoint_dir(spark)
    docs = keyed(labelled(sized(read_table(spark, table_dir, "documents")), read_table(spark, table_dir, "labels"))).checkpoint()
    return mix(docs, plan_mix(docs)).select("doc_id", "size", "source_size", "target", "taken")

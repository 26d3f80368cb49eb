"""Market-basket mining: item lists, item frequencies, frequent itemsets, rules.

Item lists are built row by row with array functions (no shuffle).  Frequent
itemsets come from MLlib's parallel FP-Growth, which partitions the
conditional trees by item, so no basket list is ever gathered in one place.
Rules split every frequent itemset into antecedent and consequent of any
size and look both parts up among the itemsets with equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .clean import with_stats


def slots_to_long(df: DataFrame, id_col: str, item_cols: Sequence[str]) -> DataFrame:
    """One row per filled slot: id, 1-based slot number and the cell as stored (NULL cells dropped)."""
    cols = list(item_cols)
    slot_no = F.create_map(*[x for i, c in enumerate(cols, 1) for x in (F.lit(c), F.lit(i))])
    long = df.select(id_col, *cols).unpivot([id_col], cols, "_slot", "item").where(F.col("item").isNotNull())
    return long.select(id_col, slot_no[F.col("_slot")].cast("int").alias("slot"), "item")


def item_lists(df: DataFrame, id_col: str, item_cols: Sequence[str], items: str = "items") -> DataFrame:
    """Distinct normalised items per row (trimmed, lower-cased, empty dropped), sorted; and their count."""
    cells = F.array(*[F.lower(F.trim(F.col(c))) for c in item_cols])
    kept = F.array_sort(F.array_distinct(F.filter(cells, lambda x: x.isNotNull() & (x != F.lit("")))))
    return df.select(id_col, kept.alias(items)).withColumn("n_items", F.size(items).cast("int"))


def item_frequency(lists: DataFrame, items: str = "items", top: int = 20) -> DataFrame:
    """The ``top`` items by number of baskets, with shares of all entries and of all baskets."""
    totals = lists.agg(F.count(F.lit(1)).alias("_baskets"), F.sum(F.size(items)).alias("_entries"))
    counts = lists.select(F.explode(items).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n_baskets"))
    # a top-k: each partition keeps its own best rows before the final merge
    best = counts.orderBy(F.col("n_baskets").desc(), F.col("item").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_baskets").desc(), F.col("item").asc())))
    out = with_stats(ranked, totals)
    return out.select(F.col("rank").cast("int"), "item", "n_baskets",
                      (F.col("n_baskets") / F.col("_entries")).alias("share_of_items"),
                      (F.col("n_baskets") / F.col("_baskets")).alias("share_of_baskets"))


def frequent_itemsets(lists: DataFrame, min_support: float = 0.04, items: str = "items",
                      partitions: int | None = None) -> DataFrame:
    """Every itemset contained in at least ``min_support`` of the baskets.

    Output: items (sorted), size, n_baskets, support.  Baskets with no items
    count in the denominator.
    """
    fp = FPGrowth(itemsCol=items, minSupport=max(min_support - 1e-9, 0.0), minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(lists.select(items))
    total = lists.agg(F.count(F.lit(1)).alias("_n"))
    sets = with_stats(model.freqItemsets, total)
    support = F.col("freq") / F.col("_n")
    return sets.where(support >= min_support).select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").alias("n_baskets"), support.alias("support"))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.2, min_lift: float | None = None) -> DataFrame:
    """Rules from every split of every frequent itemset of size 2 or more.

    Subsets of a frequent itemset are frequent, so both sides' supports are
    found among the itemsets.  Splits are enumerated as bit masks over the
    sorted items.
    """
    big = itemsets.where(F.col("size") >= 2)
    masks = F.expr("sequence(1L, (1L << size) - 2L)")
    splits = big.select("items", "support", F.explode(masks).alias("_mask"))

    def side(bit_set: bool):
        return F.expr(f"filter(items, (x, i) -> ((_mask >> i) & 1) = {1 if bit_set else 0})")

    splits = splits.select(side(True).alias("antecedent"), side(False).alias("consequent"), "support")
    lookup = itemsets.select("items", "support")
    rules = (splits
             .join(lookup.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support")), "antecedent")
             .join(lookup.select(F.col("items").alias("consequent"), F.col("support").alias("consequent_support")), "consequent"))
    rules = rules.withColumn("confidence", F.col("support") / F.col("antecedent_support")) \
        .withColumn("lift", F.col("confidence") / F.col("consequent_support"))
    rules = rules.where(F.col("confidence") >= min_confidence)
    if min_lift is not None:
        rules = rules.where(F.col("lift") >= min_lift)
    return rules.select("antecedent", "consequent", "antecedent_support", "consequent_support", "support",
                        "confidence", "lift")

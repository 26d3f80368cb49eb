"""Basket mining jobs over ``basket_rows`` (one shopping basket per row, 20 item slots)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets
from ..sources.tables import read_table

TABLE = "basket_rows"
SLOTS = [f"item_{i:02d}" for i in range(1, 21)]
MIN_SUPPORT = 0.04
MIN_CONFIDENCE = 0.2


def _rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, TABLE)


def baskets_to_long(spark: SparkSession, table_dir: str) -> DataFrame:
    return baskets.slots_to_long(_rows(spark, table_dir), "basket_id", SLOTS)


BASKETS_TO_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT basket_id, {i}::INTEGER AS slot, item_{i:02d} AS item FROM basket_rows WHERE item_{i:02d} IS NOT NULL"
    for i in range(1, 21))


def basket_item_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    return baskets.item_lists(_rows(spark, table_dir), "basket_id", SLOTS)


BASKET_ITEM_LISTS_SQL = f"""
WITH l AS ({BASKETS_TO_LONG_SQL}),
n AS (SELECT DISTINCT basket_id, lower(trim(item)) AS item FROM l WHERE lower(trim(item)) <> '')
SELECT b.basket_id, coalesce(list_sort(list(n.item) FILTER (WHERE n.item IS NOT NULL)), []::VARCHAR[]) AS items,
       count(n.item)::INTEGER AS n_items
FROM basket_rows b LEFT JOIN n USING (basket_id) GROUP BY b.basket_id
"""


def item_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    return baskets.item_frequency(basket_item_lists(spark, table_dir), "items", 20)


ITEM_FREQUENCY_SQL = f"""
WITH l AS ({BASKETS_TO_LONG_SQL}),
n AS (SELECT DISTINCT basket_id, lower(trim(item)) AS item FROM l WHERE lower(trim(item)) <> ''),
c AS (SELECT item, count(*) AS n_baskets FROM n GROUP BY item),
t AS (SELECT (SELECT count(*) FROM n) AS entries, (SELECT count(*) FROM basket_rows) AS baskets)
SELECT (row_number() OVER (ORDER BY n_baskets DESC, item))::INTEGER AS rank, item, n_baskets::BIGINT AS n_baskets,
       n_baskets / entries AS share_of_items, n_baskets / baskets AS share_of_baskets
FROM c, t ORDER BY n_baskets DESC, item LIMIT 20
"""


def frequent_itemsets(spark: SparkSession, table_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(basket_item_lists(spark, table_dir), MIN_SUPPORT)


def association_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    sets = frequent_itemsets(spark, table_dir)
    return baskets.association_rules(sets, MIN_CONFIDENCE)


def association_rules_lift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rules whose sides occur together more often than by chance."""
    return baskets.association_rules(frequent_itemsets(spark, table_dir), min_confidence=0.3, min_lift=1.0001)

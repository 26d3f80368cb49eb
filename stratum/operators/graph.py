"""Connected components and shortest paths of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (src, dst: long).

    ``component`` is the smallest node reachable.  In every round each node
    joins the neighbour of lowest rank, ranks being hashes that change from
    round to round, so that even a long chain shrinks by a constant share and
    the rounds grow with the logarithm of the longest path.  Afterwards the
    rounds are followed backwards, from the last nodes to all.  Links of a node
    to itself are ignored; an empty table gives no rows.
    """
    links = stored(links.where("src <> dst").select("src", "dst").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("dst", "src")).union(links.select("src", "src")).union(links.select("dst", "dst"))
        rank = F.struct(F.xxhash64("dst", F.lit(len(rounds))), "dst")
        joins = stored(both.groupBy(F.col("src").alias("node")).agg(F.min_by("dst", rank).alias("root")), "joins")
        rounds.append(joins)
        to_src, to_dst = (joins.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("src", "dst"))
        links = stored(
            links.join(to_src, "src").join(to_dst, "dst").select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst"))
            .where("src <> dst").distinct(),
            "links",
        )
    if not rounds:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    members = rounds.pop()
    while rounds:
        last = members.select(F.col("node").alias("root"), F.col("root").alias("last"))
        members = stored(rounds.pop().join(last, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "members")
    smallest = stored(members.groupBy("root").agg(F.min("node").alias("component")), "components")
    return members.join(smallest, "root").select("node", "component")


def shortest_paths(links: DataFrame) -> DataFrame:
    """(src, dst, hops) for every pair of different nodes joined by a directed path of ``links`` (src, dst).

    Known paths double in length each round: a shortest path of more than ``n``
    links passes a node exactly ``n`` links from its start, and the rest of it is
    known by then.  Rounds so grow with the logarithm of the longest distance, and
    circles do no harm.  The result has a row per connected pair.
    """
    ends = ("src", "dst")
    found = stored(links.where("src <> dst").select(*ends).distinct().withColumn("hops", F.lit(1)), "paths")
    reach = 1
    while not (farthest := found.where(F.col("hops") == reach)).isEmpty():
        onward = found.select(F.col("src").alias("via"), "dst", (F.col("hops") + reach).alias("hops"))
        longer = farthest.select("src", F.col("dst").alias("via")).join(onward, "via").where("src <> dst").select(*ends, "hops")
        found = stored(found.union(longer).groupBy(*ends).agg(F.min("hops").alias("hops")), "paths")
        reach *= 2
    return found

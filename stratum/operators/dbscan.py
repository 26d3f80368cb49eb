"""DBSCAN on grid cells, without comparing all rows.

Space is cut into cells so small that rows of one cell are always neighbours.
A cell with enough rows therefore holds core rows only, all of one cluster, and
is treated as one node; the few rows of any other cell are compared with the
rows of the cells around it.

Whether two full cells touch is decided on boxes.  Each cell is a box with one
of its rows as a sample: if the samples are neighbours, the cells touch; if the
boxes are too far apart, they do not; else both are halved along every feature
and the halves are tested.  Only pairs of cells that are not yet in one cluster
go on, so the work follows the borders of clusters and not the rows within.

Each cell has a number of neighbouring cells that grows exponentially with the
number of features: the method suits up to about six.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .graph import connected_components

#: Rows of a cell that one task compares with the rows around it.
PART_ROWS = 10_000


def _grid(at: str, width: float) -> Column:
    return F.transform(at, lambda x: F.floor(x / F.lit(width)))


def _sum_of_squares(differences: list[Column]) -> Column:
    total = F.lit(0.0)
    for difference in differences:
        total = total + difference * difference
    return total


def _near_cells(cells: DataFrame, dims: int) -> DataFrame:
    """Pairs (cell, other) of existing cells that may hold rows within the radius, each cell with itself included."""
    reach = 1 + math.isqrt(dims)
    found = cells.select("cell", F.array().cast("array<long>").alias("other"), F.lit(0).alias("apart"))
    for axis in range(dims):
        found = found.withColumn("step", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
        between = F.greatest(F.abs("step") - 1, F.lit(0))  # whole cells between the two
        found = found.select(
            "cell", F.concat("other", F.array(F.col("cell")[axis] + F.col("step"))).alias("other"),
            (F.col("apart") + between * between).alias("apart"),
        ).where(F.col("apart") <= dims)
    return found.select("cell", "other").join(cells.select(F.col("cell").alias("other")), "other")


def _boxes(rows: DataFrame, dims: int, width: float, prefix: str) -> DataFrame:
    """Extent and a sample row of each cell of ``width`` within each node."""
    boxes = rows.groupBy("node", _grid("at", width).alias("box")).agg(
        F.min("at").alias("sample"),
        F.array(*(F.min(F.col("at")[j]) for j in range(dims))).alias("low"),
        F.array(*(F.max(F.col("at")[j]) for j in range(dims))).alias("high"),
    )
    return boxes.select(*(F.col(name).alias(prefix + name) for name in boxes.columns))


def _touching(rows: DataFrame, pairs: DataFrame, links: DataFrame, dims: int, width: float, eps2: float) -> DataFrame:
    """(node, component) over ``links`` and those of ``pairs`` (a_node, b_node) that hold neighbours.

    ``rows`` has node and at.  Every round halves the boxes; a box of equal rows
    is decided by its sample, so the rounds end.
    """
    pairs, parents = pairs.select("a_node", "b_node").checkpoint(), []
    while True:
        sides = [_boxes(rows, dims, width, prefix) for prefix in ("a_", "b_")]
        for side, prefix in zip(sides, ("a_", "b_"), strict=True):
            on = [prefix + "node"]
            if parents:
                side = side.withColumn(prefix + "parent", F.transform(prefix + "box", lambda x: F.shiftright(x, 1)))
                on.append(prefix + "parent")
            pairs = pairs.join(side, on)
        gaps = [F.greatest(F.col("a_low")[j] - F.col("b_high")[j], F.col("b_low")[j] - F.col("a_high")[j], F.lit(0.0)) for j in range(dims)]
        sampled = [F.col("a_sample")[j] - F.col("b_sample")[j] for j in range(dims)]
        single = (F.col("a_low") == F.col("a_high")) & (F.col("b_low") == F.col("b_high"))
        tested = (
            pairs.where(_sum_of_squares(gaps) <= eps2).withColumn("touch", _sum_of_squares(sampled) <= eps2)
            .where(F.col("touch") | ~single).select("a_node", "b_node", "a_box", "b_box", "touch").checkpoint()
        )
        found = tested.where("touch").select(F.col("a_node").alias("src"), F.col("b_node").alias("dst")).distinct()
        links = links.union(found).checkpoint()
        groups = connected_components(links).checkpoint()
        for side in ("a", "b"):
            group = groups.select(F.col("node").alias(f"{side}_node"), F.col("component").alias(f"{side}_group"))
            tested = tested.join(group, f"{side}_node", "left")
        apart = F.coalesce("a_group", "a_node") != F.coalesce("b_group", "b_node")
        parents = [F.col(f"{side}_box").alias(f"{side}_parent") for side in ("a", "b")]
        pairs = tested.where(apart).select("a_node", "b_node", *parents).checkpoint()
        if pairs.isEmpty():
            return groups
        width /= 2


def dbscan(df: DataFrame, id_col: str, eps: float = 1.67, min_samples: int = 8, features: str = "features") -> DataFrame:
    """``id_col``, ``cluster`` and ``is_core`` of every row of ``df``.

    A row is core if at least ``min_samples`` rows, itself included, lie within
    ``eps`` of it.  ``cluster`` is the smallest id of the cluster's core rows.  A
    row within reach of several clusters' cores takes the smallest, one within
    reach of none gets -1.  Ids are unique integers; an empty table gives no rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    first = df.select(features).first()
    dims, eps2 = max(1, len(first[0])) if first else 1, eps * eps
    width = eps / math.sqrt(dims) * (1 - 1e-9)  # the cell's diagonal stays below eps despite rounding
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(features).alias("at"))
    known = F.coalesce(F.forall("at", lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False))
    unknown, rows = rows.where(~known), rows.where(known).withColumn("cell", _grid("at", width))
    cells = rows.groupBy("cell").agg(F.count("*").alias("n"), F.min("id").alias("smallest")).withColumns({
        "full": F.col("n") >= min_samples, "parts": F.ceil(F.col("n") / PART_ROWS),
    }).checkpoint()
    placed = rows.join(cells, "cell").select(
        "id", "at", "cell", "full", F.when(F.col("full"), F.col("smallest")).otherwise(F.col("id")).alias("node"),
        F.pmod(F.xxhash64("id"), "parts").alias("part"),
    ).checkpoint()
    near = _near_cells(cells, dims).checkpoint()

    # Rows of the other cells: neighbours by node, which is a full cell or a single row.
    around = near.join(cells.where("NOT full").select("cell"), "cell").join(
        cells.select(F.col("cell").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")), "other"
    )
    single = placed.where("NOT full").select(F.col("id").alias("row"), F.col("at").alias("row_at"), "cell")
    others = placed.select(F.col("cell").alias("other"), "part", "at", "node")
    distance = _sum_of_squares([F.col("row_at")[j] - F.col("at")[j] for j in range(dims)])
    hits = (
        single.join(around, "cell").drop("cell").join(others, ["other", "part"]).where(distance <= eps2)
        .groupBy("row", "node").agg(F.count("*").alias("n")).checkpoint()
    )
    core_rows = hits.groupBy("row").agg(F.sum("n").alias("n")).where(F.col("n") >= min_samples).select("row")
    full_cells = cells.where("full").select("cell", F.col("smallest").alias("node"))
    nodes = core_rows.select(F.col("row").alias("node")).union(full_cells.select("node")).checkpoint()
    to_cores = hits.join(nodes, "node").select("row", "node").checkpoint()
    links = to_cores.join(core_rows, "row").select(F.col("row").alias("src"), F.col("node").alias("dst"))

    pairs = (
        near.join(full_cells.withColumnRenamed("node", "a_node"), "cell")
        .join(full_cells.select(F.col("cell").alias("other"), F.col("node").alias("b_node")), "other").where("a_node < b_node")
    )
    groups = _touching(placed.where("full").select("node", "at"), pairs, links, dims, width, eps2)
    clusters = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("cluster")).checkpoint()

    reached = to_cores.join(clusters, "node").groupBy(F.col("row").alias("id")).agg(F.min("cluster").alias("reached"))
    return (
        placed.select("id", "node").join(clusters, "node", "left").join(reached, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("cluster", "reached", F.lit(-1)).cast("long").alias("cluster"),
                F.col("cluster").isNotNull().alias("is_core"))
        .union(unknown.select("id", F.lit(-1).cast("long"), F.lit(False)))
    )

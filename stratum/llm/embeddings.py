"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length one and projected on random Gaussian directions.
Each projection is cut into steps, and ``HASHES`` steps together name a vector's
bucket in one of ``TABLES`` tables.  Close vectors share a bucket in at least one
table: a pair at the threshold (cosine 0.98) is missed with a chance of 6 in
100,000, closer ones far less.  Vectors that share a bucket are compared exactly.

Large groups of copies fill a bucket in every table.  Such a bucket is cut into
blocks, and pairs of blocks are compared in separate tasks.  A task returns the
number of links of each vector and one link into its group, never the pairs, and
counts a pair only in the first table that brings it together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.graph import connected_components
from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import read_table

MIN_COSINE = 0.98
TABLES = 32
HASHES = 16
#: Length of a step; vectors at the threshold are 0.2 apart, unrelated ones about 1.4.
STEP = 2.0
SEED = 11
#: Vectors of a bucket that are compared with each other at once.
BLOCK_ROWS = 1024


def signatures(vectors: np.ndarray) -> np.ndarray:
    """One 64-bit bucket name per row and table for vectors of length one."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((vectors.shape[1], TABLES * HASHES))
    shifts = random.uniform(0, STEP, TABLES * HASHES)
    steps = np.floor((vectors @ directions + shifts) / STEP).astype(np.int64).reshape(-1, TABLES, HASHES)
    mixers = random.integers(1, 1 << 62, HASHES, np.int64) | 1
    with np.errstate(over="ignore"):
        return (steps * mixers).sum(2)


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = np.empty((len(batch), TABLES), np.int64)
        sizes = np.array([len(vector) for vector in batch["vector"]])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            names[rows] = signatures(_unit(batch["vector"].take(pa.array(rows))))
        flat = pa.array(names.ravel())
        buckets = pa.ListArray.from_arrays(pa.array(np.arange(0, names.size + 1, TABLES), pa.int32()), flat)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["part"], buckets], ["vec_id", "part", "buckets"])


def linked_in_block(ids, vectors, names, table: int, left, right) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row to rows on the other side, and the smallest id it is connected to.

    ``left`` and ``right`` select the two sides; they are the same or disjoint.
    Pairs that an earlier table brings together are left out.
    """
    near = vectors[left] @ vectors[right].T >= MIN_COSINE
    near &= ids[left][:, None] != ids[right][None, :]
    if near.any():
        for earlier in range(table):
            near &= names[left, earlier][:, None] != names[right, earlier][None, :]
    links, roots = np.zeros(len(ids), np.int64), ids.copy()
    links[left] += near.sum(1)
    if left is not right:
        links[right] += near.sum(0)
    top = np.iinfo(np.int64).max
    while near.any():
        before = roots.copy()
        roots[left] = np.minimum(roots[left], np.where(near, roots[right][None, :], top).min(1))
        roots[right] = np.minimum(roots[right], np.where(near, roots[left][:, None], top).min(0))
        if (before == roots).all():
            break
    return links, roots


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the blocks of rows that follow one another with equal keys."""
    keys = ("part", "table", "bucket", "low", "high")
    held: pa.Table | None = None

    def compare(rows: pa.Table) -> pa.RecordBatch:
        columns = np.column_stack([rows[key].to_numpy() for key in keys])
        starts = np.flatnonzero(np.r_[True, (columns[1:] != columns[:-1]).any(1)])
        ids, block = rows["vec_id"].to_numpy(), rows["block"].to_numpy()
        found = []
        for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            if end - start < 2:
                continue
            vectors = _unit(rows["vector"].slice(start, end - start))
            _, table, _, low, high = columns[start]
            left = np.flatnonzero(block[start:end] == low)
            right = left if low == high else np.flatnonzero(block[start:end] == high)
            if len(left) and len(right):
                links, roots = linked_in_block(ids[start:end], vectors, signatures(vectors), table, left, right)
                hit = links > 0
                found.append((ids[start:end][hit], links[hit], roots[hit]))
        columns = [np.concatenate(parts) for parts in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["vec_id", "links", "root"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        last = [rows[key][-1].as_py() for key in keys]
        whole = len(rows) - 1
        same = np.logical_and.reduce([rows[key].to_numpy() == value for key, value in zip(keys, last, strict=True)])
        whole = int(np.argmax(same))  # rows before the last, perhaps unfinished, block
        if whole:
            yield compare(rows.slice(0, whole))
        held = rows.slice(whole)
    if held:
        yield compare(held)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``vectors`` has vec_id (long), embedding and label.  Only vectors of equal,
    known label are compared.  A vector that is null, zero or holds null or
    non-finite components links with nothing, nor does one of another length.
    Rows that repeat an id are one vector, the smallest of them, and share its
    result; a row without an id has no links and no component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = finite & F.exists("embedding", lambda x: x != 0)
    known = (
        vectors.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first"))
        .select("vec_id", F.xxhash64("first.label", F.size("first.embedding")).alias("part"), F.col("first.label").alias("label"),
                F.col("first.embedding").cast("array<double>").alias("embedding"))
        .where(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
        .select("vec_id", "part", F.col("embedding").alias("vector")).checkpoint()
    )
    places = known.mapInArrow(_signed, "vec_id long, part long, buckets array<long>").select(
        "vec_id", "part", F.posexplode("buckets").alias("table", "bucket")
    )
    key = ["part", "table", "bucket"]
    shared = places.groupBy(*key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS)).drop("count")
    block, other = F.pmod(F.xxhash64("vec_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = (
        places.join(shared, key).withColumn("block", block).withColumn("other", other)
        .select("vec_id", *key, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .join(known.select("vec_id", "vector"), "vec_id")
    )
    groups = [*key, "low", "high"]
    links = (
        pairs.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(_compared, "vec_id long, links long, root long").checkpoint()
    )
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links and group of every stored embedding."""
    return near_duplicate_vectors(read_table(spark, table_dir, "embeddings"))

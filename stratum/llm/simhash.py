"""SimHash near-duplicates by multi-index hashing.

A document's fingerprint has a bit set where more than half of the hashes of
its word shingles have it set.  Fingerprints are linked when they differ in at
most ``max_bits`` bits.  To find such pairs without comparing all of them, a
fingerprint is cut into an upper and a lower half.  If two fingerprints differ
in at most two bits, either their upper halves differ in at most one bit or
their lower halves are equal.  So the table of upper halves is searched with
every value of the Hamming ball of radius one, the table of lower halves with
the half itself, and each match is verified on all 64 bits.

Equal fingerprints are one entry of the tables, so thousands of copies cost no
more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratum.operators.graph import connected_components
from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
HALF_BITS = 32
#: Shingles whose bits are counted at once, which bounds memory for long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero if it has no word."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(shingles))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + SHINGLES_AT_ONCE].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The key columns (long) and ``fingerprint``, a signed long, of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            columns = [*(batch[key] for key in keys), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "fingerprint"])

    selected = docs.select(*(F.col(key).cast("long").alias(key) for key in keys), "text")
    return selected.mapInArrow(hashed, ", ".join(f"{name} long" for name in (*keys, "fingerprint")))


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (src, dst) of the distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("two halves searched with radius one and zero find up to two differing bits")
    distinct = prints.select("fingerprint").distinct()
    upper = F.shiftrightunsigned("fingerprint", HALF_BITS)
    lower = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    # Of two halves that differ in one bit, only the one with the bit clear sets it: each match comes once.
    ball = F.concat(
        F.array(upper),
        F.filter(F.array(*(upper.bitwiseOR(F.lit(1 << bit)) for bit in range(HALF_BITS))), lambda half: half != upper),
    )

    def entries(half: Column, name: str) -> DataFrame:
        return distinct.select(F.col("fingerprint").alias(name), half.alias("half"))

    far_apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    by_upper = entries(F.explode(ball), "a").join(entries(upper, "b"), "half")
    by_lower = entries(lower, "a").join(entries(lower, "b"), "half")
    matches = by_upper.where(F.col("a") != F.col("b")).union(by_lower.where(F.col("a") < F.col("b")))
    return matches.where(far_apart <= max_bits).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicate_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, component): the smallest fingerprint reachable, for those linked to another."""
    return connected_components(near_pairs(prints, max_bits)).select(F.col("node").alias("fingerprint"), "component")


def grouped(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``prints`` with ``component``, the smallest fingerprint of the row's near-duplicate group."""
    linked = near_duplicate_groups(prints, max_bits)
    return prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id of the row's group.

    A null text counts as empty; texts without words share fingerprint zero.
    Repeated ids each keep their row; a null id is never a ``component_id``
    unless the group has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = grouped(fingerprints(docs, shingle_words=shingle_words).checkpoint(), max_bits)
    smallest = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = 2, about: DataFrame | None = None
) -> DataFrame:
    """The row with the smallest ``doc_id`` of each near-duplicate group, with the columns of ``docs``.

    Rows are told apart by id and content, since ids may be null (these come
    last) or repeated; of rows equal in both, one stays.  ``about`` has one row
    for a ``doc_id``, or none; its other columns are added to the rows kept, in place
    of columns of the same name.  They are joined to the ids before these meet the
    texts, which so move only once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = [name for name in about.columns if name != "doc_id"] if about else []
    docs, last, keys = docs.drop(*added), (1 << 63) - 1, ("id", "content")
    rows = docs.select(
        F.struct("*").alias("row"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("content"),
    )
    prints = grouped(fingerprints(rows, keys, shingle_words).checkpoint(), max_bits)
    kept = prints.groupBy("component").agg(F.min(F.struct(*keys)).alias("first")).select("first.*")
    if about:
        kept = kept.join(about.withColumnRenamed("doc_id", "id"), "id", "left")
    return rows.drop("text").join(kept, list(keys)).dropDuplicates(list(keys)).select("row.*", *added)


def document_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, table_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

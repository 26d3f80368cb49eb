"""Token counts of whole texts through a cache of content digests.

The cache is a Parquet table keyed by the digest of a text and the version of
the tokenizer.  A run joins its documents to the stored counts, encodes each
missing text once however many documents share it, and appends the new counts.
Only digests and ids are joined for the lookup; texts move for the misses alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.vocabularies import Vocabulary, encoder, load_vocabulary
from stratum.session import ensure_checkpoint_dir
from stratum.sources.tables import read_table

CACHE_SCHEMA = "digest binary, version string, n_tokens long"
#: Tokens beyond which a text does not fit the training window.
TOKEN_LIMIT = 4096


def read_cache(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """Stored counts (digest, n_tokens) of one tokenizer version, one row per digest."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; new counts go to the cache.

    A null text counts as empty, which has no tokens.  Rows with null or
    repeated ids each get their own row.  Two runs that append the same digest
    at once do no harm: a digest is read back once.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    # The tokenizer keeps every character, so normalising means null to empty only.
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    missing = (
        keyed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        .join(read_cache(spark, cache_path, vocabulary.version).select("digest"), "digest", "left_anti")
        .select(F.col("digest").alias("missing"), "first_id")
    )
    texts = keyed.join(
        missing, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"
    ).select("digest", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        for batch in batches:
            counts = pa.array([tokens.count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["digest"], counts], ["digest", "n_tokens"])

    new = texts.mapInArrow(counted, "digest binary, n_tokens long")
    new.select("digest", F.lit(vocabulary.version).alias("version"), "n_tokens").write.mode("append").parquet(cache_path)
    counts = read_cache(spark, cache_path, vocabulary.version)
    return (
        keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
        .join(counts, "digest")
        .select("doc_id", "n_bytes", "n_tokens")
    )


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the window.

    The run fills a cache of its own beside the checkpoints; a scheduled job
    passes ``count_tokens`` the path of the cache that it keeps.
    """
    cache_path = f"{ensure_checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    counts = count_tokens(read_table(spark, table_dir, "documents"), load_vocabulary("piece_bpe_32k.model"), cache_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

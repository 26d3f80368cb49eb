"""Keep the offers table loaded as workbooks arrive in the drop folder.

Arriving files hold workbook rows (file_name, modified_at, sheet, row_no,
cells), each workbook whole in one file.  A file-source stream picks them
up (every ten minutes by default), archives processed files, and hands each
micro-batch to :func:`OffersSink`, which:

* skips workbooks already loaded with the same name and content, so a file
  dropped twice is loaded once;
* applies the batch offers rules (header per workbook, strict dates, whole
  file rejected on a bad date, validity clamped to ``as_of``);
* writes the rows and the loaded-file records into the batch's own
  partition with dynamic partition overwrite, so replaying a batch after a
  failure rewrites the same partition instead of appending twice.

Progress lives in the stream checkpoint; a restart resumes after the last
committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import ingest
from ..sources import sinks

SHEET_SCHEMA = "file_name string, modified_at timestamp_ntz, sheet string, row_no int, cells array<string>"
BATCH_COL = "load_batch"
# Stated, since a table has no files to infer them from until a batch has rows to write.
REGISTRY_SCHEMA = f"file_name string, fingerprint string, n_rows long, rejected boolean, {BATCH_COL} long"
OFFERS_SCHEMA = f"source_file string, row_no int, client_id long, begin_date date, end_date date, crm_id int, {BATCH_COL} long"


def fingerprints(rows: DataFrame) -> DataFrame:
    """One row per workbook: its name and a content fingerprint (order-independent row hash sum)."""
    h = F.xxhash64("sheet", "row_no", F.array_join("cells", "\u0001"))
    return rows.groupBy("file_name").agg(F.sum(h.cast("decimal(38,0)")).cast("string").alias("fingerprint"),
                                         F.count(F.lit(1)).alias("n_rows"))


class OffersSink:
    """``foreachBatch`` handler writing offers and loaded-file records idempotently per batch."""

    def __init__(self, target: str, registry: str, as_of: str):
        self.target, self.registry, self.as_of = target, registry, as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        books = batch.where(F.lower("file_name").startswith("offers/") & F.lower("file_name").endswith(".xlsx"))
        # a workbook that arrived twice since the last batch counts once
        books = books.dropDuplicates(["file_name", "sheet", "row_no", "cells"])
        prints = fingerprints(books)
        if sinks.exists(spark, self.registry):
            seen = spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry).where(F.col(BATCH_COL) != batch_id) \
                .select("file_name", "fingerprint")
            prints = prints.join(seen, ["file_name", "fingerprint"], "left_anti")
        fresh = books.join(prints.select("file_name"), "file_name", "left_semi")
        rows, rejected = ingest.offers(fresh, self.as_of)
        (rows.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(self.target))
        marks = prints.join(rejected.withColumn("rejected", F.lit(True)), "file_name", "left") \
            .select("file_name", "fingerprint", "n_rows", F.coalesce("rejected", F.lit(False)).alias("rejected"))
        marks.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(self.registry)


def start(spark: SparkSession, drop_dir: str, target: str, registry: str, checkpoint: str, as_of: str,
          archive_dir: str | None = None, every: str | None = "10 minutes", available_now: bool = False,
          files_per_batch: int | None = None) -> StreamingQuery:
    """Start the offers stream.  ``available_now`` processes what is there and stops (a scheduled run)."""
    reader = spark.readStream.schema(SHEET_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.parquet(drop_dir)
    writer = stream.writeStream.foreachBatch(OffersSink(target, registry, as_of)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def loaded(spark: SparkSession, target: str) -> DataFrame:
    """The offers table without the batch column."""
    return spark.read.schema(OFFERS_SCHEMA).parquet(target).drop(BATCH_COL)

"""Writing staging tables, reports and the process log.

Tables are Parquet folders.  ``append`` adds rows, ``refresh`` replaces a
table (truncate and reload), and ``log_event`` appends a start or end
event of a job to the process log.  Loaded files are recorded so that a
rerun of a newest-file load does not append the same file twice.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append(df: DataFrame, target: str) -> None:
    """Append rows; the table is created on the first write."""
    df.write.mode("append").parquet(target)


def refresh(df: DataFrame, target: str) -> None:
    """Replace the table's content.  ``df`` must not be read from ``target`` itself."""
    df.write.mode("overwrite").parquet(target)


def put_part(df: DataFrame, target: str, part: str, number: int) -> None:
    """Write ``df`` as the partition ``part = number`` of a table, in place of what was there before."""
    df.withColumn(part, F.lit(number).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(part).parquet(target)


def log_event(spark: SparkSession, target: str, name: str, phase: str, at: dt.datetime | None = None,
              status: str = "done") -> None:
    """Append ``<name>_start`` or ``<name>_end`` with a run-unique id, a status and a time."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    event_id = time.time_ns()  # in insert order, whatever time the event carries
    row = spark.createDataFrame([(event_id, f"{name}_{phase}", status, at)],
                                "id long, name_pr string, status string, created_at timestamp_ntz")
    append(row, target)


def unseen_files(spark: SparkSession, rows: DataFrame, registry: str, name: str = "file_name",
                 modified: str = "modified_at") -> DataFrame:
    """Rows of files not yet recorded in ``registry`` (same name and modification time)."""
    if not exists(spark, registry):
        return rows
    done = spark.read.parquet(registry).select(name, modified)
    return rows.join(done, [name, modified], "left_anti")


def record_files(rows: DataFrame, registry: str, name: str = "file_name", modified: str = "modified_at") -> None:
    append(rows.select(name, modified).distinct().withColumn("loaded_at", F.current_timestamp()), registry)


def path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts)

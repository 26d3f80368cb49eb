"""A ledger of loaded files, for loads that write several tables.

A load first claims its files under a number of its own and then writes each table's
rows into the partition of that number.  Only at the end are its files noted as
loaded.  A load that stops in between is run again with the same number and files,
and overwrites what it had written: no file is loaded twice or left out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sinks

LOAD = "load_id"
FILE = ["file_name", "modified_at"]


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if sinks.exists(spark, path) else spark.createDataFrame([], schema)


def next_load(ledger: str, files: DataFrame) -> tuple[int, DataFrame] | None:
    """Number and files of the load to run now, or None if every file is loaded.

    ``files`` has file_name, modified_at and any other columns.  An unfinished load
    comes first; otherwise all files that no load has claimed are claimed.  One
    process at a time may load from a ledger.
    """
    spark, claims = files.sparkSession, os.path.join(ledger, "claims")
    claimed = _read(spark, claims, files.schema.add(LOAD, "long"))
    done = finished(spark, ledger)
    open_loads = claimed.select(LOAD).distinct()
    if done is not None:
        open_loads = open_loads.join(done.select(LOAD).distinct(), LOAD, "left_anti")
    number = open_loads.agg(F.min(LOAD)).first()[0]
    if number is None:
        fresh = files.join(claimed.select(*FILE), FILE, "left_anti")
        if fresh.isEmpty():
            return None
        number = (claimed.agg(F.max(LOAD)).first()[0] or 0) + 1
        sinks.put_part(fresh, claims, LOAD, number)
    return number, _read(spark, claims, files.schema.add(LOAD, "long")).where(F.col(LOAD) == number).drop(LOAD)


def finish(ledger: str, number: int, report: DataFrame) -> None:
    """Note the load as finished, with one row of ``report`` per file."""
    sinks.put_part(report, os.path.join(ledger, "loaded"), LOAD, number)


def finished(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The reports of all finished loads; None before the first."""
    path = os.path.join(ledger, "loaded")
    return spark.read.parquet(path) if sinks.exists(spark, path) else None

"""Reading the stored tables.

Every table is one Parquet dataset under a folder; reading is lazy, so the
columns and filters a job uses are pruned and pushed into the scan by
Catalyst.  Timestamps are stored without a zone and load as
``timestamp_ntz``; reports that promise ``timestamp`` cast at the end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as Parquet in ``table_dir``."""
    return spark.read.parquet(table_path(table_dir, name))

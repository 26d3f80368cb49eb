"""Column types of delimited text found from the values alone.

Each value is a whole number, a decimal number, a whole number beyond 64 bits, or
text.  A column's type follows from which kinds occur in it, and "which occur" merges
in any order: one aggregation over all files finds the types of all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE, DECIMAL, LEADING_ZEROS = "^-?[0-9]+$", r"^-?[0-9]+\.[0-9]+$", "^-?0[0-9]"


def column_types(rows: DataFrame, width: int, fields: str = "fields") -> DataFrame:
    """(position, data_type, n_present, n_missing) of each of the first ``width`` fields.

    Absent and empty fields are missing.  A column is ``bigint`` if all its values
    are whole numbers of 64 bits, else ``double`` if all are numbers and one or more is
    decimal, else ``string``.  A value with leading zeros is text, so that no zero
    is lost, and so is a column without values.
    """
    at = F.sequence(F.lit(1), F.lit(width))
    values = rows.select(F.posexplode(F.transform(at, lambda i: F.try_element_at(fields, i))).alias("position", "value"))
    value = F.when(F.col("value") != "", F.col("value"))
    whole = value.rlike(WHOLE) & ~value.rlike(LEADING_ZEROS)
    decimal = value.rlike(DECIMAL) & ~value.rlike(LEADING_ZEROS)
    found = values.groupBy("position").agg(
        F.count(value).alias("n_present"), F.count_if(value.isNull()).alias("n_missing"),
        F.count_if(~whole & ~decimal).alias("texts"), F.count_if(decimal).alias("decimals"),
        F.count_if(whole & value.try_cast("long").isNull()).alias("large"),
    )
    text = (F.col("texts") > 0) | (F.col("n_present") == 0)
    kind = F.when(text, "string").when(F.col("decimals") > 0, "double").when(F.col("large") > 0, "string").otherwise("bigint")
    return found.select((F.col("position") + 1).cast("int").alias("position"), kind.alias("data_type"), "n_present", "n_missing")


def typed(rows: DataFrame, types: dict[int, str], fields: str = "fields") -> DataFrame:
    """``rows`` with a column ``field_<position>`` of its type for each field in place of the array."""
    value = {i: F.try_element_at(fields, F.lit(i)) for i in types}
    columns = [F.when(value[i] != "", value[i]).cast(kind).alias(f"field_{i}") for i, kind in sorted(types.items())]
    return rows.select(*(c for c in rows.columns if c != fields), *columns)

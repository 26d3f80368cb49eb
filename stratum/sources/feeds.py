"""Drop-folder feeds stored as raw lines: (file_name, modified_at, line_no, raw bytes).

Files are told apart by name; the newest matching file is chosen with one
aggregation over the distinct (file, time) pairs, then its lines are
selected with a semi join, so a folder with many large files is never read
into one place.  Bytes are decoded on the executors with Spark's own
``decode``; legacy code pages need ``spark.sql.legacy.javaCharsets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"


def name_matches(col: str, prefix: str, suffix: str) -> Column:
    """Case-insensitive prefix and suffix test on a file name."""
    name = F.lower(F.col(col))
    return name.startswith(prefix.lower()) & name.endswith(suffix.lower())


def newest_file(rows: DataFrame, prefix: str, suffix: str, name: str = "file_name", time: str = "modified_at") -> DataFrame:
    """The rows of the newest matching file (latest time, then greatest name); no rows when none match."""
    files = rows.where(name_matches(name, prefix, suffix)).select(name, time).distinct()
    chosen = files.agg(F.max(F.struct(time, name)).alias("_f")).select(F.col("_f")[name].alias(name)) \
        .where(F.col(name).isNotNull())
    return rows.join(chosen, name, "left_semi")


def decoded(rows: DataFrame, encoding: str = "UTF-8", raw: str = "raw", only: Column | None = None) -> DataFrame:
    """Add ``line`` as the text of the raw bytes in ``encoding``.

    ``only`` restricts decoding to the rows of the intended files.  Filters
    on the decoded text may be pushed below the file selection by the
    optimizer; the guard keeps bytes of other files (in other code pages)
    from ever being decoded with the wrong one.
    """
    if encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8", "US-ASCII", "ISO-8859-1", "UTF-16"):
        rows.sparkSession.conf.set(LEGACY_CHARSETS, "true")
    text = F.decode(F.col(raw), encoding)
    return rows.withColumn("line", text if only is None else F.when(only, text))


def strip_line(c: str = "line") -> Column:
    """The line without surrounding white space (carriage returns and tabs included)."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def fields(c: Column, sep: str = ";") -> Column:
    """All fields of a delimited line, trailing empty fields kept."""
    return F.split(c, F.lit(sep.replace("|", r"\|")), -1)


def field(arr: Column, i: int) -> Column:
    """The i-th field (0-based); NULL when missing or empty."""
    v = F.try_element_at(arr, F.lit(i + 1))
    return F.when(v != "", v)


def lenient_timestamp(c: Column, fmt: str = "d/M/yyyy H:m:s") -> Column:
    """Day-first timestamp, padded or not; anything else (impossible dates too) is NULL."""
    return F.try_to_timestamp(c, F.lit(fmt))


def positional(arr: Column, names: Sequence[str]) -> list[Column]:
    return [field(arr, i).alias(n) for i, n in enumerate(names)]

"""Backlog loads that stop halfway, and column types against rules applied value by value."""

import datetime as dt
import random
import re

import pytest

from stratum.operators.column_types import column_types, typed

LINES = "file_name string, modified_at timestamp_ntz, line_no int, raw binary"


def _write(spark, folder, files):
    rows = [(name, dt.datetime(2026, 1, day), i + 1, bytearray(line)) for name, day, lines in files for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(f"{folder}/feed_lines.parquet")


# Made-up feed lines for the test.
FILES = [
    ("accounts_2.csv", 2, [b"1;2;3;;;A", b"1;2;3;;;A", b"0;1;2;3;4;5;6;7;8;9;10"]),
    ("ACCOUNTS_1.CSV", 1, [b""]),
    ("companies_1.csv", 1, ["1;2;Ёж".encode("cp1251")]),
    ("Crd_Stat_v1.CSV", 1, [b"CRD_STAT;A;B", b"07;x;y"]),
    ("refusals/part_1.csv", 1, [b"1"]),
]


def _type_by_rules(values):
    present = [value for value in values if value]
    whole = [bool(re.fullmatch(r"-?\d+", v)) for v in present]
    decimal = [bool(re.fullmatch(r"-?\d+\.\d+", v)) for v in present]
    if not present or any(re.match(r"-?0\d", v) for v in present) or not all(a or b for a, b in zip(whole, decimal, strict=True)):
        return "string"
    if any(decimal):
        return "double"
    return "bigint" if all(-(2**63) <= int(v) < 2**63 for v in present) else "string"


def test_types_equal_the_rules(spark):
    rng = random.Random(4)
    kinds = [["1", "-7", "0", ""], ["1", "2.5", "-0.25", None], ["9223372036854775807", "-9223372036854775808"], ["9223372036854775808", "1"],
             ["9223372036854775808", "1.0"], ["0.42", "1"], ["00.5", "1"], ["0042", "1"], ["-", "1"], ["1.", "2"], [".5", "2"], [" 1", "2"], ["1e3"], ["", None]]
    rows = [([rng.choice(kind) for kind in kinds][: rng.choice([len(kinds), 5])],) for _ in range(60)]
    found = column_types(spark.createDataFrame(rows, "fields array<string>").repartition(3), len(kinds)).collect()
    for r in found:
        values = [row[r.position - 1] if r.position <= len(row) else None for row, in rows]
        assert (r.data_type, r.n_present) == (_type_by_rules(values), sum(bool(v) for v in values)), kinds[r.position - 1]
        assert r.n_present + r.n_missing == len(rows)
    assert len(found) == len(kinds)


def test_typed_keeps_other_columns(spark):
    rows = spark.createDataFrame([("a", ["1", "", "x"])], "name string, fields array<string>")
    assert typed(rows, {1: "bigint", 2: "double", 3: "string", 4: "string"}).first().asDict() == {
        "name": "a", "field_1": 1, "field_2": None, "field_3": "x", "field_4": None}

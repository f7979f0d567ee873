"""Readers of files on storage and the general lookup accessor."""

from __future__ import annotations

import os

import pytest

from sieve.operators.clean import sanitize_names
from sieve.sources.landing import DECLARED, read_delimited
from sieve.sources.lookups import lookup_values, read_lookup


def test_read_delimited_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rooms.psv")
    # Made-up rows of a rooms upload in Latin-1 with bare CR line ends.
    text = ("11|2024|7|100||A|300|310|Caf\xe9|3|12|Y|N|0|20240115\r"
            "11|2024|7|101||A|300|310|\"Lab|wet\"|3|12|Y|N|0|20240115\r")
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = read_delimited(spark, path, DECLARED["rooms"], encoding="ISO-8859-1").collect()
    assert [r.R_NAME for r in rows] == ["Caf\xe9", "Lab|wet"]
    assert [r.R_NUMBER for r in rows] == ["100", "101"]


def test_read_lookup_and_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "codes.psv")
    # A made-up code list: a retired code, a NULL flag and the text NULL.
    with open(path, "w") as fh:
        fh.write("Code|Name|Inactive\r\nA |Alpha|N\r\nB|Beta|Y\r\nC|Gamma|NULL\r\nNULL|None|N\r\n")
    lookup = read_lookup(spark, path)
    assert {r.value for r in lookup_values(lookup, "Code", "Inactive = 'N'").collect()} == {"A"}
    assert {r.value for r in lookup_values(lookup, "Code").collect()} == {"A", "B", "C"}


def test_sanitize_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Last Name (Surname)` int, `CCN Visa / AMEX` int")
    assert sanitize_names(df).columns == ["Last Name _Surname_", "CCN Visa _ AMEX"]
    clash = spark.createDataFrame([(1, 2)], "`a(b` int, `a)b` int")
    with pytest.raises(ValueError):
        sanitize_names(clash)

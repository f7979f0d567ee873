"""Large delimited files give the rows that small ones do (made-up rows)."""

from __future__ import annotations

import os

import pytest

from sieve.plans.landing import load_folder
from sieve.sources.landing import DECLARED
from sieve.sources.large_text import numbered_lines

LINE = 'ÉCOLE{0}|1|O|2025|"Hall | {0}"|{0}|H|1990||10|1|5|0|7|N'


def write(folder, name, data):
    path = f"{folder}/landing/buildings/1206/2025/01/01/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture()
def folder(spark, scratch_dir):
    lines = [LINE.format(i) for i in range(3000)]
    lines[7] = "short|row"
    lines[1500] = ""
    header = "|".join(DECLARED["buildings"])
    write(scratch_dir, "1/unix.psv", "\n".join(lines).encode())
    write(scratch_dir, "2/old mac+1.psv", ("\r".join([header, *lines]) + "\r").encode("latin-1"))
    write(scratch_dir, "3/marked.psv", b"\xef\xbb\xbf" + "\r\n".join([header, *lines, "", ""]).encode())
    write(scratch_dir, "4/scan.pdf", b"%PDF\x00" * 5000)
    write(scratch_dir, "5/small.psv", LINE.format("x").encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield f"{scratch_dir}/landing"
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_same_rows_by_ranges(spark, folder):
    whole = load_folder(spark, folder, "buildings")
    ranges = load_folder(spark, folder, "buildings", large_bytes=1000)
    assert numbered_lines(spark, folder, 1000).rdd.getNumPartitions() > 8
    want = sorted(map(str, whole.collect()))
    assert len(want) == 3000 * 3 + 2 and sorted(map(str, ranges.collect())) == want

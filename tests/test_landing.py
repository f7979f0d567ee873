"""Landing files: profiles and typed loads of made-up uploads."""

from __future__ import annotations

import datetime as dt

from sieve.plans import landing
from sieve.sources.landing import profile_files

NOW = dt.datetime(2024, 8, 1)
SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _file(path, data: bytes):
    return (path, NOW, len(data), bytearray(data))


def test_profile_and_load(spark):
    header = "|".join(landing.DECLARED["rooms"])
    files = [
        # Made-up uploads in several layouts.
        _file("landing/rooms/11/2024/08/01/5/a.csv",
              ("\ufeff" + header + "\r\n11|2024|7|100||A|300|310|Office|3|\"2,097\"|Y|N|0|20240115\r\n").encode()),
        _file("landing/rooms/11/2024/08/01/6/b.txt",
              "11;2024;7;101;;A;300;310;\"Lab; wet\";3;12;Y;N;0;20240115\r11;2024;7\r".encode("latin-1")),
        _file("landing/rooms/11/2024/08/01/7/c.dat", "11\t2024\t7\t102\t\tA\t300\t310\tCaf\xe9\t1\t5\tY\tN\t0\t0000\n".encode("latin-1")),
        _file("landing/rooms/11/2024/08/01/8/d.bin", b"\x00\x01\x02binary"),
        _file("landing/rooms/11/2024/08/01/9/e.csv", b""),
    ]
    df = spark.createDataFrame(files, SCHEMA)
    prof = {r.path.split("/")[-1]: r for r in profile_files(df).collect()}
    assert (prof["a.csv"].format, prof["a.csv"].encoding, prof["a.csv"].line_end,
            prof["a.csv"].delimiter, prof["a.csv"].has_header) == ("text", "utf-8-bom", "CRLF", "|", True)
    assert (prof["b.txt"].line_end, prof["b.txt"].delimiter, prof["b.txt"].has_header) == ("CR", ";", False)
    assert (prof["c.dat"].encoding, prof["c.dat"].delimiter) == ("iso-8859-1", "\t")
    assert prof["d.bin"].format == "unknown" and prof["e.csv"].format == "empty"
    rows = {(r.path.split("/")[-1], r.row_no): r for r in landing.load_kind(df, "rooms").collect()}
    assert set(rows) == {("a.csv", 1), ("b.txt", 1), ("b.txt", 2), ("c.dat", 1)}
    a = rows[("a.csv", 1)]
    assert (a.pk, a.R_AREA, a.R_SUFFIX, a.malformed) == (5, 2097, "", False)
    b = rows[("b.txt", 1)]
    assert (b.R_NAME, b.R_AREA, b.malformed) == ("Lab; wet", 12, False)
    short = rows[("b.txt", 2)]
    assert short.malformed and short.R_NUMBER is None and short.raw == "11;2024;7"
    assert rows[("c.dat", 1)].R_NAME == "Caf\xe9"

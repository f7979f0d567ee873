"""Round trip: submission rows rendered as uploads in every supported layout
load back to the same values."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sieve.plans import landing

NOW = dt.datetime(2024, 8, 1)
SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
TEXT_COLS = ("R_INST", "R_YEAR", "R_BUILD_NUMBER", "R_NUMBER", "R_SUFFIX", "R_GROUP1",
             "R_USE_CATEGORY", "R_USE_CODE", "R_NAME", "R_DISAB_ACC", "R_PRORATION",
             "R_UPDATE_DATE")
LAYOUTS = [
    ("|", "\r", "utf-8", False),
    (",", "\r\n", "utf-8-sig", True),
    (";", "\n", "latin-1", False),
    ("\t", "\r\n", "utf-8", True),
]


def _render(rows, delimiter, line_end, encoding, header):
    buf = io.StringIO()
    writer = csv.writer(buf, delimiter=delimiter, lineterminator=line_end,
                        quoting=csv.QUOTE_MINIMAL)
    if header:
        writer.writerow(landing.DECLARED["rooms"])
    for r in rows:
        writer.writerow(["" if r[c] is None else r[c] for c in landing.DECLARED["rooms"]])
    return buf.getvalue().encode(encoding, errors="replace")


def _parquet_bytes(rows):
    table = pa.table({c: [None if r[c] is None else str(r[c]) for r in rows]
                      for c in landing.DECLARED["rooms"]})
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


@pytest.mark.parametrize("layout", range(len(LAYOUTS) + 1))
def test_rooms_round_trip(spark, data_dir, layout):
    rooms = spark.read.parquet(f"{data_dir}/sf0.001/rooms.parquet")
    pk = rooms.groupBy("pk").count().orderBy("count", ascending=False).first().pk
    rows = [r.asDict() for r in rooms.where(rooms.pk == pk).collect()]
    # Text cells are compared as written; latin-1 cannot hold every name.
    if layout < len(LAYOUTS):
        delimiter, line_end, encoding, header = LAYOUTS[layout]
        data = _render(rows, delimiter, line_end, encoding, header)
        name = "rooms.txt"
    else:
        data, name, encoding = _parquet_bytes(rows), "rooms.parquet", "utf-8"
    path = f"landing/rooms/1/2024/08/01/{pk}/{name}"
    files = spark.createDataFrame([(path, NOW, len(data), bytearray(data))], SCHEMA)
    got = landing.load_kind(files, "rooms").orderBy("row_no").collect()
    assert len(got) == len(rows)
    for want, r in zip(rows, got):
        assert r.pk == pk and not r.malformed
        for c in TEXT_COLS:
            expected = "" if want[c] is None else want[c]
            if encoding == "latin-1":
                expected = expected.encode("latin-1", errors="replace").decode("latin-1")
            if layout == len(LAYOUTS) and want[c] is None:
                expected = None
            assert r[c] == expected, (c, r[c], expected)
        for c in ("R_STATIONS", "R_AREA", "R_PRORATED_AREA"):
            assert r[c] == want[c], (c, r[c], want[c])

"""Uploads with inner quotes, damaged files and real folders (all made up)."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from sieve.plans import landing
from sieve.sources.landing import read_landing

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
SHEET = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
         '<row><c r="A1" t="inlineStr"><is><t>R_INST</t></is></c><c r="B1" t="inlineStr"><is><t>R_YEAR</t>'
         '</is></c></row><row><c r="A2"><v>11</v></c><c r="I2" t="inlineStr"><is><t>North &amp; "A"</t></is>'
         '</c><c r="K2"><v>2,097</v></c></row></sheetData></worksheet>')


def files(spark, **contents):
    rows = [(f"landing/{name}", dt.datetime(2024, 8, 1), len(data), data) for name, data in contents.items()]
    return spark.createDataFrame(rows, SCHEMA)


def room_line(name, sep="|"):
    return sep.join(["11", "2024", "1", "100", "", "A", "300", "310", name, "4", "2", "Y", "N", "0", ""])


@pytest.mark.parametrize("written, text", [
    ('5" pipe room', '5" pipe room'), ('Bldg "B"', 'Bldg "B"'), ('"A" wing', '"A" wing'),
    ('"a|b ""c"""', 'a|b "c"'), ('"A" or "B"', '"A" or "B"'), ('""', ""), ('"', '"'), ('"open', '"open')])
def test_quotes_inside_fields_survive(spark, written, text):
    data = (room_line(written) + "\n" + room_line("last") + "\n").encode()
    rows = landing.load_kind(files(spark, **{"rooms/1/2024/08/01/7/r.txt": data}), "rooms").collect()
    assert [(r["R_NAME"], r["malformed"], r["R_UPDATE_DATE"]) for r in rows] == [
        (text, False, ""), ("last", False, "")]


def workbook(sheet):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return out.getvalue()


def test_damage_costs_only_its_own_file(spark):
    good = workbook(SHEET)
    table = files(spark, **{
        "rooms/1/2024/08/01/1/good.xlsx": good, "rooms/1/2024/08/01/2/cut.xlsx": good[:60],
        "rooms/1/2024/08/01/3/bad.parquet": b"PAR1 and no more", "rooms/1/2024/08/01/4/odd.xlsx": workbook("<a"),
        "rooms/1/2024/08/01/5/bom.txt": b"\xef\xbb\xbf" + room_line("Café").encode("latin-1")})
    rows = {r["pk"]: r for r in landing.load_kind(table, "rooms").collect()}
    assert set(rows) == {1, 5}
    assert (rows[1]["R_INST"], rows[1]["R_YEAR"], rows[1]["R_NAME"], rows[1]["R_AREA"]) == (
        "11", "", 'North & "A"', 2097)
    assert rows[5]["R_NAME"] == "Caf�"
    assert {r["path"][-10:] for r in landing.damaged_files(table).collect()} == {
        "2/cut.xlsx", "ad.parquet", "4/odd.xlsx"}
    assert landing.schema_differences(table).count() == 0


def test_real_folder_loads_and_archives(spark, scratch_dir):
    name = "rooms/1/2024/08/01/7/r 1.txt"
    os.makedirs(os.path.dirname(f"{scratch_dir}/landing/{name}"))
    with open(f"{scratch_dir}/landing/{name}", "w") as out:
        out.write(room_line("Lab"))
    found = read_landing(spark, f"{scratch_dir}/landing")
    assert [(r["path"], r["pk"], r["R_NAME"]) for r in landing.load_kind(found, "rooms").collect()] == [
        (f"landing/{name}", 7, "Lab")]
    for expected in (True, False):
        written = landing.archive_files(found, f"{scratch_dir}/archive", f"{scratch_dir}/error").collect()
        assert [r["written"] for r in written] == [expected]
    with open(f"{scratch_dir}/archive/landing/{name}") as kept:
        assert kept.read() == room_line("Lab")

"""Coded room and course rules against a row-by-row version."""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from sieve.plans import rooms, rule_packs
from sieve.sources.tables import Tables

KINDS = {"rooms": {"missing", "invalid", "exceeds", "repeated", "orphan"},
         "courses": {"missing", "invalid", "exceeds", "repeated"}}


def strip(v):
    return v.strip(" ") if isinstance(v, str) else v


def definitions(con, table, prefixes):
    """{(code, kind, fields, domain): state} by the rows as they are kept."""
    codes = {strip(r[0]).lower() for r in con.sql("SELECT Table_Name FROM rule_catalog").fetchall()}
    codes = {c for c in codes if re.match("[a-z]*", c)[0] in prefixes}
    columns = {c.upper() for c in con.sql(f"SELECT * FROM {table} LIMIT 0").columns} - {"PK"}
    lists = {strip(r[0]) for r in con.sql("SELECT list_name FROM code_lists").fetchall()}
    found = {}
    for code, kind, fields, domain in con.sql("SELECT * FROM rule_definitions").fetchall():
        code, kind, domain = strip(code).lower(), strip(kind), strip(domain)
        fields = [(strip(f) or "").upper() for f in fields]
        if code not in codes:
            continue
        ready = (kind in KINDS[table] and set(fields) <= columns and len(fields) >= 1
                 and (kind != "invalid" or len(fields) == 1 and domain in lists)
                 and (kind != "exceeds" or len(fields) == 2))
        found[code, kind, ",".join(fields), domain] = "ready" if ready else "broken"
    return found | {(c, None, None, None): "undefined" for c in codes - {k[0] for k in found}}


def number(v):
    v = str(v) if v is not None else ""
    return Decimal(v) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("pack, codes, run", [
    (rule_packs.ROOMS, rule_packs.room_rule_codes, rule_packs.validate_room_batch),
    (rule_packs.COURSES, rule_packs.course_rule_codes, rule_packs.validate_course_batch)])
def test_pack_row_by_row(spark, data_dir, folder, pack, codes, run):
    root, con = f"{data_dir}/{folder}", duckdb.connect()
    for t in (pack.table, "rule_catalog", "rule_definitions", "code_lists"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    listed = codes(spark, root).collect()
    assert {(r["code"], r["kind"], r["fields"], r["domain"]): r["state"] for r in listed} == definitions(
        con, pack.table, pack.prefixes)
    assert len(listed) == len({(r["code"], r["kind"], r["fields"], r["domain"]) for r in listed})

    valid = {(strip(n), strip(c)) for n, c in con.sql(
        "SELECT list_name, code FROM code_lists WHERE trim(inactive, ' ') = 'N'").fetchall()
        if strip(c) not in (None, "NULL")}
    table = con.sql(f"SELECT * FROM {pack.table}")
    rows = [dict(zip(table.columns, map(strip, r))) for r in table.fetchall()]
    orphans = Counter()
    if pack.table == "rooms":
        orphans = Counter(tuple(r) for r in rooms.orphan_rooms(spark, root).collect())
    want = Counter()
    for rule in listed:
        if not (rule["active"] and rule["state"] == "ready"):
            continue
        fields = rule["fields"].split(",")
        same = Counter((r["pk"], *(r[f] for f in fields)) for r in rows)
        for r in rows:
            v = [r[f] for f in fields]
            flagged = {
                "missing": lambda: all(x in (None, "") for x in v),
                "invalid": lambda: v[0] not in (None, "") and (rule["domain"], str(v[0])) not in valid,
                "exceeds": lambda: None not in (n := list(map(number, v))) and n[0] > n[1],
                "repeated": lambda: same[(r["pk"], *v)] > 1,
                "orphan": lambda: orphans[tuple(r[c] for c in (
                    "pk", "R_INST", "R_YEAR", "R_BUILD_NUMBER", "R_NUMBER"))] > 0,
            }[rule["kind"]]()
            if flagged:
                record = {c: r[c] for c in (*pack.identity, *fields) if r[c] is not None}
                want[r["pk"], rule["code"], rule["severity"], json.dumps(record, sort_keys=True)] += 1
    got = Counter((r["pk"], r["code"], r["severity"], json.dumps(json.loads(r["record"]), sort_keys=True))
                  for r in run(spark, root).collect())
    assert got == want


def test_counting_repeated_values_builds_no_records(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001").with_frames(
        courses=spark.createDataFrame(
            [(1, "ART", "101", "A", "t"), (1, "ART", "101", "B", "t"), (2, "ART", "101", "A", "t")],
            "pk bigint, C_CRS_SBJ string, C_CRS_NUM string, C_CRS_SEC string, C_TERM string"),
        rule_catalog=spark.createDataFrame(
            [("c01a", "1", "Fatal", "N")], "Table_Name string, Table_Order string, Results string, Inactive string"),
        rule_definitions=spark.createDataFrame(
            [("c01a", "repeated", ["C_TERM", "C_CRS_NUM"], None)],
            "code string, kind string, fields array<string>, domain string"))
    found = rule_packs.run_pack(tables, rule_packs.COURSES)
    assert sorted(json.loads(r["record"])["C_CRS_SEC"] for r in found.collect()) == ["A", "B"]
    counts = found.groupBy("pk", "severity").count()
    assert [tuple(r) for r in counts.collect()] == [(1, "fatal", 2)]
    assert "record" not in counts._jdf.queryExecution().optimizedPlan().toString()

"""Queries checked against plain Python versions computed from the same rows."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from sieve.plans import landing, production, reports, rooms
from sieve.plans.buildings import validate_buildings
from sieve.sources.tables import Tables

FOLDERS = ["sf0.001", "odd"]


def _nearest_rank(values, q):
    values = sorted(values)
    q = min(max(q, 0.0), 1.0)
    return values[max(1, math.ceil(q * len(values))) - 1]


def _check_quantiles(got_row, values, names):
    for q, name in zip((0.5, 0.9, 0.99), names):
        lo, hi = _nearest_rank(values, q - 0.01), _nearest_rank(values, q + 0.01)
        assert lo - 1e-9 <= got_row[name] <= hi + 1e-9, (name, got_row[name], lo, hi)


@pytest.mark.parametrize("folder", FOLDERS)
def test_room_area_quantiles(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{root}/rooms.parquet").collect():
        if r.R_AREA is not None and r.R_AREA > 0:
            cat = (r.R_USE_CATEGORY or "").strip(" ") or None
            groups[cat].append(float(r.R_AREA))
    got = {r.R_USE_CATEGORY: r for r in rooms.room_area_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for cat, values in groups.items():
        assert got[cat].n_rooms == len(values)
        _check_quantiles(got[cat], values, ("p50", "p90", "p99"))


def _strip(v):
    return v.strip(" ") if isinstance(v, str) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_production_upsert(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = Tables(spark, root)
    approved = {r.pk for r in production.approved_pks(t.submissions, t.approvals).collect()}
    uploaded = {}
    for r in spark.read.parquet(f"{root}/submissions.parquet").collect():
        uploaded[r.pk] = min(uploaded.get(r.pk, r.uploaded_at), r.uploaded_at)
    per_pk = defaultdict(list)
    for r in spark.read.parquet(f"{root}/buildings.parquet").collect():
        if r.pk not in approved:
            continue
        row = {k: _strip(v) for k, v in r.asDict().items()}
        key = (row["B_INST"], row["B_YEAR"], row["B_NUMBER"])
        if all(key):
            per_pk[(r.pk, key)].append(row)
    winners = {}
    for (pk, key), rows_ in per_pk.items():
        if len(rows_) == 1 and (key not in winners or (uploaded[pk], pk) > winners[key][0]):
            winners[key] = ((uploaded[pk], pk), rows_[0])
    registry = spark.read.parquet(f"{root}/building_registry.parquet").collect()
    kept = Counter()
    for r in registry:
        key = tuple(_strip(r[c]) for c in ("B_INST", "B_YEAR", "B_NUMBER"))
        if key not in winners:
            kept[(r.B_INST, r.B_YEAR, r.B_NUMBER, r.pk)] += 1
    for key, ((_, pk), row) in winners.items():
        kept[(row["B_INST"], row["B_YEAR"], row["B_NUMBER"], pk)] += 1
    got = Counter((r.B_INST, r.B_YEAR, r.B_NUMBER, r.pk)
                  for r in production.production_upsert(spark, root).collect())
    assert got == kept


def _profile(path: str, data: bytes):
    if not data:
        return ("empty", None, None, None, None)
    if data[:4] == b"PAR1":
        return ("parquet", None, None, None, None)
    if data[:4] == b"PK\x03\x04":
        return ("xlsx", None, None, None, None)
    if any(b < 0x20 and b not in (9, 10, 13) for b in data):
        return ("unknown", None, None, None, None)
    if data[:3] == b"\xef\xbb\xbf":
        enc, text = "utf-8-bom", data[3:].decode("utf-8")
    else:
        try:
            enc, text = "utf-8", data.decode("utf-8")
        except UnicodeDecodeError:
            enc, text = "iso-8859-1", data.decode("latin-1")
    import re
    m = re.search(r"\r\n|\r|\n", text)
    line_end = {"\r\n": "CRLF", "\r": "CR", "\n": "LF"}[m.group(0)] if m else None
    lines = re.split(r"\r\n|\r|\n", text)
    sample = "\n".join(lines[:100])
    counts = [(sample.count(d), -i, d) for i, d in enumerate((",", ";", "\t", "|"))]
    delim = max(counts)[2]
    kind = path.split("/")[1]
    declared = [c.lower() for c in landing.DECLARED.get(kind, ())]
    header = [c.strip(" ").lower() for c in lines[0].split(delim)] == declared if declared else False
    return ("text", enc, line_end, delim, header)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_profile(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    files = spark.read.parquet(f"{root}/landing_files.parquet").collect()
    want = {r.path: _profile(r.path, bytes(r.content)) for r in files}
    got = {r.path: (r.format, r.encoding, r.line_end, r.delimiter, r.has_header)
           for r in landing.landing_profile(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_messages_hold_every_finding(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = Tables(spark, root)
    findings = Counter((r.pk, r.code) for r in validate_buildings(t).collect())
    msgs = reports.findings_messages(spark, root).collect()
    seen = Counter()
    chunks = defaultdict(set)
    for m in msgs:
        body = json.loads(m.message)
        assert body["pk"] == m.pk and body["code"] == m.code
        assert 0 < m.n_rows == len(body["data"]) <= 1000
        assert all(isinstance(d, dict) and None not in d.values() for d in body["data"])
        seen[(m.pk, m.code)] += m.n_rows
        chunks[(m.pk, m.code)].add(m.chunk)
    assert seen == findings
    for key, n in findings.items():
        assert chunks[key] == set(range(math.ceil(n / 1000)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_board(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = Tables(spark, root)
    fatal = Counter(r.pk for r in validate_buildings(t).collect() if r.severity == "fatal")
    decisions = defaultdict(list)
    for r in spark.read.parquet(f"{root}/approvals.parquet").collect():
        decisions[r.pk].append((r.decided_at, r.decision.strip(" ").lower()))
    board = {r.pk: r for r in reports.submission_status_board(spark, root).collect()}
    pks = {r.pk for r in spark.read.parquet(f"{root}/submissions.parquet").collect()}
    assert set(board) == pks
    for pk, row in board.items():
        ds = decisions.get(pk)
        if ds:
            top = max(ts for ts, _ in ds)
            at_top = {d for ts, d in ds if ts == top}
            assert row.decision == (at_top.pop() if len(at_top) == 1 else "conflict")
        else:
            assert row.decision is None
        if row.file_type == "buildings":
            assert row.n_fatal == fatal.get(pk, 0)
            assert row.promotable == (row.decision == "approved" and row.n_fatal == 0)
        else:
            assert row.n_fatal is None and not row.promotable


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_schema(spark, data_dir, folder):
    import io

    import pyarrow.parquet as pq

    from sieve.operators.schema import schema_issues

    names = {"string": "string", "float": "float", "double": "double", "int64": "bigint",
             "int32": "int"}
    root = f"{data_dir}/{folder}"
    want = set()
    for r in spark.read.parquet(f"{root}/landing_files.parquet").collect():
        data = bytes(r.content)
        kind = r.path.split("/")[1]
        if data[:4] != b"PAR1" or kind not in landing.DECLARED:
            continue
        schema = pq.read_schema(io.BytesIO(data))
        actual = [(f.name, names.get(str(f.type), str(f.type))) for f in schema]
        declared = [(c, landing.declared_type(kind, c)) for c in landing.DECLARED[kind]]
        for issue in schema_issues(actual, declared):
            want.add((r.path, *issue))
    got = {(r.path, r.column_name, r.issue, r.expected_type, r.actual_type, r.expected_pos,
            r.actual_pos) for r in landing.check_schema(spark, root).collect()}
    assert got == want

"""Streams give the same answer whatever the batch boundaries and across a
stop and restart; checked against the same computation done in one batch."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from sieve.plans import buildings as B
from sieve.sources.tables import Tables
from sieve.streaming import arrival, decisions, siblings, state, uploads


def _split(table_path: str, folder: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in row order; return the file names."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _staged(all_parts: list[str], stage: str, upto: int) -> None:
    """Expose the first ``upto`` files in the watched folder."""
    os.makedirs(stage, exist_ok=True)
    for p in all_parts[:upto]:
        target = os.path.join(stage, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_daily_uploads_survive_restart(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    parts = _split(f"{root}/submissions.parquet", f"{scratch_dir}/parts", 5)
    stage = f"{scratch_dir}/watched"
    schema = spark.read.parquet(f"{root}/submissions.parquet").schema
    state, ckpt = f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    _staged(parts, stage, 2)
    uploads.run(spark, stage, schema, state, ckpt, max_files=1)
    _staged(parts, stage, 5)
    uploads.run(spark, stage, schema, state, ckpt, max_files=1)
    got = sorted(tuple(r) for r in uploads.result(spark, state).collect())
    whole = uploads.daily_table(uploads.per_submission(spark.read.parquet(f"{root}/submissions.parquet")))
    want = sorted(tuple(r) for r in whole.collect())
    assert got == want


def test_latest_decision_independent_of_batches(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    parts = _split(f"{root}/approvals.parquet", f"{scratch_dir}/parts", 4)
    stage = f"{scratch_dir}/watched"
    schema = spark.read.parquet(f"{root}/approvals.parquet").schema
    state, ckpt = f"{scratch_dir}/state", f"{scratch_dir}/ckpt"
    _staged(parts, stage, 1)
    decisions.run(spark, stage, schema, state, ckpt, max_files=1)
    _staged(parts, stage, 4)
    decisions.run(spark, stage, schema, state, ckpt, max_files=1)
    subs = spark.read.parquet(f"{root}/submissions.parquet")
    got = sorted(tuple(r) for r in decisions.result(spark, state, subs).collect())
    whole = decisions.current_table(
        decisions.per_submission(spark.read.parquet(f"{root}/approvals.parquet")), subs)
    assert got == sorted(tuple(r) for r in whole.collect())
    # Brute force over plain rows: the decision at the latest time, or conflict.
    rows = spark.read.parquet(f"{root}/approvals.parquet").collect()
    by_pk: dict = {}
    for r in rows:
        by_pk.setdefault(r.pk, []).append((r.decided_at, r.decision.strip().lower()))
    for pk, n, latest, decision, _ in got:
        ds = by_pk[pk]
        top = max(t for t, _ in ds)
        at_top = {d for t, d in ds if t == top}
        assert n == len(ds) and latest == top
        assert decision == (at_top.pop() if len(at_top) == 1 else "conflict")


def test_arrival_matches_batch_after_restart(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    parts = _split(f"{root}/submissions.parquet", f"{scratch_dir}/parts", 6)
    stage = f"{scratch_dir}/watched"
    tables = Tables(spark, root)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _staged(parts, stage, 3)
    arrival.run(spark, tables, stage, out, ckpt, max_files=2)
    _staged(parts, stage, 6)
    arrival.run(spark, tables, stage, out, ckpt, max_files=2)
    got = {(r.pk, r.code): r.n_findings for r in arrival.findings_counts(spark, out).collect()}
    batch = B.validate_buildings(tables).groupBy("pk", "code").count().collect()
    assert got == {(r.pk, r.code): r["count"] for r in batch}
    validated = [r.pk for r in arrival.status_rows(spark, out).collect()]
    assert len(validated) == len(set(validated))


def test_state_is_compacted(spark, scratch_dir):
    path = f"{scratch_dir}/state"
    for epoch in range(7):
        rows = [(k, epoch * 10 + k) for k in (0, epoch % 3)]
        df = spark.createDataFrame(sorted(set(rows)), "pk bigint, v int")
        for _ in range(1 + (epoch == 5)):  # a replayed batch changes nothing
            state.write_state(df, epoch, path, ["pk"], compact_every=3)
    assert sorted(state.written_epochs(spark, f"{path}_compact")) == [2, 5]
    assert {r["pk"]: r["v"] for r in state.current_state(spark, path, ["pk"]).collect()} == {0: 60, 1: 41, 2: 52}


def test_days_are_those_of_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        seen = spark.createDataFrame([(1,)], "pk bigint").selectExpr(
            "pk", "timestamp_micros(1722466800000000) AS uploaded_at", "'rooms' AS file_type",
            "timestamp_micros(1722466800000000) AS first_received", "1L AS n_events")
        assert str(uploads.daily_table(seen).first()["upload_date"]) == "2024-07-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_siblings_survive_restart(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.1/submissions.parquet"
    parts = _split(source, f"{scratch_dir}/parts", 6)
    stage, out, ckpt = f"{scratch_dir}/watched", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for upto in (2, 3, 6):
        _staged(parts, stage, upto)
        siblings.run(spark, stage, out, ckpt, max_files=1)
    got = siblings.alerts(spark, out).collect()
    first, last, files = {}, None, {}
    for r in spark.read.parquet(source).collect():
        last = max(last or r.received_at, r.received_at)
        if r.file_type in siblings.TYPES:
            first[r.pk] = min(first.get(r.pk, r.received_at), r.received_at)
            files[r.pk] = (r.batch_id, r.inst_id, r.file_type)
    wait, want = dt.timedelta(days=7), []
    for pk, (batch, inst, kind) in files.items():
        due = first[pk] + wait
        came = any(b == batch and k != kind and first[p] <= due for p, (b, _, k) in files.items())
        if not came and due < last:
            want.append((pk, batch, inst, kind, first[pk], due))
    assert sorted(map(tuple, got)) == sorted(want) and want

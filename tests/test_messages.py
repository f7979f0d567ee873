"""Findings messages: bounded chunks that hold every finding exactly once."""

from __future__ import annotations

import json
import math

from sieve.plans.reports import message_chunks


def test_chunks_are_bounded_and_complete(spark):
    rows = [(1, "b01a", json.dumps({"B_INST": str(i)})) for i in range(2345)]
    rows += [(1, "b02a", json.dumps({"B_INST": "x"}))] * 3
    rows += [(2, "b01a", json.dumps({"B_INST": "y"}))]
    findings = spark.createDataFrame(rows, "pk bigint, code string, record string")
    out = message_chunks(findings, None, rows_per_message=1000, spread=8).collect()
    by_key: dict = {}
    for r in out:
        msg = json.loads(r.message)
        assert msg["code"] == r.code and msg["pk"] == r.pk
        assert all(isinstance(x, dict) for x in msg["data"])
        assert len(msg["data"]) == r.n_rows <= 1000
        by_key.setdefault((r.pk, r.code), []).append((r.chunk, msg["data"]))
    assert set(by_key) == {(1, "b01a"), (1, "b02a"), (2, "b01a")}
    for key, n in [((1, "b01a"), 2345), ((1, "b02a"), 3), ((2, "b01a"), 1)]:
        chunks = sorted(c for c, _ in by_key[key])
        assert chunks == list(range(math.ceil(n / 1000)))
        assert sum(len(d) for _, d in by_key[key]) == n
    values = sorted(d["B_INST"] for _, data in by_key[(1, "b01a")] for d in data)
    assert values == sorted(str(i) for i in range(2345))

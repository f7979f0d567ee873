"""The audit against plain counts over the submitted rows."""

from __future__ import annotations

from collections import Counter

import pytest

from sieve.plans import production
from sieve.sources.tables import Tables

KEY = ("B_INST", "B_YEAR", "B_NUMBER")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_balance(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = Tables(spark, root)
    ok = {r["pk"]: (r["uploaded_at"], r["pk"]) for r in production.approved_pks(t.submissions, t.approvals).collect()}
    rows = Counter((r["pk"], *((r[c] or "").strip(" ") for c in KEY)) for r in t.buildings.collect() if r["pk"] in ok)
    winner = {}
    for (pk, *key), n in rows.items():
        if all(key) and n == 1:
            winner[tuple(key)] = max(winner.get(tuple(key), ok[pk]), ok[pk])
    want = {}
    for pk in ok:
        own = {k[1:]: n for k, n in rows.items() if k[0] == pk}
        total = sum(own.values())
        blank = sum(n for k, n in own.items() if not all(k))
        repeated = sum(n for k, n in own.items() if all(k) and n > 1)
        merged = sum(all(k) and n == 1 and winner[k] == ok[pk] for k, n in own.items())
        want[pk] = (total, total, merged, blank, repeated, total - merged - blank - repeated, True)
    got = production.promotion_audit(spark, root).collect()
    assert len(got) == len(want) and {r["pk"]: tuple(r)[2:] for r in got} == want


def test_missing_rows_show(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    staged = production.promote_approved(spark, t.root)
    found = production.audit(production.approved_pks(t.submissions, t.approvals), staged, staged.limit(0),
                             production.production_upsert(spark, t.root), t.buildings)
    assert found.where("balanced").where("n_staged > 0").count() == 0

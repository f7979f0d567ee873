"""Each building rule against its reference SQL on the sample tables, plus
the fused suite against the rules run one by one."""

from __future__ import annotations

import json

import pytest
from _compare import assert_same, duck

from sieve.plans import buildings as B
from sieve.plans import buildings_sql
from sieve.sources.catalog import catalog_by_code
from sieve.sources.tables import Tables

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("code", B.RULE_CODES)
def test_rule_matches_reference_sql(spark, data_dir, folder, code):
    root = f"{data_dir}/{folder}"
    got = B.rule_frame(Tables(spark, root), code)
    assert got.columns == ["pk", *B.rule_columns(code)]
    sql = getattr(buildings_sql, f"RULE_{code.upper()}_SQL")
    assert_same(got, duck(root), sql)


def _norm_record(rec: dict) -> str:
    out = {k: (float(f"{v:.6g}") if isinstance(v, float) else v) for k, v in rec.items()
           if v is not None}
    return json.dumps(out, sort_keys=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fused_suite_equals_union_of_single_rules(spark, data_dir, folder):
    tables = Tables(spark, f"{data_dir}/{folder}")
    fused = B.validate_buildings(tables)
    got = sorted((r.pk, r.code, r.severity, _norm_record(json.loads(r.record)))
                 for r in fused.collect())
    catalog = {r.code: (r.severity, r.active)
               for r in catalog_by_code(tables.rule_catalog).collect()}
    want = []
    for code in B.RULE_CODES:
        severity, active = catalog.get(code, (B.RULE_SEVERITY[code], True))
        if not active:
            continue
        cols = B.rule_columns(code)
        for r in B.rule_frame(tables, code).collect():
            want.append((r.pk, code, severity, _norm_record({c: r[c] for c in cols})))
    assert got == sorted(want)

"""What resubmissions mended, and codes that can't run, against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sieve.plans.buildings import RULE_CODES, validate_buildings
from sieve.plans.reports import resubmission_findings
from sieve.plans.rule_packs import course_rule_codes, room_rule_codes, unusable_rule_report
from sieve.sources.catalog import catalog_by_code
from sieve.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unusable_codes(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    tables = Tables(spark, root)
    states = {}
    for r in [*room_rule_codes(spark, root).collect(), *course_rule_codes(spark, root).collect()]:
        states.setdefault(r["code"], Counter())[r["state"]] += 1
    covered = {p: tables[t].select("pk").distinct().count()
               for p, t in (("b", "buildings"), ("r", "rooms"), ("c", "courses"), ("sc", "courses"))}
    want = []
    for r in catalog_by_code(tables.rule_catalog).where("active").withColumn(
            "prefix", F.regexp_extract("code", "^([a-z]*)", 1)).collect():
        n = states.get(r["code"], Counter())
        if n["broken"] or not n["ready"] and r["code"] not in RULE_CODES:
            want.append((r["code"], r["severity"], "broken" if n["broken"] else "undefined", n["ready"], n["broken"],
                         covered.get(r["prefix"], 0)))
    got = sorted(map(tuple, unusable_rule_report(spark, root).collect()), key=str)
    assert got == sorted(want, key=str) and {r[2] for r in got} == {"broken", "undefined"}

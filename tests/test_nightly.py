"""Nightly validation against batch validation of what had arrived by each day."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from sieve.plans.buildings import validate_buildings
from sieve.plans.nightly import KINDS, nightly_validation, run_nightly
from sieve.plans.rule_packs import COURSES, ROOMS, run_pack
from sieve.sinks.writers import current_findings
from sieve.sources.tables import Tables


def batch(tables):
    """``{pk: (findings, fatal)}`` by the three jobs over whole tables."""
    jobs = (validate_buildings(tables), run_pack(tables, ROOMS), run_pack(tables, COURSES))
    return {r["pk"]: (r["n"], r["fatal"]) for found in jobs for r in found.groupBy("pk").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "fatal").alias("fatal")).collect()}


def test_last_rows_are_those_of_the_batch_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = nightly_validation(spark, root).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r["run_date"]):
        assert r["reason"] == ("sibling" if r["pk"] in last else "new")
        last[r["pk"]] = (r["n_findings"], r["n_fatal"])
    want = batch(Tables(spark, root))
    assert {pk: n for pk, n in last.items() if n[0]} == {pk: n for pk, n in want.items() if pk in last}
    assert len({(r["run_date"], r["pk"]) for r in rows}) == len(rows)


def test_every_day_equals_a_batch_of_what_had_arrived(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    again = nightly_validation(spark, root).where("reason = 'sibling'").cache()
    day = again.agg(F.min("run_date")).first()[0]
    tables = Tables(spark, root)
    by_then = tables.submissions.where(F.to_date("received_at") <= F.lit(day))
    first = nightly_validation(spark, root).where(F.col("run_date") == F.lit(day)).collect()
    pks = spark.createDataFrame([(r["pk"],) for r in first], "pk bigint")
    near = by_then.join(by_then.join(pks, "pk").select("batch_id").distinct(), "batch_id").select("pk").distinct().cache()
    want = batch(tables.with_frames(submissions=by_then, **{k: tables[k].join(near, "pk", "left_semi") for k in KINDS}))
    assert {r["pk"]: (r["n_findings"], r["n_fatal"]) for r in first if r["n_findings"]} == {
        r["pk"]: want[r["pk"]] for r in first if r["pk"] in want}


def test_a_second_run_checks_nothing_until_something_changes(spark, data_dir, scratch_dir):
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/out"
    shutil.copytree(f"{data_dir}/sf0.001", root)
    everything = run_nightly(spark, root, out)
    columns = ["pk", "code", "severity", "record"]
    first = sorted(map(str, current_findings(spark, f"{out}/findings").select(columns).collect()))
    assert everything > 0 and first
    assert run_nightly(spark, root, out) == 0
    tables = Tables(spark, root)
    pk = tables.buildings.select(F.min("pk")).first()[0]
    tables.submissions.where(F.col("pk") != pk).coalesce(1).write.parquet(f"{scratch_dir}/fewer")
    late = f"{scratch_dir}/late"
    shutil.copytree(f"{data_dir}/sf0.001", late)
    os.chmod(late, 0o755)  # the given tables may be read-only
    os.remove(f"{late}/submissions.parquet")
    shutil.copytree(f"{scratch_dir}/fewer", f"{late}/submissions.parquet")
    grown = f"{scratch_dir}/grown"
    before = run_nightly(spark, late, grown)
    assert before == everything - 1
    assert 1 <= run_nightly(spark, root, grown) <= 2  # the late file, and its rooms file if it has one
    assert sorted(map(str, current_findings(spark, f"{grown}/findings").select(columns).collect())) == first

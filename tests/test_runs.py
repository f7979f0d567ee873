"""Writing jobs: reruns add nothing, only approved submissions load, and the
production upsert keeps one current row per key in a new version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sieve.plans import production, runs
from sieve.plans.landing import archive_files, archive_manifest
from sieve.sinks.writers import current_findings, latest_version
from sieve.sources.tables import Tables
from _tables import BUILDINGS, ROOMS, SUBMISSIONS, building, room, write_tables


def test_promotion_is_idempotent(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    table = "promoted_buildings_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    added = runs.run_promotion(spark, root, f"{scratch_dir}/staging", table)
    again = runs.run_promotion(spark, root, f"{scratch_dir}/staging", table)
    approved = production.approved_pks(Tables(spark, root).submissions,
                                       Tables(spark, root).approvals)
    loaded = spark.table(table)
    assert again == 0
    assert loaded.select("pk").distinct().count() == added
    assert loaded.join(approved, "pk", "left_anti").count() == 0
    staged = spark.read.parquet(f"{scratch_dir}/staging")
    assert staged.count() == loaded.count()
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_upsert_versions_and_rerun(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    registry_root = f"{scratch_dir}/registry"
    first = runs.run_production_upsert(spark, root, registry_root)
    second = runs.run_production_upsert(spark, root, registry_root)
    assert first.removeprefix("file:") == second.removeprefix("file:")
    version = latest_version(spark, registry_root)
    assert version is not None and version[0] == 1
    current = spark.read.parquet(version[1])
    # Every key loaded from an approved submission now has exactly one row.
    ok = production.approved_pks(Tables(spark, root).submissions, Tables(spark, root).approvals)
    winners = current.join(ok.select("pk"), "pk", "left_semi")
    per_key = current.join(winners.select("B_INST", "B_YEAR", "B_NUMBER").distinct(),
                           ["B_INST", "B_YEAR", "B_NUMBER"]).groupBy(
        "B_INST", "B_YEAR", "B_NUMBER").count()
    assert per_key.where(F.col("count") != 1).count() == 0


def test_validation_run_writes_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    out = runs.ValidationOutputs(
        findings=f"{scratch_dir}/findings", outbox="outbox_test", status_table="status_test",
        schema_report=f"{scratch_dir}/schema")
    for table in (out.outbox, out.status_table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    runs.run_building_validation(spark, root, out)
    first = (spark.table(out.outbox).count(), spark.table(out.status_table).count())
    runs.run_building_validation(spark, root, out)
    assert (spark.table(out.outbox).count(), spark.table(out.status_table).count()) == first
    findings = current_findings(spark, out.findings)
    from sieve.plans.buildings import validate_buildings
    assert findings.count() == validate_buildings(Tables(spark, root)).count()
    keys = spark.table(out.outbox).select("pk", "code", "chunk")
    assert keys.count() == keys.distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/schema/tables").count() == 0
    for table in (out.outbox, out.status_table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_schema_issues_kinds():
    from sieve.operators.schema import schema_issues
    declared = [("A", "string"), ("B", "float"), ("C", "string")]
    actual = [("a", "string"), ("C", "string"), ("b", "double"), ("D", "int")]
    got = {(c.upper(), issue) for c, issue, *_ in schema_issues(actual, declared)}
    assert got == {("B", "retyped"), ("B", "moved"), ("C", "moved"), ("D", "extra")}
    assert {(c, i) for c, i, *_ in schema_issues([("A", "string")], declared)} == {
        ("B", "missing"), ("C", "missing")}


def test_person_outputs_rejoin_to_input(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    runs.run_person_routing(spark, root, f"{scratch_dir}/mpi", f"{scratch_dir}/di")
    mpi = spark.read.parquet(f"{scratch_dir}/mpi")
    di = spark.read.parquet(f"{scratch_dir}/di")
    both = mpi.join(di.drop("pk"), "row_key")
    records = spark.read.parquet(f"{root}/person_records.parquet")
    assert mpi.count() == di.count() == both.count() == records.count()
    rebuilt = both.select("pk", F.col("first_name"), F.col("last_name").alias("last_name_surname"),
                          F.col("ssn"), F.col("email_address"))
    original = records.select("pk", "first_name", "last_name_surname", "ssn", "email_address")
    assert rebuilt.exceptAll(original).count() == 0 and original.exceptAll(rebuilt).count() == 0


def test_landing_load_keeps_bytes_and_review_rows(spark, data_dir, scratch_dir):
    import hashlib
    import os

    root = f"{data_dir}/sf0.01"
    files = spark.read.parquet(f"{root}/landing_files.parquet")
    args = (f"{scratch_dir}/rooms", f"{scratch_dir}/review", f"{scratch_dir}/archive",
            f"{scratch_dir}/error")
    runs.run_landing_load(spark, files, "rooms", *args)
    for r in files.collect():
        zones = [z for z in ("archive", "error") if os.path.exists(f"{scratch_dir}/{z}/{r.path}")]
        assert len(zones) == 1
        with open(f"{scratch_dir}/{zones[0]}/{r.path}", "rb") as fh:
            assert hashlib.sha256(fh.read()).hexdigest() == hashlib.sha256(r.content).hexdigest()
    manifest = {r.path: r.zone for r in archive_manifest(files).collect()}
    for path, zone in manifest.items():
        assert os.path.exists(f"{scratch_dir}/{zone}/{path}")
    # A second run writes nothing new.
    assert archive_files(files, f"{scratch_dir}/archive", f"{scratch_dir}/error").where(
        "written").count() == 0
    loaded = spark.read.parquet(f"{scratch_dir}/rooms")
    assert loaded.count() > 0


def test_outbox_publishes_each_message_once(spark, scratch_dir):
    from sieve.sinks.writers import publish_outbox

    # Made-up messages standing in for findings.
    outbox = spark.createDataFrame(
        [(1, "b01a", 0, '{"code":"b01a"}'), (1, "b01a", 1, '{"code":"b01a"}'),
         (2, "b02a", 0, '{"code":"b02a"}')], "pk bigint, code string, chunk int, message string")
    acks = f"{scratch_dir}/acks"
    publish_outbox(outbox, lambda key, message: f"ack-{key}", acks)
    publish_outbox(outbox, lambda key, message: f"again-{key}", acks)
    got = sorted((r.message_key, r.ack) for r in spark.read.parquet(acks).collect())
    assert got == [("1:b01a:0", "ack-1:b01a:0"), ("1:b01a:1", "ack-1:b01a:1"),
                   ("2:b02a:0", "ack-2:b02a:0")]


def test_corrected_submission_ends_without_findings(spark, data_dir, scratch_dir):
    when = dt.datetime(2024, 8, 1)
    subs = [(i, i, 1, "11", "buildings", "p", when, when) for i in (1, 2)]
    out = runs.ValidationOutputs(findings=f"{scratch_dir}/found", outbox="outbox_fixed", status_table="status_fixed")
    for turn, name in enumerate(("", "Hall")):
        root = write_tables(
            spark, f"{scratch_dir}/{turn}", f"{data_dir}/sf0.001", submissions=(subs, SUBMISSIONS),
            buildings=([building(1, name=name), building(2, name="")], BUILDINGS), rooms=([room(9)], ROOMS))
        chosen = spark.createDataFrame([(1,)], "pk bigint") if turn else None
        runs.run_building_validation(spark, root, out, pks=chosen)
        blank = current_findings(spark, out.findings).where("code = 'b05a'").select("pk").collect()
        assert sorted(r["pk"] for r in blank) == ([2] if turn else [1, 2])

"""End-to-end jobs that write their results: building validation, promotion
of approved submissions, the direct course load and the production upsert.

Each job takes the folder of input tables and output locations as
arguments, reads every lookup once per run, and can be rerun safely: outputs
are replaced per submission or appended only for keys not yet written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.plans.buildings import RuleParams, validate_buildings
from sieve.plans.courses import conform_courses, conform_report
from sieve.operators.schema import frame_schema_report
from sieve.plans.landing import (
    DECLARED_TYPES,
    archive_files,
    check_files_strict,
    load_kind,
    schema_differences,
)
from sieve.plans.persons import route
from sieve.sources.landing import DECLARED
from sieve.plans.production import (
    approved_buildings,
    approved_pks,
    sink_shape,
    upsert_registry,
)
from sieve.plans.reports import message_chunks
from sieve.plans.rule_packs import Pack, rule_codes, run_pack
from sieve.session import checkpoint_root
from sieve.sinks.writers import (
    append_new_keys,
    latest_version,
    write_partitioned,
    write_run,
    write_version,
)
from sieve.sources.tables import Tables


@dataclass
class ValidationOutputs:
    findings: str
    outbox: str
    status_table: str
    schema_report: str | None = None


def declared_columns(kind: str) -> list[tuple[str, str]]:
    """``(name, type)`` of the declared columns of a submission kind."""
    return [(c, DECLARED_TYPES[kind].get(c, "string")) for c in DECLARED[kind]]


def input_schema_report(tables: Tables) -> DataFrame:
    """Differences between the buildings and rooms tables and their declared
    submission schemas."""
    return frame_schema_report(
        tables.spark, {"buildings": tables.buildings, "rooms": tables.rooms},
        {"buildings": declared_columns("buildings"), "rooms": declared_columns("rooms")})


def run_building_validation(spark: SparkSession, root: str, out: ValidationOutputs,
                            params: RuleParams = RuleParams(), pks: DataFrame | None = None,
                            strict_schema: bool = False) -> None:
    """Validate buildings submissions (all, or those in ``pks``) with their
    sibling rooms, then write the findings of this run (read them with
    :func:`sieve.sinks.writers.current_findings`), one
    outbox message per (pk, code, chunk) and a qa_qc status per submission.
    Findings never stop the run; the status is written even when a
    submission fails its checks."""
    tables = Tables(spark, root)
    if pks is not None:
        batches = tables.submissions.join(pks, "pk", "left_semi").select("batch_id").distinct()
        siblings = tables.submissions.join(batches, "batch_id", "left_semi").select("pk").distinct()
        tables = tables.with_frames(
            buildings=tables.buildings.join(pks, "pk", "left_semi"),
            rooms=tables.rooms.join(siblings, "pk", "left_semi"),
        )
    files = tables.landing_files
    schema_report = input_schema_report(tables)
    if strict_schema:
        issues = schema_report.collect()
        if issues:
            raise ValueError(f"submission schemas differ from the declared ones: {issues[:5]}")
        check_files_strict(files)
    if out.schema_report:
        schema_report.write.mode("overwrite").parquet(f"{out.schema_report}/tables")
        schema_differences(files).write.mode("overwrite").parquet(f"{out.schema_report}/files")
    subs = tables.submissions.where(F.col("file_type") == "buildings").select("pk").distinct()
    if pks is not None:
        subs = subs.join(pks, "pk", "left_semi")
    _write_validation(validate_buildings(tables, params, filled=None), subs, out)


def _write_validation(found: DataFrame, checked: DataFrame, out: ValidationOutputs) -> None:
    """Write findings, messages and statuses from one pass over the rules."""
    root = checkpoint_root(found.sparkSession)
    found = found.checkpoint()
    write_run(found.drop("filled"), checked, out.findings)
    messages = message_chunks(found.select("pk", "code", F.col("filled").alias("record")), root)
    append_new_keys(messages, out.outbox, ["pk", "code", "chunk"])
    status = checked.select("pk", F.lit("qa_qc").alias("status"),
                            F.to_json(F.struct("pk", F.lit("qa_qc").alias("status"))).alias("message"))
    append_new_keys(status, out.status_table, ["pk"])


def run_pack_validation(spark: SparkSession, root: str, pack: Pack, out: ValidationOutputs,
                        unusable: str | None = None) -> None:
    """Validate all submissions of a rule pack's table by its coded rules, and write
    what :func:`run_building_validation` writes.  ``unusable`` takes the report of
    active catalog codes that can't run, with the reason."""
    tables = Tables(spark, root)
    if unusable:
        rule_codes(tables, pack).where("active AND state <> 'ready'").write.mode("overwrite").parquet(unusable)
    _write_validation(run_pack(tables, pack, filled=None), tables[pack.table].select("pk").distinct(), out)


def run_promotion(spark: SparkSession, root: str, staging: str, table: str) -> int:
    """Load approved buildings submissions: staging Parquet partitioned by
    institution and pk (a rerun replaces a pk's partition), then the
    warehouse table, each pk once.  Returns the number of pks added."""
    approved = approved_buildings(Tables(spark, root))
    write_partitioned(approved, staging, ["inst_id", "pk"])
    return append_new_keys(approved, table, ["pk"])


def run_course_ingest(spark: SparkSession, root: str, staging: str, table: str,
                      report_path: str) -> int:
    """Conform every course row to the warehouse schema, stage it by pk, add
    each pk to the warehouse table once, and write the failed-cast report."""
    courses = Tables(spark, root).courses
    conformed = conform_courses(courses)
    write_partitioned(conformed, staging, ["pk"])
    conform_report(courses).write.mode("overwrite").parquet(report_path)
    return append_new_keys(conformed, table, ["pk"])


def run_production_upsert(spark: SparkSession, root: str, registry_root: str) -> str:
    """Merge approved building submissions into a versioned production table.

    The current version (or, before the first run, the given registry table)
    is merged and written as the next version in one job; older versions stay
    readable.  When the merge changes nothing, no version is written."""
    tables = Tables(spark, root)
    current = latest_version(spark, registry_root)
    registry = spark.read.parquet(current[1]) if current else tables.building_registry
    ok = approved_pks(tables.submissions, tables.approvals)
    approved = sink_shape(tables.buildings).join(ok.select("pk"), "pk")
    merged = upsert_registry(registry, approved, ok).cache()
    try:
        if current and merged.exceptAll(registry).isEmpty() and registry.exceptAll(merged).isEmpty():
            return current[1]
        return write_version(merged, registry_root, (current[0] + 1) if current else 1)
    finally:
        merged.unpersist()


def run_person_routing(spark: SparkSession, root: str, mpi_path: str, di_path: str,
                       row_key: str = "row_key") -> None:
    """Write the MPI and DI outputs of person records.  Each input row gets a
    key once (the frame is checkpointed to the shared folder, so the keys
    are fixed) and both outputs carry it, so they rejoin to the input; a
    sanitised name collision in the manifest fails the run."""
    checkpoint_root(spark)
    tables = Tables(spark, root)
    keyed = tables.person_records.withColumn(row_key, F.monotonically_increasing_id())
    keyed = keyed.checkpoint(eager=True)
    mpi, di = route(keyed, tables.column_manifest, row_key=row_key)
    mpi = mpi.join(keyed.select(row_key, "pk"), row_key)
    di = di.join(keyed.select(row_key, "pk"), row_key)
    mpi.write.mode("overwrite").parquet(mpi_path)
    di.write.mode("overwrite").parquet(di_path)


def run_landing_load(spark: SparkSession, files: DataFrame, kind: str, out: str,
                     review: str, archive_root: str, error_root: str) -> None:
    """Load every file of one kind: typed rows staged by pk, malformed rows
    with their raw text kept for review, and every file kept byte for byte
    in the archive zone, or in the error zone when empty or unreadable."""
    rows = load_kind(files, kind)
    write_partitioned(rows.drop("raw"), out, ["pk"])
    rows.where("malformed").select("path", "row_no", "pk", "raw").write.mode(
        "overwrite").parquet(review)
    archive_files(files, archive_root, error_root).count()

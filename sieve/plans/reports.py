"""Reports built on the findings table: the reviewer's severity report, the
per-submission scorecard, the cross-institution dashboard, and the findings
messages for the outbox.

Everything starts from one findings table ``(pk, code, severity, record)``;
no report collects findings to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.plans.buildings import validate_buildings
from sieve.plans.submissions import building_versions
from sieve.session import checkpoint_root
from sieve.sources.catalog import catalog_by_code, clean_rule_catalog
from sieve.sources.lookups import BROADCAST_MAX_ROWS
from sieve.sources.tables import Tables

MESSAGE_ROWS = 1000
# Findings of one (pk, code) are spread over this many sub-groups before they
# are numbered, so one huge group never lands in a single task.
NUMBERING_SPREAD = 64


_CATALOG_SQL = (
    "SELECT code, min_by(named_struct('severity', severity, 'table_order', table_order), "
    "table_order) AS e FROM {catalog} GROUP BY code")


def severity_counts(findings: DataFrame, rule_catalog: DataFrame,
                    catalog_rows: int | None = None) -> DataFrame:
    """Findings per submission and rule with the catalog's severity and
    display order (the row with the smallest order when a code repeats;
    NULL when the catalog lacks the code)."""
    hint = "/*+ BROADCAST(cat) */ " if (catalog_rows or 0) <= BROADCAST_MAX_ROWS else ""
    return findings.sparkSession.sql(
        f"WITH cat AS ({_CATALOG_SQL}), "
        "counts AS (SELECT pk, code, count(1) AS n_findings FROM {findings} GROUP BY pk, code) "
        f"SELECT {hint}counts.pk, counts.code, cat.e.severity AS severity, "
        "cat.e.table_order AS table_order, counts.n_findings "
        "FROM counts LEFT JOIN cat ON counts.code = cat.code",
        findings=findings, catalog=clean_rule_catalog(rule_catalog))


def scorecard(findings: DataFrame, submissions: DataFrame, buildings: DataFrame) -> DataFrame:
    """One row per buildings submission: rows, findings by severity, pass."""
    return findings.sparkSession.sql(
        "WITH s AS (SELECT pk, min(inst_id) AS inst_id FROM {submissions} "
        "  WHERE file_type = 'buildings' GROUP BY pk), "
        "n AS (SELECT pk, count(1) AS n_rows FROM {buildings} GROUP BY pk), "
        "k AS (SELECT pk, count_if(severity = 'fatal') AS n_fatal, "
        "  count_if(severity = 'notice') AS n_notice, "
        "  count_if(severity = 'explanation') AS n_explanation FROM {findings} GROUP BY pk) "
        "SELECT s.pk, s.inst_id, coalesce(n.n_rows, 0L) AS n_rows, "
        "coalesce(k.n_fatal, 0L) AS n_fatal, coalesce(k.n_notice, 0L) AS n_notice, "
        "coalesce(k.n_explanation, 0L) AS n_explanation, coalesce(k.n_fatal, 0L) = 0 AS passed "
        "FROM s LEFT JOIN n ON s.pk = n.pk LEFT JOIN k ON s.pk = k.pk",
        findings=findings, submissions=submissions, buildings=buildings.select("pk"))


def by_institution(findings: DataFrame, submissions: DataFrame, institutions: DataFrame,
                   institution_rows: int | None = None) -> DataFrame:
    """Finding counts per institution and rule over the whole cycle; the
    institution's name from its active register rows (the smallest if
    several)."""
    hint = "/*+ BROADCAST(names) */ " if (institution_rows or 0) <= BROADCAST_MAX_ROWS else ""
    return findings.sparkSession.sql(
        "WITH s AS (SELECT pk, min(inst_id) AS inst_id FROM {submissions} GROUP BY pk), "
        "counts AS (SELECT pk, code, count(1) AS n FROM {findings} GROUP BY pk, code), "
        "per_inst AS (SELECT s.inst_id, counts.code, CAST(sum(counts.n) AS BIGINT) AS n_findings, "
        "  count(1) AS n_submissions FROM counts JOIN s ON counts.pk = s.pk "
        "  GROUP BY s.inst_id, counts.code), "
        "names AS (SELECT nullif(trim(I_ID), 'NULL') AS id, min(I_NAME) AS I_NAME "
        "  FROM {institutions} WHERE nullif(trim(Inactive), 'NULL') = 'N' "
        "  GROUP BY nullif(trim(I_ID), 'NULL')) "
        f"SELECT {hint}per_inst.inst_id, names.I_NAME, per_inst.code, per_inst.n_findings, "
        "per_inst.n_submissions FROM per_inst LEFT JOIN names ON per_inst.inst_id = names.id",
        findings=findings, submissions=submissions, institutions=institutions)


def message_chunks(findings: DataFrame, checkpoint_dir: str | None = None,
                   rows_per_message: int = MESSAGE_ROWS,
                   spread: int = NUMBERING_SPREAD, subject: str = "pk") -> DataFrame:
    """Findings as JSON messages of at most ``rows_per_message`` rows per
    ``(pk, code, chunk)``; ``subject`` names the column that takes the place of
    ``pk`` where findings are about something else.

    Each finding is numbered within its ``(pk, code)`` without ever putting a
    whole group in one task: rows get a stable id, are spread over
    ``spread`` sub-groups, numbered inside each sub-group, and offset by the
    sizes of the sub-groups before them (a small per-group table).  The
    chunk is the global number divided by the message size, so a group of n
    rows gives exactly ceil(n / size) chunks.  Records are embedded as JSON
    objects; rule codes are plain identifiers."""
    stable = findings.withColumn("_rid", F.monotonically_increasing_id())
    if checkpoint_dir is not None:
        stable = stable.checkpoint(eager=True)
    stable = stable.withColumn("_sub", F.pmod(F.xxhash64("_rid"), F.lit(spread)))
    sub_sizes = stable.groupBy(subject, "code", "_sub").agg(F.count(F.lit(1)).alias("_m"))
    before = Window.partitionBy(subject, "code").orderBy("_sub").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sub_sizes.select(
        subject, "code", "_sub", F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(subject, "code", "_sub").orderBy("_rid")
    numbered = stable.withColumn("_n", F.row_number().over(within) - 1).join(
        offsets, [subject, "code", "_sub"])
    chunked = numbered.withColumn(
        "chunk", F.floor((F.col("_offset") + F.col("_n")) / rows_per_message).cast("int"))
    grouped = chunked.groupBy(subject, "code", "chunk").agg(
        F.collect_list("record").alias("_data"))
    head = F.rtrim(F.to_json(F.struct("code", subject)), F.lit("}"))
    message = F.concat(head, F.lit(',"data":['), F.array_join("_data", ","), F.lit("]}"))
    return grouped.select(subject, "code", "chunk", F.size("_data").alias("n_rows"),
                          message.alias("message"))


def mended_findings(findings: DataFrame, versions: DataFrame, rule_catalog: DataFrame) -> DataFrame:
    """What each resubmission mended: per rule, how many findings only the version
    before has (fixed), both have (open) and only the new one has.

    Equal findings are counted first, so repeated ones match one to one without
    being paired."""
    counts = findings.groupBy("pk", "code", "record").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    now = versions.join(counts, "pk").select(*versions.columns, "code", "record", F.col("n").alias("now"),
                                             none.alias("before"))
    before = versions.join(counts.withColumnRenamed("pk", "prev_pk"), "prev_pk").select(
        *versions.columns, "code", "record", none.alias("now"), F.col("n").alias("before"))
    both = now.union(before).groupBy(*versions.columns, "code", "record").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))
    sums = both.groupBy("inst_id", "pk", "prev_pk", "code").agg(
        F.sum(F.greatest(F.col("before") - F.col("now"), none)).alias("n_fixed"),
        F.sum(F.least("before", "now")).alias("n_open"),
        F.sum(F.greatest(F.col("now") - F.col("before"), none)).alias("n_new"))
    return sums.join(catalog_by_code(rule_catalog).select("code", "severity"), "code", "left").select(
        "inst_id", "pk", "prev_pk", "code", "severity", "n_fixed", "n_open", "n_new")


# Query entry points: each takes a session and the folder holding the tables.

def rule_catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """The rule catalog with normalised codes and severities and an active flag."""
    return clean_rule_catalog(Tables(spark, root).rule_catalog)


def severity_report(spark: SparkSession, root: str) -> DataFrame:
    """Findings per submission and rule, labelled with severity and order."""
    t = Tables(spark, root)
    return severity_counts(validate_buildings(t), t.rule_catalog, t.row_count("rule_catalog"))


def submission_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per buildings submission: findings by severity and whether it passes."""
    t = Tables(spark, root)
    return scorecard(validate_buildings(t), t.submissions, t.buildings)


def findings_by_institution(spark: SparkSession, root: str) -> DataFrame:
    """Finding counts per institution and rule over the whole cycle."""
    t = Tables(spark, root)
    return by_institution(validate_buildings(t), t.submissions, t.institutions,
                          t.row_count("institutions"))


def findings_messages(spark: SparkSession, root: str) -> DataFrame:
    """Findings as bounded JSON messages per submission, rule and chunk."""
    t = Tables(spark, root)
    return message_chunks(validate_buildings(t, filled=True), checkpoint_root(spark))


def status_board(findings: DataFrame, submissions: DataFrame, approvals: DataFrame) -> DataFrame:
    """One row per submission of any type: when it was uploaded, how many
    events delivered it, its fatal and total building findings (buildings
    files only), its current review decision ('conflict' when decisions at
    the latest time disagree, NULL when undecided) and whether it can be
    promoted (approved with no fatal finding).  Everything is aggregated per
    pk before the joins."""
    return findings.sparkSession.sql(
        "WITH s AS (SELECT pk, min(inst_id) AS inst_id, min(file_type) AS file_type, "
        "  min(uploaded_at) AS uploaded_at, count(1) AS n_events FROM {submissions} GROUP BY pk), "
        "k AS (SELECT pk, count(1) AS n_findings, count_if(severity = 'fatal') AS n_fatal "
        "  FROM {findings} GROUP BY pk), "
        "d AS (SELECT pk, lower(trim(decision)) AS d, unix_micros(decided_at) AS t "
        "  FROM {approvals}), "
        "latest AS (SELECT pk, max(named_struct('t', t, 'd', d)) AS hi, "
        "  min(named_struct('t', -t, 'd', d)) AS lo FROM d GROUP BY pk) "
        "SELECT s.pk, s.inst_id, s.file_type, s.uploaded_at, s.n_events, "
        "CASE WHEN s.file_type = 'buildings' THEN coalesce(k.n_findings, 0L) END AS n_findings, "
        "CASE WHEN s.file_type = 'buildings' THEN coalesce(k.n_fatal, 0L) END AS n_fatal, "
        "CASE WHEN latest.pk IS NULL THEN NULL WHEN latest.hi.d = latest.lo.d THEN latest.hi.d "
        "  ELSE 'conflict' END AS decision, timestamp_micros(latest.hi.t) AS decided_at, "
        "s.file_type = 'buildings' AND coalesce(latest.hi.d = latest.lo.d "
        "  AND latest.hi.d = 'approved', false) AND coalesce(k.n_fatal, 0) = 0 AS promotable "
        "FROM s LEFT JOIN k ON s.pk = k.pk LEFT JOIN latest ON s.pk = latest.pk",
        findings=findings, submissions=submissions, approvals=approvals)


def submission_status_board(spark: SparkSession, root: str) -> DataFrame:
    """Where every submission stands: upload, findings, review, promotable."""
    t = Tables(spark, root)
    return status_board(validate_buildings(t), t.submissions, t.approvals)


def resubmission_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings that each buildings submission fixed, left open or brought, against
    the one before it."""
    t = Tables(spark, root)
    return mended_findings(validate_buildings(t), building_versions(t), t.rule_catalog)

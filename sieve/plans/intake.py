"""The whole intake of raw uploads: archive, load, validate, look up the review
decision and stage what was approved.

Every run has a number, and all that it writes lies under that number in the
tables of one folder.  The list of outcomes, one per file, is written last: until
then nothing of the run counts, and the next run takes the same number and
writes it anew.  So each file counts in every table or in none, wherever a run
stops, and a file that was taken in is not taken in again.  Only a review
decision that comes later has its rows staged by a later run.

Tables (read them with :func:`intake_table`): ``rows_buildings`` and
``rows_rooms`` (all rows that could be read), ``review`` (malformed rows with their
text), ``findings``, ``messages``, ``status``, ``staging_buildings`` and
``staging_rooms``, ``warehouse_buildings`` and ``warehouse_rooms`` (approved rows in
the sink's shape) and ``outcomes``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import concat_key, path_segment
from sieve.operators.clean import trim_strings
from sieve.plans.buildings import BUILDING_MEASURES, RULE_CODES, SIBLING_RULES, validate_buildings
from sieve.plans.landing import archive_files, damaged_files, load_kind, readable
from sieve.plans.production import KEY, decided_approved
from sieve.plans.reports import message_chunks
from sieve.plans.rule_packs import ROOMS, run_pack
from sieve.session import checkpoint_root, scratch_path
from sieve.sinks.writers import complete_runs
from sieve.sources.landing import DECLARED
from sieve.sources.tables import Tables

OUTCOME = ("path", "pk", "kind", "zone", "n_rows", "n_malformed", "n_findings", "n_fatal", "approved", "n_staged")


def intake_table(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """A table of the intake, with the ``run`` that wrote each row; None before
    the first run is complete.  Rows of unfinished runs are left out."""
    runs = [number for number, _ in complete_runs(spark, f"{out}/outcomes")]
    if not runs:
        return None
    return spark.read.parquet(f"{out}/{name}").where(F.col("run") <= max(runs))


def outcomes(spark: SparkSession, out: str) -> DataFrame | None:
    """The latest outcome of every file."""
    table = intake_table(spark, out, "outcomes")
    if table is None:
        return None
    latest = F.max_by(F.struct(*OUTCOME[1:]), "run").alias("o")
    return table.groupBy("path").agg(latest).select("path", "o.*")


def _validate(tables: Tables, rows: dict[str, DataFrame]) -> DataFrame:
    """Findings of well-formed rows, each file as a submission of its own, without
    the rules that need a sibling file."""
    own = {kind: df.where("error IS NULL AND NOT malformed").select(F.col("path").alias("pk"), *DECLARED[kind])
           for kind, df in rows.items()}
    alone = tables.with_frames(**own)
    found = validate_buildings(alone, filled=None, codes=set(RULE_CODES) - set(SIBLING_RULES)).unionByName(
        run_pack(alone, ROOMS, filled=None, kinds=tuple(k for k in ROOMS.kinds if k != "orphan")))
    return found.withColumnRenamed("pk", "path")


def _sink(kind: str, rows: DataFrame) -> DataFrame:
    """Staged rows in the shape of the warehouse table, with the file they are from."""
    shape = trim_strings(rows.select("path", "pk", *DECLARED[kind]), keep=("path",))
    if kind == "buildings":
        shape = shape.withColumns({c: F.col(c).cast("double") for c in BUILDING_MEASURES}).withColumn(
            "B_KEY", concat_key(*KEY))
    return shape


def run_intake(spark: SparkSession, files: DataFrame, tables: Tables, out: str) -> int | None:
    """Take in the files (``path, modification_time, length, content``) that no
    earlier run has, and stage those approved since.  ``tables`` has the review
    decisions, the lookups and the rules.  Returns the run's number, or None if
    there was nothing to do."""
    checkpoint_root(spark)
    known = outcomes(spark, out)
    number = 1 + max((n for n, _ in complete_runs(spark, f"{out}/outcomes")), default=0)
    approved = decided_approved(tables.approvals).withColumn("approved", F.lit(True))
    decided = lambda df: df.join(approved, "pk", "left").withColumn("approved", F.coalesce("approved", F.lit(False)))
    late = None
    if known is not None:
        files = files.join(known.select("path"), "path", "left_anti")
        late = decided(known.where("NOT approved AND zone = 'archive'").drop("approved")).where("approved").checkpoint()
        if late.isEmpty() and files.isEmpty():
            return None

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}/run={number}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    kind = path_segment(F.col("path"), 2)
    rows = {k: write(f"rows_{k}", load_kind(files, k, damaged=True)) for k in DECLARED}
    other = files.where(~F.coalesce(kind.isin(*DECLARED), F.lit(False)))
    damaged = reduce(DataFrame.unionByName, [
        damaged_files(other).select("path"), *[df.where("error IS NOT NULL").select("path") for df in rows.values()]])
    facts = files.select("path", readable(F.col("content"), F.col("length")).alias("readable")).join(
        damaged.withColumn("damaged", F.lit(True)), "path", "left").select("path", F.when(
            F.col("readable") & F.col("damaged").isNull(), "archive").otherwise("error").alias("zone")).checkpoint()
    archive_files(files, f"{out}/archive", f"{out}/error", zones=facts).write.mode("overwrite").format("noop").save()

    write("review", reduce(DataFrame.unionByName, [
        df.where("malformed").select("path", "row_no", "pk", "raw") for df in rows.values()]))
    found = _validate(tables, rows).checkpoint()
    write("findings", found.drop("filled"))
    write("messages", message_chunks(found.select("path", "code", F.col("filled").alias("record")),
                                     checkpoint_root(spark), subject="path"))

    pk = path_segment(F.col("path"), 7)
    counts = reduce(DataFrame.unionByName, [df.where("error IS NULL").groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("malformed").alias("n_malformed")) for df in rows.values()])
    fired = found.groupBy("path").agg(F.count(F.lit(1)).alias("n_findings"),
                                      F.count_if(F.col("severity") == "fatal").alias("n_fatal"))
    new = decided(facts.select("path", F.when(pk.rlike("^[0-9]+$"), pk.try_cast("bigint")).alias("pk"),
                               kind.alias("kind"), "zone")).join(counts, "path", "left").join(fired, "path", "left")
    new = new.fillna(0, ["n_rows", "n_malformed", "n_findings", "n_fatal"])
    done = new if late is None else new.unionByName(late.drop("n_staged"))
    done = done.withColumn("n_staged", F.when(
        F.col("approved"), F.col("n_rows") - F.col("n_malformed")).otherwise(0)).select(*OUTCOME).checkpoint()
    write("status", new.select("path", "pk", F.lit("qa_qc").alias("status")))
    for k, df in rows.items():
        if late is not None:
            df = df.unionByName(intake_table(spark, out, f"rows_{k}").drop("run"))
        good = df.where("error IS NULL AND NOT malformed").join(done.where("approved").select("path"), "path", "left_semi")
        staged = write(f"staging_{k}", good.select("path", "row_no", "pk", *DECLARED[k]))
        write(f"warehouse_{k}", _sink(k, staged))
    write("outcomes", done)
    return number


def intake_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Take in the whole landing folder, and return what became of each file."""
    tables, out = Tables(spark, root), scratch_path(spark, "intake")
    run_intake(spark, tables.landing_files, tables, out)
    return outcomes(spark, out)

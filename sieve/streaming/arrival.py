"""Validation on arrival: each buildings submission is checked once, as soon
as it and the rooms file of its batch have both arrived.

The upload log is read as a stream, and each batch of files keeps a small state
of its own (see :mod:`sieve.streaming.siblings`), so redelivered events are known
and no micro-batch reads what came before it.  Every micro-batch

1. gets the buildings submissions that have just become complete, with the rooms
   files of their batch,
2. runs the building rule pack on just those, and
3. writes their finding counts per ``(pk, code)``, the validated pks and a
   ``qa_qc`` status per validated pk.

The outputs are partitioned by the micro-batch id and overwritten on replay, so a
restart at any point neither loses nor repeats a validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.plans.buildings import RuleParams, validate_buildings
from sieve.session import scratch_path
from sieve.sources.tables import Tables
from sieve.streaming.siblings import complete_batches
from sieve.streaming.state import epochs, stream_source, write_epoch


class ArrivalValidator:
    """The per-micro-batch step of the arrival stream."""

    def __init__(self, tables: Tables, out_dir: str, params: RuleParams = RuleParams()):
        self.tables = tables
        self.out = out_dir.rstrip("/")
        self.params = params

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def __call__(self, complete: DataFrame, epoch: int) -> None:
        spark = complete.sparkSession
        complete = complete.cache()
        try:
            if complete.isEmpty():  # no table is read
                return
            ready = complete.where(F.col("file_type") == "buildings").select("pk")
            # The micro-batch runs in its own session: read the tables there too,
            # so the suite's single statement sees every frame it joins.
            tables = Tables(spark, self.tables.root)
            subset = tables.with_frames(
                buildings=tables.buildings.join(ready, "pk", "left_semi"),
                rooms=tables.rooms.join(complete, "pk", "left_semi"),
                submissions=complete,
            )
            findings = validate_buildings(subset, self.params)
            counts = findings.groupBy("pk", "code").agg(F.count(F.lit(1)).alias("n_findings"))
            write_epoch(counts, epoch, self.path("findings"))
            write_epoch(ready.withColumn("status", F.lit("qa_qc")), epoch, self.path("validated"))
        finally:
            complete.unpersist()


def run(spark: SparkSession, tables: Tables, source: str, out_dir: str, checkpoint_dir: str,
        max_files: int | None = None, params: RuleParams = RuleParams()) -> None:
    """Process every upload event that has arrived, then stop; a later call
    resumes from the checkpoint."""
    schema = spark.read.parquet(source).schema
    events = stream_source(spark, source, schema, max_files)
    query = (
        complete_batches(events).writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ArrivalValidator(tables, out_dir, params))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def findings_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(pk, code, n_findings)`` over every validated submission."""
    found = epochs(spark, f"{out_dir.rstrip('/')}/findings")
    if found is None:
        return spark.createDataFrame([], "pk bigint, code string, n_findings bigint")
    return found.select("pk", "code", "n_findings")


def status_rows(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The ``qa_qc`` status of every validated submission."""
    validated = epochs(spark, f"{out_dir.rstrip('/')}/validated")
    return None if validated is None else validated.select("pk", "status")


def ingest_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Run the arrival stream over the upload log and return the finding
    counts of every validated buildings submission."""
    tables = Tables(spark, root)
    base = scratch_path(spark, "arrival")
    run(spark, tables, tables.path("submissions"), f"{base}/out", f"{base}/checkpoint")
    return findings_counts(spark, f"{base}/out")

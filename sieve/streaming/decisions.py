"""Streaming current review decision per submission.

Decisions are read as a stream and folded into one state row per ``pk``: the
number of decisions, the latest decision time, and the largest and smallest
decision text at that time.  When the two differ, reviewers disagreed at the
same instant and the current decision is 'conflict'.  The state is an
order-independent aggregate, so arrival order, batch boundaries and restarts
do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import scratch_path
from sieve.streaming.state import current_state, stream_source, write_state


def per_submission(decisions: DataFrame) -> DataFrame:
    d = F.lower(F.trim("decision"))
    ts = F.unix_micros("decided_at")
    return decisions.groupBy("pk").agg(
        F.count(F.lit(1)).alias("n_decisions"),
        F.max(F.struct(ts.alias("t"), d.alias("d"))).alias("hi"),
        F.min(F.struct((-ts).alias("t"), d.alias("d"))).alias("lo"),
    ).select(
        "pk", "n_decisions",
        F.timestamp_micros(F.col("hi.t")).alias("latest_at"),
        F.col("hi.d").alias("hi_decision"),
        F.col("lo.d").alias("lo_decision"),
    )


def current_table(state: DataFrame, submissions: DataFrame) -> DataFrame:
    known = submissions.select("pk").distinct().withColumn("known", F.lit(True))
    decision = F.when(F.col("hi_decision") == F.col("lo_decision"), F.col("hi_decision")) \
        .otherwise(F.lit("conflict"))
    return state.join(known, "pk", "left").select(
        "pk", "n_decisions", "latest_at", decision.alias("decision"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def run(spark: SparkSession, source: str, schema, state_dir: str, checkpoint_dir: str,
        max_files: int | None = None) -> None:
    stream = per_submission(stream_source(spark, source, schema, max_files))
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, epoch: write_state(df, epoch, state_dir, ["pk"]))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def result(spark: SparkSession, state_dir: str, submissions: DataFrame) -> DataFrame:
    state = current_state(spark, state_dir, ["pk"])
    if state is None:
        raise RuntimeError("the decision stream has not written any state yet")
    return current_table(state, submissions)


def latest_decision_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the decision stream over the review decisions and return the
    current decision per submission."""
    root = root.rstrip("/")
    source = f"{root}/approvals.parquet"
    schema = spark.read.parquet(source).schema
    base = scratch_path(spark, "latest-decision")
    run(spark, source, schema, f"{base}/state", f"{base}/checkpoint")
    return result(spark, f"{base}/state", spark.read.parquet(f"{root}/submissions.parquet"))

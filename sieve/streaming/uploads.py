"""Streaming count of uploads per day and file type.

The upload log is read as a stream.  Per submission (``pk``) the stream keeps
one state row -- its upload time, file type, first receipt time and number
of events -- so redelivered events count once as a submission and late
events are simply folded in, never dropped.  The daily table is an aggregate
of the current per-submission state and does not depend on batch boundaries
or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.session import scratch_path
from sieve.streaming.state import current_state, stream_source, write_state

LATE_AFTER_HOURS = 24


def per_submission(events: DataFrame) -> DataFrame:
    """Streaming aggregate: one state row per pk."""
    return events.groupBy("pk").agg(
        F.min("uploaded_at").alias("uploaded_at"),
        F.min("file_type").alias("file_type"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("n_events"),
    )


def daily_table(state: DataFrame) -> DataFrame:
    late = F.col("first_received") > F.col("uploaded_at") + F.expr(
        f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    # Days are those of UTC, whatever the session's time zone.
    day = F.floor(F.unix_micros("uploaded_at") / (86_400 * 1_000_000)).cast("int")
    return state.groupBy(
        F.date_from_unix_date(day).alias("upload_date"), "file_type"
    ).agg(
        F.count(F.lit(1)).alias("n_submissions"),
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def run(spark: SparkSession, source: str, schema, state_dir: str, checkpoint_dir: str,
        max_files: int | None = None) -> None:
    """Process everything that has arrived, then stop; a later call resumes
    from the checkpoint."""
    stream = per_submission(stream_source(spark, source, schema, max_files))
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, epoch: write_state(df, epoch, state_dir, ["pk"]))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    state = current_state(spark, state_dir, ["pk"])
    if state is None:
        raise RuntimeError("the upload stream has not written any state yet")
    return daily_table(state)


def daily_uploads_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload-count stream over the upload log and return the daily
    table."""
    source = f"{root.rstrip('/')}/submissions.parquet"
    schema = spark.read.parquet(source).schema
    base = scratch_path(spark, "daily-uploads")
    run(spark, source, schema, f"{base}/state", f"{base}/checkpoint")
    return result(spark, f"{base}/state")

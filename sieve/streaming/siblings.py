"""Files that wait for their sibling: the buildings and the rooms file of a batch.

Uploads are read as a stream, in the order they were received, and each batch
keeps a small state of its own: when its first file of each type came, and which
files still wait for the other type.  A redelivered file is known by its number.
Two jobs use it: validation on arrival starts when a batch is complete, and the
alert of missing siblings goes out when a file has waited too long.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sieve.session import scratch_path
from sieve.sources.tables import Tables
from sieve.streaming.state import epochs, stream_source, write_epoch

TYPES = ("buildings", "rooms")
WAIT_DAYS = 7
DAY = 86_400_000_000

ALERTS = "pk bigint, batch_id bigint, inst_id string, file_type string, received_at timestamp, overdue_at timestamp"
_ALERT_FIELDS = "pk bigint, batch_id bigint, inst_id string, file_type string, received_us bigint"


def _seen(pdfs: Iterator[pd.DataFrame], known: dict) -> list[tuple]:
    """New files ``(received, pk, type, institution)`` in order of arrival."""
    rows = sorted(row for pdf in pdfs for row in zip(pdf["received_us"], pdf["pk"], pdf["file_type"], pdf["inst_id"]))
    new = []
    for received, pk, kind, inst in rows:
        if str(pk) not in known:
            known[str(pk)] = kind
            new.append((int(received), int(pk), kind, inst))
    return new


def _complete(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Buildings files whose rooms file is there too, each once, and that rooms file."""
    known = json.loads(state.get[0]) if state.exists else {}
    before = set(known.values())
    new = _seen(pdfs, known)
    state.update((json.dumps(known),))
    if set(TYPES) <= set(known.values()):
        waited = known if not set(TYPES) <= before else {str(pk): kind for _, pk, kind, _ in new}
        ready = [int(pk) for pk, kind in waited.items() if kind == "buildings"]
        rooms = [int(pk) for pk, kind in known.items() if kind == "rooms"]
        if ready:
            yield pd.DataFrame({"batch_id": key[0], "pk": ready + rooms,
                                "file_type": ["buildings"] * len(ready) + ["rooms"] * len(rooms)})


def complete_batches(events: DataFrame) -> DataFrame:
    """``(batch_id, pk, file_type)``: each buildings file as soon as its batch has a
    rooms file, with the rooms files that it is checked against."""
    return _files(events).groupBy("batch_id").applyInPandasWithState(
        _complete, "batch_id bigint, pk bigint, file_type string", "known string", "append",
        GroupStateTimeout.NoTimeout)


def _files(events: DataFrame) -> DataFrame:
    return events.where(F.col("file_type").isin(*TYPES)).select(
        "pk", "batch_id", "inst_id", "file_type", F.unix_micros("received_at").alias("received_us"), "received_at")


def _overdue(wait_us: int):
    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, waiting = json.loads(state.get[0]) if state.exists else ({}, [])
        late = []
        if state.hasTimedOut:
            now = state.getCurrentWatermarkMs()
            late = [w for w in waiting if (w[0] + wait_us) // 1000 < now]
            waiting = [w for w in waiting if (w[0] + wait_us) // 1000 >= now]
        else:
            kinds = set(known.values())
            for received, pk, kind, inst in _seen(pdfs, known):
                if kinds and kind not in kinds:
                    # The other type is there: what waited too long is late, all else is settled.
                    late += [w for w in waiting if w[0] + wait_us < received]
                    waiting = []
                elif len(kinds) < len(TYPES):
                    waiting.append((received, pk, kind, inst))
                kinds.add(kind)
        state.update((json.dumps((known, waiting)),))
        if waiting:
            state.setTimeoutTimestamp((min(w[0] for w in waiting) + wait_us) // 1000)
        if late:
            yield pd.DataFrame({"pk": [w[1] for w in late], "batch_id": key[0], "inst_id": [w[3] for w in late],
                                "file_type": [w[2] for w in late], "received_us": [w[0] for w in late]})

    return step


def missing_siblings(events: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """An alert for every buildings or rooms file whose sibling didn't come within
    ``wait_days``, sent once that time has passed.  A sibling that comes later
    doesn't take it back."""
    late = _files(events.withWatermark("received_at", "0 seconds")).groupBy("batch_id").applyInPandasWithState(
        _overdue(wait_days * DAY), _ALERT_FIELDS, "files string", "append", GroupStateTimeout.EventTimeTimeout)
    return late.select("pk", "batch_id", "inst_id", "file_type", F.timestamp_micros("received_us").alias("received_at"),
                       F.timestamp_micros(F.col("received_us") + wait_days * DAY).alias("overdue_at"))


def run(spark: SparkSession, source: str, out: str, checkpoint: str, wait_days: int = WAIT_DAYS,
        max_files: int | None = None) -> None:
    """Write the alerts of all uploads that have arrived, then stop; a later call
    goes on from the checkpoint."""
    events = stream_source(spark, source, spark.read.parquet(source).schema, max_files)
    missing_siblings(events, wait_days).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: write_epoch(df, epoch, out)).trigger(availableNow=True).start().awaitTermination()


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far."""
    found = epochs(spark, out)
    return spark.createDataFrame([], ALERTS) if found is None else found.drop("epoch")


def missing_sibling_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the alert stream over the upload log and return its alerts."""
    base = scratch_path(spark, "missing-siblings")
    run(spark, Tables(spark, root).path("submissions"), f"{base}/alerts", f"{base}/checkpoint")
    return alerts(spark, f"{base}/alerts")

"""Sibling submissions: a buildings file and the rooms file uploaded with it.

Files uploaded together share a ``batch_id`` in the upload log.  Cross-file
checks first reduce the rooms side to one row per building key (a map-side
pre-aggregation, so a hot institution or building costs no extra shuffle),
then join that small summary to the buildings of the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import not_blank, trim_spaces

ROOM_KEY = ("R_INST", "R_YEAR", "R_BUILD_NUMBER")
BUILDING_KEY = ("B_INST", "B_YEAR", "B_NUMBER")


def pk_batches(submissions: DataFrame) -> DataFrame:
    """``(pk, batch_id)``: the batch of each submission, once per pk even when
    the upload event was delivered twice."""
    return submissions.select("pk", "batch_id").distinct()


def room_totals(rooms: DataFrame) -> DataFrame:
    """Per rooms submission and trimmed building key: ``n_rooms``,
    ``n_numbered`` (rooms with a non-blank number), ``sum_prorated``
    (``R_PRORATED_AREA`` of rooms flagged 'Y'), ``sum_nonpro`` (``R_AREA`` of
    the rest) and ``rooms_area``.  NULL measures count 0; NULL key parts group
    together."""
    prorated = trim_spaces("R_PRORATION") == F.lit("Y")
    flag = F.coalesce(prorated, F.lit(False))
    return (
        rooms.select(
            "pk",
            *[trim_spaces(c).alias(c) for c in ROOM_KEY],
            F.when(not_blank("R_NUMBER"), 1).otherwise(0).alias("_numbered"),
            F.when(flag, F.coalesce(F.col("R_PRORATED_AREA"), F.lit(0))).otherwise(0).alias("_pro"),
            F.when(~flag, F.coalesce(F.col("R_AREA"), F.lit(0))).otherwise(0).alias("_nonpro"),
        )
        .groupBy("pk", *ROOM_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rooms"),
            F.sum("_numbered").cast("bigint").alias("n_numbered"),
            F.sum("_pro").cast("bigint").alias("sum_prorated"),
            F.sum("_nonpro").cast("bigint").alias("sum_nonpro"),
        )
        .withColumn("rooms_area", F.col("sum_prorated") + F.col("sum_nonpro"))
    )


def room_totals_by_batch(rooms: DataFrame, submissions: DataFrame) -> DataFrame:
    """Room totals per ``(batch_id, building key)``, ready to join to the
    buildings of the same batch.  Keys with a NULL part are dropped here since
    they can never match a building."""
    totals = room_totals(rooms).where(
        F.col("R_INST").isNotNull() & F.col("R_YEAR").isNotNull()
        & F.col("R_BUILD_NUMBER").isNotNull()
    )
    return (
        totals.join(pk_batches(submissions), "pk")
        .groupBy("batch_id", *ROOM_KEY)
        .agg(
            F.sum("n_numbered").alias("n_numbered"),
            F.sum("sum_prorated").alias("sum_prorated"),
            F.sum("sum_nonpro").alias("sum_nonpro"),
        )
    )


def buildings_with_room_totals(buildings: DataFrame, rooms: DataFrame,
                               submissions: DataFrame) -> DataFrame:
    """Each (already trimmed) building row with the totals of its matching
    sibling rooms; rooms columns are NULL where no sibling room matches."""
    batches = pk_batches(submissions).select("pk", F.col("batch_id").alias("_b_batch"))
    b = buildings.join(batches, "pk", "left")
    totals = room_totals_by_batch(rooms, submissions).select(
        F.col("batch_id").alias("_r_batch"),
        F.col("R_INST").alias("_r_inst"),
        F.col("R_YEAR").alias("_r_year"),
        F.col("R_BUILD_NUMBER").alias("_r_number"),
        "n_numbered",
        "sum_prorated",
        "sum_nonpro",
    )
    cond = (
        (F.col("_b_batch") == F.col("_r_batch"))
        & (F.col("B_INST") == F.col("_r_inst"))
        & (F.col("B_YEAR") == F.col("_r_year"))
        & (F.col("B_NUMBER") == F.col("_r_number"))
    )
    return b.join(totals, cond, "left").drop(
        "_b_batch", "_r_batch", "_r_inst", "_r_year", "_r_number"
    )

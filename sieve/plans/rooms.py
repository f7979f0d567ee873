"""Room submissions: duplicate keys, frequency tables, code checks, totals per
building, orphans and area distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import concat_key, trim_spaces
from sieve.operators import checks
from sieve.operators.clean import trim_strings
from sieve.operators.siblings import ROOM_KEY, pk_batches, room_totals
from sieve.sources.lookups import code_domain
from sieve.sources.tables import Tables

# Declared column order of a rooms submission (after the pk of its file).
ROOM_COLUMNS = (
    "R_INST", "R_YEAR", "R_BUILD_NUMBER", "R_NUMBER", "R_SUFFIX", "R_GROUP1",
    "R_USE_CATEGORY", "R_USE_CODE", "R_NAME", "R_STATIONS", "R_AREA", "R_DISAB_ACC",
    "R_PRORATION", "R_PRORATED_AREA", "R_UPDATE_DATE",
)
ROOM_MEASURES = ("R_STATIONS", "R_AREA", "R_PRORATED_AREA")


def clean_rooms(rooms: DataFrame) -> DataFrame:
    return trim_strings(rooms)


def orphans(rooms: DataFrame, buildings: DataFrame, submissions: DataFrame) -> DataFrame:
    """Room rows whose trimmed building key matches no building of the
    sibling buildings file (same batch), or whose file has no sibling.

    Building keys are reduced to distinct ``(batch, key)`` pairs before the
    anti join, so a building listed many times costs one row."""
    batches = pk_batches(submissions)
    r = clean_rooms(rooms).select("pk", *ROOM_KEY, "R_NUMBER").join(
        batches.select("pk", F.col("batch_id").alias("_r_batch")), "pk", "left")
    b = (
        trim_strings(buildings.select("pk", "B_INST", "B_YEAR", "B_NUMBER"))
        .join(batches, "pk")
        .select(F.col("batch_id").alias("_b_batch"), "B_INST", "B_YEAR", "B_NUMBER")
        .distinct()
    )
    cond = (
        (F.col("_r_batch") == F.col("_b_batch"))
        & (F.col("R_INST") == F.col("B_INST"))
        & (F.col("R_YEAR") == F.col("B_YEAR"))
        & (F.col("R_BUILD_NUMBER") == F.col("B_NUMBER"))
    )
    return r.join(b, cond, "left_anti").select("pk", *ROOM_KEY, "R_NUMBER")


# Query entry points: each takes a session and the folder holding the tables.

def duplicate_room_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rooms whose key (institution, year, building, room) repeats within a
    submission."""
    r = clean_rooms(Tables(spark, root).rooms)
    parts = ["R_INST", "R_YEAR", "R_BUILD_NUMBER", "R_NUMBER"]
    return checks.check_duplicate_keys(r, ["pk", *parts], "ROOM_KEY", concat_key(*parts))


def rooms_per_use_category(spark: SparkSession, root: str) -> DataFrame:
    """Rooms per submission and use category."""
    r = clean_rooms(Tables(spark, root).rooms)
    return checks.count_by(r, ["pk", "R_USE_CATEGORY"], "ROOM_COUNT")


def room_use_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Room rows whose use code is not an active room-use code."""
    t = Tables(spark, root)
    r = clean_rooms(t.rooms)
    return checks.check_invalid(r, ["pk", "R_INST", "R_BUILD_NUMBER", "R_NUMBER", "R_USE_CODE"],
                                "R_USE_CODE", code_domain(t.code_lists, "room_use_code"))


def room_totals_by_building(spark: SparkSession, root: str) -> DataFrame:
    """Room count and area totals per building key within each rooms file."""
    return room_totals(Tables(spark, root).rooms)


def orphan_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Rooms pointing to no building of their sibling buildings file."""
    t = Tables(spark, root)
    return orphans(t.rooms, t.buildings, t.submissions)


def room_area_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of positive room areas per
    use category (mergeable quantile sketches, rank error about 1/accuracy)."""
    r = Tables(spark, root).rooms.where(F.col("R_AREA") > 0)
    cat = trim_spaces("R_USE_CATEGORY")
    grouped = r.groupBy(F.when(cat != "", cat).alias("R_USE_CATEGORY"))
    q = F.percentile_approx(F.col("R_AREA").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return grouped.agg(F.count(F.lit(1)).alias("n_rooms"), q.alias("q")).select(
        "R_USE_CATEGORY", "n_rooms",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )

"""Course meetings and the rooms they take place in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import not_blank, plain_integer, trim_spaces
from sieve.operators.clean import trim_strings
from sieve.sources.tables import Tables

# Suffixes of the columns of a section's first, second and third meeting.
SLOTS = ("", "2", "3")
MEETING = ("C_START_TIME", "C_STOP_TIME", "C_DAYS", "C_BLDG_NUM", "C_ROOM_NUM")
DAYS = "MTWRFSU"
DAY_MINUTES = 24 * 60


def meetings(schedule: DataFrame) -> DataFrame:
    """One row per section and meeting slot: the section's columns, ``slot``
    and the meeting's columns without suffix; all text trimmed."""
    clean = trim_strings(schedule)
    names = {f"{c}{s}" for c in MEETING for s in SLOTS}
    slots = F.array(*[F.struct(F.lit(i + 1).alias("slot"), *[F.col(f"{c}{s}").alias(c) for c in MEETING])
                      for i, s in enumerate(SLOTS)])
    return clean.select(*[c for c in clean.columns if c not in names],
                        F.explode(slots).alias("m")).select("*", "m.*").drop("m")


def room_stations(rooms: DataFrame, submissions: DataFrame) -> DataFrame:
    """``stations`` of each room by institution, building and room number: the
    most among its rows in the latest submission that lists it."""
    uploaded = submissions.groupBy("pk").agg(F.min("uploaded_at").alias("at"))
    listed = rooms.select(
        "pk", trim_spaces("R_INST").alias("C_INST"), trim_spaces("R_BUILD_NUMBER").alias("C_BLDG_NUM"),
        trim_spaces("R_NUMBER").alias("C_ROOM_NUM"), "R_STATIONS").where(
        not_blank("C_INST") & not_blank("C_BLDG_NUM") & not_blank("C_ROOM_NUM"))
    room = ["C_INST", "C_BLDG_NUM", "C_ROOM_NUM"]
    by_upload = listed.groupBy(*room, "pk").agg(F.max("R_STATIONS").alias("stations"))
    return by_upload.join(uploaded, "pk").groupBy(*room).agg(
        F.max_by("stations", F.struct("at", "pk")).alias("stations"))


def over_capacity(schedule: DataFrame, rooms: DataFrame, submissions: DataFrame) -> DataFrame:
    """Meetings with more students than their room has stations."""
    size = plain_integer("C_CLASS_SIZE").alias("class_size")
    held = meetings(schedule).select(
        "pk", "C_INST", "C_YEAR", "C_TERM", "C_CRS_SBJ", "C_CRS_NUM", "C_CRS_SEC", "slot",
        "C_BLDG_NUM", "C_ROOM_NUM", size).where("class_size IS NOT NULL")
    return held.join(room_stations(rooms, submissions), ["C_INST", "C_BLDG_NUM", "C_ROOM_NUM"]).where(
        "class_size > stations").select(*held.columns, "stations")


def utilization(schedule: DataFrame) -> DataFrame:
    """Per room and term: sections, minutes of the week in use, and minutes in
    which two or more sections meet.

    A meeting is an interval of minutes on each of its days.  A section's own
    intervals are merged first; then, going through the starts and stops of a
    room's week in order, the number of sections that have begun tells how each
    stretch counts.  So a room costs a few rows for each section, not a row for
    each minute."""
    room = ["C_INST", "C_YEAR", "C_TERM", "C_BLDG_NUM", "C_ROOM_NUM"]
    section = F.struct("C_CRS_SBJ", "C_CRS_NUM", "C_CRS_SEC").alias("section")
    minute = lambda c: F.when(F.col(c).rlike(r"\A([01][0-9]|2[0-3])[0-5][0-9]\z"), (
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 3, 2).cast("int")))
    day = F.explode(F.array(*[F.when(F.contains("C_DAYS", F.lit(d)), F.lit(i * DAY_MINUTES))
                              for i, d in enumerate(DAYS)])).alias("day")
    held = meetings(schedule).where(not_blank("C_BLDG_NUM") & not_blank("C_ROOM_NUM")).select(
        *room, section, minute("C_START_TIME").alias("start"), minute("C_STOP_TIME").alias("stop"),
        "C_DAYS").where("start < stop").select(*room, "section", "start", "stop", day).where(
        "day IS NOT NULL").select(*room, "section", (F.col("day") + F.col("start")).alias("start"),
                                  (F.col("day") + F.col("stop")).alias("stop")).distinct()
    spark = schedule.sparkSession
    keys = ", ".join(room)
    return spark.sql(f"""
WITH edges AS (  -- +1 where a section's meeting begins, -1 where it ends
  SELECT {keys}, section, start AS at, 1 AS step FROM {{held}}
  UNION ALL SELECT {keys}, section, stop, -1 FROM {{held}}),
moments AS (SELECT {keys}, section, at, sum(step) AS step FROM edges GROUP BY {keys}, section, at),
running AS (SELECT *, sum(step) OVER (PARTITION BY {keys}, section ORDER BY at) AS open FROM moments),
merged AS (  -- a section counts once however many of its meetings overlap
  SELECT {keys}, section, at, CASE WHEN open > 0 AND open = step THEN 1 WHEN open = 0 AND step < 0 THEN -1
    ELSE 0 END AS step FROM running),
changes AS (SELECT {keys}, at, sum(step) AS step FROM merged GROUP BY {keys}, at),
levels AS (SELECT {keys}, sum(step) OVER (PARTITION BY {keys} ORDER BY at) AS sections,
  lead(at) OVER (PARTITION BY {keys} ORDER BY at) - at AS minutes FROM changes),
used AS (SELECT {keys}, sum(CASE WHEN sections > 0 THEN minutes ELSE 0 END) AS used_minutes,
  sum(CASE WHEN sections > 1 THEN minutes ELSE 0 END) AS clash_minutes FROM levels GROUP BY {keys}),
counted AS (SELECT {keys}, count(*) AS n_sections FROM (SELECT DISTINCT {keys}, section FROM {{held}}) GROUP BY {keys})
SELECT {', '.join(f'u.{c}' for c in room)}, n_sections, CAST(coalesce(used_minutes, 0) AS BIGINT) AS used_minutes,
  CAST(coalesce(clash_minutes, 0) AS BIGINT) AS clash_minutes
FROM used u JOIN counted c ON {' AND '.join(f'u.{c} <=> c.{c}' for c in room)}""", held=held)


# Query entry points: each takes a session and the folder holding the tables.

def rooms_over_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Course sections that are larger than the room they meet in."""
    t = Tables(spark, root)
    return over_capacity(t.course_schedule, t.rooms, t.submissions)


def room_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Minutes a week that each room is in use, and double-booked, per term."""
    return utilization(Tables(spark, root).course_schedule)

"""Room use and capacity against minute-by-minute and row-by-row versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import pytest

from sieve.plans import schedule
from sieve.plans.schedule_sql import ROOMS_OVER_CAPACITY_SQL

@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_over_capacity(spark, root):
    con = duckdb.connect()
    for t in ("submissions", "rooms", "course_schedule"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    got = schedule.rooms_over_capacity(spark, root).collect()
    assert Counter(map(tuple, got)) == Counter(con.sql(ROOMS_OVER_CAPACITY_SQL).fetchall())


def by_minute(rows):
    week = defaultdict(lambda: defaultdict(set))
    for r in rows:
        r = {k: v.strip(" ") if isinstance(v, str) else v for k, v in r.asDict().items()}
        for s in ("", "2", "3"):
            at = [r[f"C_{x}_TIME{s}"] or "" for x in ("START", "STOP")]
            if not (r[f"C_BLDG_NUM{s}"] and r[f"C_ROOM_NUM{s}"]) or not all(
                    re.fullmatch("([01][0-9]|2[0-3])[0-5][0-9]", x) for x in at):
                continue
            start, stop = (int(x[:2]) * 60 + int(x[2:]) for x in at)
            for day in set(r[f"C_DAYS{s}"] or "") & set("MTWRFSU"):
                for minute in range(start, stop):
                    week[r["C_INST"], r["C_YEAR"], r["C_TERM"], r[f"C_BLDG_NUM{s}"], r[f"C_ROOM_NUM{s}"]][
                        day, minute].add((r["C_CRS_SBJ"], r["C_CRS_NUM"], r["C_CRS_SEC"]))
    return {(*room, len(set().union(*use.values())), len(use), sum(len(x) > 1 for x in use.values()))
            for room, use in week.items()}


def test_utilization_minute_by_minute(spark, root):
    got = schedule.room_utilization(spark, root).collect()
    want = by_minute(spark.read.parquet(f"{root}/course_schedule.parquet").collect())
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert any(r["clash_minutes"] for r in got)


def test_meetings_that_touch_or_overlap(spark):
    # Made-up meetings of one room: a section overlapping itself, then another next to and over it.
    columns = ["pk bigint", "C_INST string", "C_YEAR string", "C_TERM string", "C_CRS_SBJ string",
               "C_CRS_NUM string", "C_CRS_SEC string", "C_CLASS_SIZE string"]
    columns += [f"{c}{s} string" for s in ("", "2", "3") for c in schedule.MEETING]
    slot = lambda a, b, days="M": (a, b, days, "1", "1")
    rows = [(1, "i", None, "t", "s", "1", None, "9", *slot("0900", "1000"), *slot("0930", "1030"), *slot("1030", "1100")),
            (2, "i", None, "t", "s", "2", None, "9", *slot("1100", "1130"), *slot("1000", "1015", "MxM"), *slot("2400", "0100"))]
    table = spark.createDataFrame(rows, ", ".join(columns))
    assert [tuple(r)[5:] for r in schedule.utilization(table).collect()] == [(2, 150, 15)]

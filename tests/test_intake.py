"""The intake of a landing folder: outcomes per file, and runs that stop halfway
(all files are made up)."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from sieve.plans import intake
from sieve.plans.buildings import RULE_CODES, SIBLING_RULES, validate_buildings
from sieve.plans.landing import load_kind
from sieve.plans.rule_packs import ROOMS, run_pack
from sieve.sources.landing import DECLARED
from sieve.sources.tables import Tables

NOON = dt.datetime(2025, 1, 1, 12)
ROW = "1206|OGDN|O|2025|Old Main|{}|MAIN|1990|0|1000.5|1|250|0|77|N"
GOOD = "\n".join(ROW.format(n) for n in ("0001", "0002", "0002")) + "\nshort|row\n"
ROOM = "1206,2025,0001,{},,100,2,210,Lab,12,\"2,097\",Y,N,0,20250101\n"


def path(kind, pk, name):
    return f"landing/{kind}/1206/2025/01/01/{pk}/{name}"


FILES = {path("buildings", 1, "a.psv"): GOOD.encode(), path("buildings", 2, "b.psv"): GOOD.encode(),
         path("buildings", "x7", "c.psv"): GOOD.encode(), path("rooms", 3, "r.csv"): (ROOM.format(5) * 2).encode(),
         path("rooms", 4, "empty.csv"): b"", path("buildings", 5, "cut.xlsx"): b"PK\x03\x04 cut short",
         path("rooms", 6, "scan.pdf"): b"%PDF\x00\x01", path("plans", 1, "plan.txt"): b"a floor plan"}


def files(spark, given=FILES) -> DataFrame:
    return spark.createDataFrame([(p, NOON, len(c), c) for p, c in given.items()],
                                 "path string, modification_time timestamp, length bigint, content binary")


def tables(spark, data_dir, *approved) -> Tables:
    rows = [(i, pk, " Approved ", NOON, "ann") for i, pk in enumerate(approved)] + [
        (90, 2, "approved", NOON, "ann"), (91, 2, "rejected", NOON, "bob")]
    return Tables(spark, f"{data_dir}/sf0.001").with_frames(approvals=spark.createDataFrame(
        rows, "decision_id bigint, pk bigint, decision string, decided_at timestamp, reviewer string"))


def content(spark, out):
    """Every table of the intake without its run numbers."""
    names = ("rows_buildings", "rows_rooms", "review", "findings", "messages", "status", "staging_buildings",
             "staging_rooms", "warehouse_buildings", "warehouse_rooms")
    found = {n: sorted(map(str, intake.intake_table(spark, out, n).drop("run", "message").collect())) for n in names}
    found["outcomes"] = sorted(map(tuple, intake.outcomes(spark, out).collect()))
    return found


@pytest.fixture(scope="module")
def whole(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("intake"))
    assert intake.run_intake(spark, files(spark), tables(spark, data_dir, 1, 3, 5), out) == 1
    return out


def test_outcomes(spark, whole, data_dir):
    got = {r["path"]: tuple(r)[1:] for r in intake.outcomes(spark, whole).collect()}
    n, fatal = got[path("buildings", 1, "a.psv")][5:7]
    assert n > 0 and got == {
        path("buildings", 1, "a.psv"): (1, "buildings", "archive", 4, 1, n, fatal, True, 3),
        path("buildings", 2, "b.psv"): (2, "buildings", "archive", 4, 1, n, fatal, False, 0),
        path("buildings", "x7", "c.psv"): (None, "buildings", "archive", 4, 1, n, fatal, False, 0),
        path("rooms", 3, "r.csv"): (3, "rooms", "archive", 2, 0, *got[path("rooms", 3, "r.csv")][5:7], True, 2),
        path("rooms", 4, "empty.csv"): (4, "rooms", "error", 0, 0, 0, 0, False, 0),
        path("buildings", 5, "cut.xlsx"): (5, "buildings", "error", 0, 0, 0, 0, True, 0),
        path("rooms", 6, "scan.pdf"): (6, "rooms", "error", 0, 0, 0, 0, False, 0),
        path("plans", 1, "plan.txt"): (1, "plans", "archive", 0, 0, 0, 0, True, 0)}


def test_findings_are_those_of_the_file_alone(spark, whole, data_dir):
    found = intake.intake_table(spark, whole, "findings")
    for kind, name in (("buildings", path("buildings", 1, "a.psv")), ("rooms", path("rooms", 3, "r.csv"))):
        rows = load_kind(files(spark).where(F.col("path") == name), kind).where("NOT malformed")
        alone = Tables(spark, f"{data_dir}/sf0.001").with_frames(**{kind: rows.select("pk", *DECLARED[kind])})
        want = (validate_buildings(alone).where(~F.col("code").isin(*SIBLING_RULES)) if kind == "buildings" else
                run_pack(alone, ROOMS, kinds=("missing", "invalid", "exceeds", "repeated")))
        got = found.where(F.col("path") == name)
        assert sorted(map(tuple, got.select("code", "severity", "record").collect())) == sorted(
            map(tuple, want.select("code", "severity", "record").collect()))
    assert set(RULE_CODES) >= {r["code"] for r in found.where("code LIKE 'b%'").collect()}


def test_every_file_is_kept_and_every_finding_told(spark, whole):
    for p, data in FILES.items():
        zone = "error" if p.endswith(("xlsx", "pdf", "empty.csv")) else "archive"
        with open(f"{whole}/{zone}/{p}", "rb") as f:
            assert f.read() == data
    messages = intake.intake_table(spark, whole, "messages").collect()
    findings = intake.intake_table(spark, whole, "findings").groupBy("path", "code").count().collect()
    assert {(m["path"], m["code"]): len(json.loads(m["message"])["data"]) for m in messages} == {
        (r["path"], r["code"]): r["count"] for r in findings}
    assert [tuple(r) for r in intake.intake_table(spark, whole, "review").select("row_no", "raw").distinct().collect()] \
        == [(4, "short|row")]
    loaded = intake.intake_table(spark, whole, "warehouse_buildings").select("B_KEY", "B_GROSS").collect()
    assert sorted(map(tuple, loaded)) == [("120620250001", 250.0), ("120620250002", 250.0), ("120620250002", 250.0)]


@pytest.mark.parametrize("stop_after", [1, 4, 9])
def test_a_stopped_run_counts_nowhere_and_is_repeated(spark, data_dir, whole, scratch_dir, monkeypatch, stop_after):
    written, write = [], DataFrameWriter.parquet

    def failing(self, path, *args, **kwargs):
        if len(written) == stop_after:
            raise OSError("stopped")
        written.append(path)
        return write(self, path, *args, **kwargs)

    given = tables(spark, data_dir, 1, 3, 5)
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", failing)
        with pytest.raises(OSError, match="stopped"):
            intake.run_intake(spark, files(spark), given, scratch_dir)
    assert intake.outcomes(spark, scratch_dir) is None
    assert intake.run_intake(spark, files(spark), given, scratch_dir) == 1
    assert content(spark, scratch_dir) == content(spark, whole)


def test_reruns_add_only_new_files_and_late_approvals(spark, data_dir, whole, scratch_dir):
    given = files(spark)
    early = given.where(~F.col("path").contains("rooms"))
    assert intake.run_intake(spark, early, tables(spark, data_dir, 5), scratch_dir) == 1
    assert intake.intake_table(spark, scratch_dir, "staging_buildings").count() == 0
    assert intake.run_intake(spark, early, tables(spark, data_dir, 5), scratch_dir) is None
    assert intake.run_intake(spark, given, tables(spark, data_dir, 1, 3, 5), scratch_dir) == 2
    assert intake.run_intake(spark, given, tables(spark, data_dir, 1, 3, 5), scratch_dir) is None
    assert content(spark, scratch_dir) == content(spark, whole)
    assert len(glob.glob(f"{scratch_dir}/outcomes/run=*")) == 2


def test_no_files(spark, data_dir, scratch_dir):
    intake.run_intake(spark, files(spark, {}), tables(spark, data_dir), scratch_dir)
    assert intake.outcomes(spark, scratch_dir).count() == 0

"""The nightly validation of buildings, rooms and courses: only what is new, or has
a new sibling file, is checked.

The findings of a submission depend on its own rows, on the sibling files that have
arrived, and on the rules with their lookups.  A check covers one submission at one
time: its rows, and those of the siblings it can see, stand in a batch of their own,
so the same rules that run over whole tables also tell what was true on any day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.plans.buildings import RULE_CODES, SIBLING_RULES, validate_buildings
from sieve.plans.reports import message_chunks
from sieve.plans.rule_packs import COURSES, ROOMS, run_pack
from sieve.session import checkpoint_root
from sieve.sinks.writers import complete_runs, write_run
from sieve.sources.tables import Tables

KINDS = ("buildings", "rooms", "courses")
RULES = ("rule_catalog", "rule_definitions", "code_lists", "institutions")


def arrivals(submissions: DataFrame) -> DataFrame:
    """``(pk, kind, batch_id, day)``: the UTC day on which each submission arrived;
    redelivered events change nothing."""
    day = F.date_from_unix_date((F.min(F.unix_micros("received_at")) / 86_400_000_000).cast("int"))
    return submissions.where(F.col("file_type").isin(*KINDS)).groupBy("pk").agg(
        F.min("file_type").alias("kind"), F.min("batch_id").alias("batch_id"), day.alias("day"))


def sibling_files(arrived: DataFrame) -> DataFrame:
    """``(pk, sibling, day)``: the rooms files of a buildings file's batch and the
    other way round, with the day that the sibling arrived."""
    files = arrived.where(F.col("kind").isin("buildings", "rooms"))
    other = files.select(F.col("pk").alias("sibling"), "batch_id", F.col("kind").alias("other"), "day")
    return files.drop("day").join(other, "batch_id").where(F.col("kind") != F.col("other")).select(
        "pk", "sibling", "day")


def check(tables: Tables, checks: DataFrame, seen: DataFrame, filled: bool | None = False,
          codes=None, kinds: tuple[str, ...] | None = None) -> list[DataFrame]:
    """Findings of each check, with ``check`` in the place of ``pk``: one table for
    each kind of submission.

    ``checks`` has ``check`` (text), ``pk`` and ``kind``; ``seen`` names the
    ``sibling`` files that a ``check`` takes into account.  ``codes`` chooses building
    rules, and ``kinds`` the kinds of the others."""
    rows = lambda table, keys, pk: tables[table].join(
        keys.withColumnRenamed(pk, "_pk"), F.col("pk") == F.col("_pk")).drop("pk", "_pk")
    beside = F.concat(F.lit("beside "), "check")
    batches = checks.select(F.col("check").alias("pk"), F.col("check").alias("batch_id")).unionByName(
        seen.select(beside.alias("pk"), F.col("check").alias("batch_id")).distinct())
    own = {kind: rows(kind, checks.where(F.col("kind") == kind).select("check", "pk"), "pk").withColumnRenamed(
        "check", "pk") for kind in KINDS}

    def siblings(kind: str) -> DataFrame:
        """The rows of ``kind`` that checks of the other kind see."""
        keys = seen.join(checks.where(F.col("kind") == ("rooms" if kind == "buildings" else "buildings")).select("check"),
                         "check").select(beside.alias("mark"), "sibling")
        return rows(kind, keys, "sibling").withColumnRenamed("mark", "pk")

    return [df.withColumnRenamed("pk", "check") for df in (
        validate_buildings(tables.with_frames(buildings=own["buildings"], rooms=siblings("rooms"),
                                              submissions=batches), filled=filled, codes=codes),
        run_pack(tables.with_frames(rooms=own["rooms"], buildings=siblings("buildings"), submissions=batches),
                 ROOMS, filled=filled, kinds=kinds),
        run_pack(tables.with_frames(courses=own["courses"]), COURSES, filled=filled, kinds=kinds))]


def _count(found: DataFrame, key: str) -> DataFrame:
    return found.groupBy(key).agg(F.count(F.lit(1)).alias("n_findings"),
                                  F.count_if(F.col("severity") == "fatal").alias("n_fatal")).checkpoint()


def count_findings(tables: Tables, checks: DataFrame, seen: DataFrame) -> DataFrame:
    """``(check, n_findings, n_fatal)`` of the checks that have findings.

    Most rules look at a submission's own rows only, so what they find is the same in
    each of its checks: it is counted once a submission, where its rows lie.  Only the
    rules on sibling files look at every check."""
    alone = {
        "buildings": lambda: validate_buildings(tables, codes=[c for c in RULE_CODES if c not in SIBLING_RULES]),
        "rooms": lambda: run_pack(tables, ROOMS, kinds=tuple(k for k in ROOMS.kinds if k != "orphan")),
        "courses": lambda: run_pack(tables, COURSES)}
    # One set of rules after the other: together, their lookups may fill the driver.
    own = reduce(DataFrame.union, [_count(found(), "pk").withColumn("kind", F.lit(kind))
                                   for kind, found in alone.items()])
    beside = [_count(found, "check") for found in check(
        tables, checks, seen, codes=SIBLING_RULES, kinds=("orphan",))[:2]]
    return reduce(DataFrame.union, [checks.join(own, ["pk", "kind"]).select(
        "check", "n_findings", "n_fatal"), *beside]).groupBy("check").agg(
        F.sum("n_findings").alias("n_findings"), F.sum("n_fatal").alias("n_fatal"))


def with_rows(tables: Tables, arrived: DataFrame) -> DataFrame:
    """The submissions that have rows in the table of their kind."""
    held = reduce(DataFrame.union, [tables[k].select("pk", F.lit(k).alias("kind")).distinct() for k in KINDS])
    return arrived.join(held, ["pk", "kind"], "left_semi")


def nightly_validation(spark: SparkSession, root: str) -> DataFrame:
    """What each day's run validated, why, and how many findings it had."""
    checkpoint_root(spark)
    tables = Tables(spark, root)
    every = arrivals(tables.submissions).checkpoint()
    files, siblings = with_rows(tables, every), sibling_files(every)
    new = files.select("pk", "kind", F.col("day").alias("run_date"), F.lit("new").alias("reason"))
    again = files.join(siblings.withColumnRenamed("day", "run_date"), "pk").where(F.col("day") < F.col("run_date")).select(
        "pk", "kind", "run_date", F.lit("sibling").alias("reason")).distinct()
    checks = new.unionByName(again).withColumn("check", F.concat_ws(" ", "run_date", "pk")).checkpoint()
    seen = checks.join(siblings, "pk").where(F.col("day") <= F.col("run_date")).select("check", "sibling")
    return checks.join(count_findings(tables, checks, seen), "check", "left").fillna(0, ["n_findings", "n_fatal"]).select(
        "run_date", "pk", F.col("kind").alias("file_type"), "reason", "n_findings", "n_fatal")


def _rules_mark(tables: Tables) -> str:
    """A text that changes with any rule, definition or lookup."""
    sums = [tables[name].agg(F.count(F.lit(1)), F.sum(F.xxhash64(*tables[name].columns).cast("decimal(38,0)")))
            for name in RULES]
    return str([tuple(r) for r in reduce(DataFrame.union, sums).collect()])


def run_nightly(spark: SparkSession, root: str, out: str) -> int:
    """Validate every submission that is new, has a new sibling file, or was checked
    by other rules, and return how many those are.

    Findings, messages and statuses lie under the run's number in ``findings``,
    ``messages`` and ``status`` of ``out``; :func:`sieve.sinks.writers.current_findings`
    reads the latest findings of every submission.  The list of what was checked
    comes last, so a run that stops is repeated as a whole."""
    checkpoint_root(spark)
    tables = Tables(spark, root)
    every = arrivals(tables.submissions).checkpoint()
    siblings = sibling_files(every)
    known = siblings.groupBy("pk").agg(F.sort_array(F.collect_set("sibling")).cast("string").alias("beside"))
    marks = with_rows(tables, every).join(known, "pk", "left").select("pk", "kind", F.sha2(F.concat_ws(
        "|", F.lit(_rules_mark(tables)), "beside"), 256).alias("mark"))
    runs = complete_runs(spark, f"{out}/marks")
    if runs:
        latest = spark.read.parquet(f"{out}/marks").where(F.col("run").isin([n for n, _ in runs])).groupBy("pk").agg(
            F.max_by("mark", "run").alias("mark"))
        marks = marks.join(latest, ["pk", "mark"], "left_anti")
    marks = marks.checkpoint()
    count = marks.count()
    if not count:
        return 0
    checks = marks.select("pk", "kind", F.col("pk").cast("string").alias("check"))
    seen = checks.join(siblings, "pk").select("check", "sibling")
    found = reduce(DataFrame.unionByName, [df.checkpoint() for df in check(tables, checks, seen, filled=None)])
    found = found.withColumn("pk", F.col("check").cast("bigint")).drop("check")
    number = write_run(found.drop("filled"), marks, f"{out}/findings")
    message_chunks(found.select("pk", "code", F.col("filled").alias("record")), checkpoint_root(spark)).write.mode(
        "overwrite").parquet(f"{out}/messages/run={number}")
    marks.select("pk", F.lit("qa_qc").alias("status")).write.mode("overwrite").parquet(f"{out}/status/run={number}")
    marks.select("pk", "mark").write.mode("overwrite").parquet(f"{out}/marks/run={number}")
    return count

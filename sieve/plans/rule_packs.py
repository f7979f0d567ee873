"""Room and course rules by catalog code.

The catalog says how serious a coded rule is and whether it is in use; the rule
definitions say what it checks.  Both are kept by hand, so definitions are
cleaned first, and codes without a usable one are reported instead of run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sieve.functions import lookup_text, trim_spaces
from sieve.functions.text import number_order, sql_string
from sieve.operators.clean import trim_strings
from sieve.operators.siblings import BUILDING_KEY, ROOM_KEY, pk_batches
from sieve.plans.building_suite import record_forms
from sieve.plans.buildings import RULE_CODES
from sieve.sources.catalog import catalog_by_code
from sieve.sources.tables import Tables

ROW_KEY = "pk"


@dataclass(frozen=True)
class Pack:
    """The rules of one table: its catalog prefixes, the kinds of check it
    knows, and the columns that identify a row to a reviewer."""

    table: str
    prefixes: tuple[str, ...]
    kinds: tuple[str, ...]
    identity: tuple[str, ...]


ROOMS = Pack("rooms", ("r",), ("missing", "invalid", "exceeds", "repeated", "orphan"),
             ("R_INST", "R_BUILD_NUMBER", "R_NUMBER"))
COURSES = Pack("courses", ("c", "sc"), ("missing", "invalid", "exceeds", "repeated"),
               ("C_CRS_SBJ", "C_CRS_NUM", "C_CRS_SEC"))


def rule_codes(tables: Tables, pack: Pack) -> DataFrame:
    """One row per catalog code of the pack and definition: ``code, kind,
    fields`` (joined by commas), ``domain, severity, active`` and ``state``:
    'ready', 'broken' (unknown kind, column or list, or a wrong number of
    columns) or 'undefined'."""
    codes = catalog_by_code(tables.rule_catalog).where(
        F.regexp_extract("code", "^([a-z]*)", 1).isin(*pack.prefixes)).drop("table_order")
    given = tables.rule_definitions.select(
        F.lower(trim_spaces("code")).alias("code"), trim_spaces("kind").alias("kind"),
        F.transform("fields", lambda x: F.coalesce(F.upper(F.trim(x)), F.lit(""))).alias("names"),
        trim_spaces("domain").alias("domain")).distinct()
    lists = tables.code_lists.select(trim_spaces("list_name").alias("known")).distinct()
    columns = [c.upper() for c in tables[pack.table].columns if c != ROW_KEY]
    n = F.size("names")
    usable = (F.col("kind").isin(*pack.kinds)
              & F.forall("names", lambda x: x.isin(*columns))
              & F.when(F.col("kind") == "invalid", (n == 1) & F.col("known").isNotNull())
              .when(F.col("kind") == "exceeds", n == 2).otherwise(n >= 1))
    return codes.join(given, "code", "left").join(lists, F.col("domain") == F.col("known"), "left") \
        .select("code", "kind", F.array_join("names", ",").alias("fields"), "domain", "severity",
                "active", F.when(F.col("names").isNull(), "undefined")
                .when(F.coalesce(usable, F.lit(False)), "ready").otherwise("broken").alias("state"))


def _is_blank(column: str, text: set[str]) -> str:
    return f"coalesce({column} = '', true)" if column in text else f"{column} IS NULL"


def _condition(kind: str, fields: list[str], text: set[str], codes: list[str]) -> str:
    if kind == "invalid":
        c = f"CAST({fields[0]} AS STRING)"
        known = f"{c} IN ({', '.join(map(sql_string, codes))})" if codes else "false"
        return f"NOT {_is_blank(fields[0], text)} AND NOT {known}"
    if kind == "exceeds":
        return " > ".join(f"_number_{c}" for c in fields)
    return "_orphan"


def run_pack(tables: Tables, pack: Pack, filled: bool | None = False,
             kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Findings ``(pk, code, severity, record)`` of every active, ready rule.

    The definitions and the codes they refer to are configuration and become
    part of the plan: checks of one sort share a scan, and all checks for
    repeated values share one exchange.  With ``filled``, records show NULLs as 0
    or ''; with None, they have both forms, the second as ``filled``.  ``kinds``
    chooses the kinds of check."""
    ready = rule_codes(tables, pack).where("active AND state = 'ready'").where(
        F.col("kind").isin(*(kinds or pack.kinds))).orderBy("code", "kind", "fields", "domain").collect()
    domains = {r["domain"] for r in ready if r["kind"] == "invalid"}
    codes: dict[str, list[str]] = {}
    for r in tables.code_lists.where(
            trim_spaces("list_name").isin(*domains) & (lookup_text("inactive") == "N")).select(
            trim_spaces("list_name").alias("name"), lookup_text("code").alias("code")).distinct().collect():
        if r["code"] is not None:
            codes.setdefault(r["name"], []).append(r["code"])

    data = tables[pack.table]
    text = {f.name for f in data.schema.fields if isinstance(f.dataType, StringType)}
    rows = trim_strings(data, keep=(ROW_KEY,))
    if any(r["kind"] == "orphan" for r in ready):
        rows = _with_orphans(rows, tables)
    compared = {c for r in ready if r["kind"] == "exceeds" for c in r["fields"].split(",")}
    rows = rows.withColumns({f"_number_{c}": number_order(c) for c in sorted(compared)})

    def finding(r: Row) -> str:
        shown = dict.fromkeys([*pack.identity, *r["fields"].split(",")])
        value = lambda c, filled: f"coalesce({c}, {_nothing(c, text)})" if filled else c
        record = lambda filled: "to_json(named_struct(" + ", ".join(
            f"'{c}', {value(c, filled)}" for c in shown) + "))"
        return (f"named_struct('code', {sql_string(r['code'])}, 'severity', "
                f"{sql_string(r['severity']) if r['severity'] is not None else 'CAST(NULL AS STRING)'}, "
                f"{record_forms(record, filled)})")

    parts = []
    missing = [r for r in ready if r["kind"] == "missing"]
    if missing:
        parts.append(_missing(rows, missing, pack, text, filled))
    single = [r for r in ready if r["kind"] not in ("missing", "repeated")]
    if single:
        cases = ", ".join(
            f"CASE WHEN {_condition(r['kind'], r['fields'].split(','), text, codes.get(r['domain'], []))} "
            f"THEN {finding(r)} END" for r in single)
        parts.append(rows.select(ROW_KEY, F.explode(F.expr(f"array({cases})")).alias("f")).where(
            "f IS NOT NULL").select(ROW_KEY, "f.*"))
    repeated = [r for r in ready if r["kind"] == "repeated"]
    if repeated:
        # Only keys and the columns that findings show are exchanged, each column once
        # a row; records nobody asks for cost nothing.
        shown = dict.fromkeys(c for r in repeated for c in (*pack.identity, *r["fields"].split(",")))
        keys = ", ".join(
            f"named_struct('rule', {i}, 'key', to_json(named_struct("
            + ", ".join(f"'{c}', {c}" for c in r["fields"].split(",")) + ")))" for i, r in enumerate(repeated))
        same = Window.partitionBy(ROW_KEY, "_same.rule", "_same.key")
        forms = ("record", "filled") if filled is None else ("record",)
        parts.append(rows.select(ROW_KEY, *shown, F.explode(F.expr(f"array({keys})")).alias("_same")).withColumn(
            "_times", F.count(F.lit(1)).over(same)).where("_times > 1").select(ROW_KEY, *[F.expr(
                "CASE _same.rule " + " ".join(f"WHEN {i} THEN {finding(r)}.{name}" for i, r in enumerate(repeated))
                + " END").alias(name) for name in ("code", "severity", *forms)]))
    if not parts:
        key = data.schema[ROW_KEY].dataType.simpleString()
        more = ", filled string" if filled is None else ""
        return tables.spark.createDataFrame(
            [], f"{ROW_KEY} {key}, code string, severity string, record string{more}")
    return reduce(DataFrame.union, parts)


def _nothing(column: str, text: set[str]) -> str:
    """What a filled record shows for NULL."""
    return "''" if column in text else "0"


def _missing(rows: DataFrame, rules: list[Row], pack: Pack, text: set[str], filled: bool | None) -> DataFrame:
    """Findings of the rules whose columns are all blank.

    There are very many of them, but few patterns of blanks: each row gets its
    pattern (a character a column: 0 a value, 1 NULL, 2 ''), the rules are
    decided once for every distinct pattern, and rows take over what theirs
    breaks.  The blank part of a record is known from the pattern too."""
    tested = sorted({c for r in rules for c in r["fields"].split(",")})
    pattern = F.expr("concat(" + ", ".join(
        f"CASE WHEN {c} IS NULL THEN '1' " + (f"WHEN {c} = '' THEN '2' " if c in text else "") + "ELSE '0' END"
        for c in tested) + ")")
    names = F.expr(f"array({', '.join(map(sql_string, tested))})")

    def rule(r: Row) -> str:
        fields = dict.fromkeys(r["fields"].split(","))
        more = [c for c in fields if c not in pack.identity]
        places = lambda columns: f"CAST(array({', '.join(str(tested.index(c)) for c in columns)}) AS ARRAY<INT>)"
        filled = ",".join(f'"{c}":' + ('""' if c in text else "0") for c in more)
        severity = "CAST(NULL AS STRING)" if r["severity"] is None else sql_string(r["severity"])
        return (f"named_struct('code', {sql_string(r['code'])}, 'severity', {severity}, 'tested', {places(fields)}, "
                f"'more', {places(more)}, 'more_filled', {sql_string(filled)})")

    # One text: a call to Spark for each constant takes longer than the checks.
    known = F.expr(f"array({', '.join(map(rule, rules))})")
    state = lambda i: F.substring(F.col("pattern"), i + 1, F.lit(1))
    held = rows.withColumn("pattern", pattern)
    broken = held.select("pattern").distinct().select("pattern", F.explode(F.filter(known, lambda r: F.forall(
        r["tested"], lambda i: state(i) != "0"))).alias("r")).select(
        "pattern", "r.code", "r.severity", "r.more_filled", F.array_join(F.transform(
            F.filter("r.more", lambda i: state(i) == "2"),
            lambda i: F.concat(F.lit('"'), F.get(names, i), F.lit('":""'))), ",").alias("more"))

    def record(shown: str, more: str) -> F.Column:
        inner = F.expr(f"substring({shown}, 2, length({shown}) - 2)")
        return F.concat(F.lit("{"), F.concat_ws(",", F.nullif(inner, F.lit("")), F.nullif(F.col(more), F.lit(""))),
                        F.lit("}"))

    plain = F.to_json(F.struct(*pack.identity)).alias("shown")
    full = F.to_json(F.struct(*[F.expr(f"coalesce({c}, {_nothing(c, text)})").alias(c) for c in pack.identity]))
    found = held.select(ROW_KEY, "pattern", plain, full.alias("shown_filled")).join(broken, "pattern")
    forms = {"record": record("shown", "more"), "filled": record("shown_filled", "more_filled")}
    if filled is not None:
        forms = {"record": forms["filled" if filled else "record"]}
    return found.select(ROW_KEY, "code", "severity", *[c.alias(name) for name, c in forms.items()])


def _with_orphans(rooms: DataFrame, tables: Tables) -> DataFrame:
    """Rooms with ``_orphan``: no building of the sibling file has their key."""
    batches = pk_batches(tables.submissions)
    keys = trim_strings(tables.buildings.select(ROW_KEY, *BUILDING_KEY)).join(batches, ROW_KEY).select(
        F.col("batch_id").alias("_batch"), *BUILDING_KEY).distinct()
    found = rooms.join(batches, ROW_KEY, "left")
    same = [F.col(a) == F.col(b) for a, b in zip(("batch_id", *ROOM_KEY), ("_batch", *BUILDING_KEY))]
    return found.join(keys, same, "left").select(rooms["*"], F.col("_batch").isNull().alias("_orphan"))


def unusable_codes(tables: Tables) -> DataFrame:
    """Active catalog codes that can't run as they should: ``broken`` if any of
    their definitions is, ``undefined`` if they have none that counts, and how many
    submissions they would have covered."""
    states = reduce(DataFrame.union, [rule_codes(tables, pack).groupBy("code").agg(
        F.count_if(F.col("state") == "ready").alias("n_ready"),
        F.count_if(F.col("state") == "broken").alias("n_broken")) for pack in (ROOMS, COURSES)])
    covered = reduce(DataFrame.union, [
        tables[table].agg(F.count_distinct("pk").alias("n_submissions")).select(
            F.explode(F.array(*map(F.lit, prefixes))).alias("prefix"), "n_submissions")
        for table, prefixes in (("buildings", ("b",)), (ROOMS.table, ROOMS.prefixes), (COURSES.table, COURSES.prefixes))])
    codes = catalog_by_code(tables.rule_catalog).where("active").withColumn(
        "prefix", F.regexp_extract("code", "^([a-z]*)", 1))
    found = codes.join(states, "code", "left").join(covered, "prefix", "left").fillna(
        0, ["n_ready", "n_broken", "n_submissions"])
    return found.where((F.col("n_broken") > 0) | (F.col("n_ready") == 0) & ~F.col("code").isin(*RULE_CODES)).select(
        "code", "severity", F.when(F.col("n_broken") > 0, "broken").otherwise("undefined").alias("state"),
        "n_ready", "n_broken", "n_submissions")


# Query entry points: each takes a session and the folder holding the tables.

def room_rule_codes(spark: SparkSession, root: str) -> DataFrame:
    """What each room code of the catalog checks, and whether it can run."""
    return rule_codes(Tables(spark, root), ROOMS)


def course_rule_codes(spark: SparkSession, root: str) -> DataFrame:
    """What each course code of the catalog checks, and whether it can run."""
    return rule_codes(Tables(spark, root), COURSES)


def validate_room_batch(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the coded room rules over all rooms submissions."""
    return run_pack(Tables(spark, root), ROOMS)


def validate_course_batch(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the coded course rules over all course submissions."""
    return run_pack(Tables(spark, root), COURSES)


def unusable_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """Active catalog codes that are undefined or broken, and what they would cover."""
    return unusable_codes(Tables(spark, root))

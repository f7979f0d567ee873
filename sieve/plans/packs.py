"""Plausibility checks of rooms and courses, and the column completeness profile.

Besides the coded rules, these checks look for values that can't be right: dates
that don't exist, areas below zero, courses that end before they start.  Each has
a name and a severity of its own, and reports findings in the shape of the coded
rules: ``(pk, code, severity, record)``.  Row checks run in one projection (an
array of findings per row, exploded); grouped and sibling checks are separate
aggregates or joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions.text import PLAIN_DECIMAL, sql_plain_integer, sql_string, sql_two_layout_date
from sieve.plans.courses import CODE_FIELDS, COURSE_COLUMNS, SECTION
from sieve.sources.lookups import BROADCAST_MAX_ROWS
from sieve.sources.tables import Tables


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _present(c: str) -> str:
    return f"NOT {_blank(c)}"


ROOM_KEY_COLS = ("R_INST", "R_YEAR", "R_BUILD_NUMBER", "R_NUMBER")


ROOM_TEXT_COLS = ("R_INST", "R_YEAR", "R_BUILD_NUMBER", "R_NUMBER", "R_SUFFIX", "R_GROUP1",
                  "R_USE_CATEGORY", "R_USE_CODE", "R_NAME", "R_DISAB_ACC", "R_PRORATION",
                  "R_UPDATE_DATE")
ROOM_MEASURE_COLS = ("R_STATIONS", "R_AREA", "R_PRORATED_AREA")


def room_rules(year: str) -> tuple:
    """The room pack's row checks as ``(code, severity, SQL predicate)`` over
    the trimmed room row and its lookup flags."""
    date_ok = ("(length(R_UPDATE_DATE) = 8 AND R_UPDATE_DATE RLIKE '^[0-9]+$' AND "
               "(try_to_date(R_UPDATE_DATE, 'yyyyMMdd') IS NOT NULL "
               "OR try_to_date(R_UPDATE_DATE, 'MMddyyyy') IS NOT NULL))")
    return (
        ("room_blank_institution", "fatal", _blank("R_INST")),
        ("room_unknown_institution", "fatal", f"{_present('R_INST')} AND NOT _inst_ok"),
        ("room_blank_year", "fatal", _blank("R_YEAR")),
        ("room_other_year", "fatal", f"{_present('R_YEAR')} AND R_YEAR <> '{year}'"),
        ("room_blank_building", "fatal", _blank("R_BUILD_NUMBER")),
        ("room_blank_number", "fatal", _blank("R_NUMBER")),
        ("room_invalid_group", "fatal", f"{_present('R_GROUP1')} AND NOT _group_ok"),
        ("room_invalid_use_category", "fatal", f"{_present('R_USE_CATEGORY')} AND NOT _cat_ok"),
        ("room_invalid_use_code", "fatal", f"{_present('R_USE_CODE')} AND NOT _use_ok"),
        ("room_missing_area", "fatal", "R_AREA IS NULL"),
        ("room_nonpositive_area", "explanation", "R_AREA <= 0"),
        ("room_invalid_proration", "fatal",
         f"{_present('R_PRORATION')} AND R_PRORATION NOT IN ('Y', 'N')"),
        ("room_prorated_without_area", "explanation",
         "R_PRORATION = 'Y' AND coalesce(R_PRORATED_AREA, 0) <= 0"),
        ("room_bad_update_date", "notice", f"{_present('R_UPDATE_DATE')} AND NOT {date_ok}"),
    )


def _code_domain_sql(list_name: str) -> str:
    return ("SELECT DISTINCT nullif(trim(code), 'NULL') AS v FROM {code_lists} "
            f"WHERE nullif(trim(list_name), 'NULL') = '{list_name}' "
            "AND nullif(trim(inactive), 'NULL') = 'N' AND nullif(trim(code), 'NULL') IS NOT NULL")


def room_pack_sql(year: str, broadcast: bool) -> str:
    """The room pack as one statement: row checks in one projection with
    broadcast lookup flags, duplicate keys from one aggregate, and orphans
    from one anti join against the distinct building keys of each batch."""
    cols = ", ".join([*(f"trim({c}) AS {c}" for c in ROOM_TEXT_COLS), *ROOM_MEASURE_COLS])
    record = ", ".join(f"'{c}', {c}" for c in (*ROOM_KEY_COLS, "R_USE_CODE", "R_AREA"))
    cases = ", ".join(
        f"CASE WHEN {pred} THEN named_struct('code', '{code}', 'severity', '{sev}', "
        f"'record', to_json(named_struct({record}))) END"
        for code, sev, pred in room_rules(year))
    lookups = {"inst": ("R_INST", "SELECT DISTINCT nullif(trim(I_ID), 'NULL') AS v FROM "
                        "{institutions} WHERE nullif(trim(Inactive), 'NULL') <> 'Y' "
                        "AND nullif(trim(I_ID), 'NULL') IS NOT NULL"),
               "group": ("R_GROUP1", _code_domain_sql("room_group")),
               "cat": ("R_USE_CATEGORY", _code_domain_sql("room_use_category")),
               "use": ("R_USE_CODE", _code_domain_sql("room_use_code"))}
    hint = ("/*+ BROADCAST(" + ", ".join(f"dom_{k}" for k in lookups) + ") */ "
            if broadcast else "")
    doms = ",\n".join(f"dom_{k} AS ({q})" for k, (_, q) in lookups.items())
    flags = ", ".join(f"dom_{k}.v IS NOT NULL AS _{k}_ok" for k in lookups)
    joins = " ".join(f"LEFT JOIN dom_{k} ON r.{c} = dom_{k}.v" for k, (c, _) in lookups.items())
    key = ", ".join(ROOM_KEY_COLS)
    return f"""WITH r AS (SELECT pk, {cols} FROM {{rooms}}),
{doms},
flagged AS (SELECT {hint}r.*, {flags} FROM r {joins}),
row_found AS (SELECT pk, f.code AS code, f.severity AS severity, f.record AS record
  FROM flagged LATERAL VIEW explode(array({cases})) t AS f WHERE f IS NOT NULL),
dups AS (SELECT pk, {key}, count(1) AS n FROM r GROUP BY pk, {key} HAVING count(1) > 1),
batches AS (SELECT DISTINCT pk, batch_id FROM {{submissions}}),
bkeys AS (SELECT DISTINCT s.batch_id, trim(B_INST) AS bi, trim(B_YEAR) AS byr,
    trim(B_NUMBER) AS bn
  FROM {{buildings}} b JOIN batches s ON b.pk = s.pk),
orph AS (SELECT rr.pk, rr.R_INST, rr.R_YEAR, rr.R_BUILD_NUMBER, rr.R_NUMBER
  FROM (SELECT r.pk, {key}, s.batch_id FROM r LEFT JOIN batches s ON r.pk = s.pk) rr
  LEFT ANTI JOIN bkeys k ON rr.batch_id = k.batch_id AND rr.R_INST = k.bi
    AND rr.R_YEAR = k.byr AND rr.R_BUILD_NUMBER = k.bn)
SELECT pk, code, severity, record FROM row_found
UNION ALL
SELECT pk, 'room_duplicate_key', 'fatal', to_json(named_struct('R_INST', R_INST, 'R_YEAR', R_YEAR,
  'R_BUILD_NUMBER', R_BUILD_NUMBER, 'R_NUMBER', R_NUMBER,
  'ROOM_KEY', concat(R_INST, R_YEAR, R_BUILD_NUMBER, R_NUMBER), 'count', n)) FROM dups
UNION ALL
SELECT pk, 'room_orphan', 'fatal', to_json(named_struct('R_INST', R_INST, 'R_YEAR', R_YEAR,
  'R_BUILD_NUMBER', R_BUILD_NUMBER, 'R_NUMBER', R_NUMBER)) FROM orph"""


def room_findings(tables: Tables, year: str = "2024") -> DataFrame:
    """Findings ``(pk, code, severity, record)`` of the room pack over every
    rooms submission, planned as one statement."""
    small = all(tables.row_count(t) <= BROADCAST_MAX_ROWS for t in ("code_lists", "institutions"))
    return tables.spark.sql(
        room_pack_sql(year, small), rooms=tables.rooms, institutions=tables.institutions,
        code_lists=tables.code_lists, buildings=tables.buildings,
        submissions=tables.submissions)


def course_rules(year: str | None) -> list:
    """The course pack's row checks as ``(code, severity, SQL predicate)``
    over the trimmed course row, its parsed credits, dates and class size,
    and the institution flag."""
    rules = [
        ("course_blank_institution", "fatal", _blank("C_INST")),
        ("course_unknown_institution", "fatal", f"{_present('C_INST')} AND NOT _inst_ok"),
        ("course_blank_term", "fatal", _blank("C_TERM")),
        ("course_blank_section", "fatal",
         f"{_blank('C_CRS_SBJ')} OR {_blank('C_CRS_NUM')} OR {_blank('C_CRS_SEC')}"),
        ("course_bad_credit", "fatal",
         f"({_present('C_MIN_CREDIT')} AND _min IS NULL) OR ({_present('C_MAX_CREDIT')} AND _max IS NULL)"),
        ("course_credit_inverted", "fatal", "_min > _max"),
        ("course_missing_instructor", "explanation",
         f"{_blank('C_INSTRUCT_ID')} AND {_blank('C_INSTRUCT_NAME')}"),
        ("course_incomplete_meeting", "notice",
         f"{_blank('C_START_TIME')} OR {_blank('C_STOP_TIME')} OR {_blank('C_DAYS')}"),
        ("course_bad_dates", "fatal",
         f"({_present('C_START_DATE')} AND _start IS NULL) OR ({_present('C_END_DATE')} AND _end IS NULL)"),
        ("course_ends_before_start", "fatal", "_end < _start"),
        ("course_bad_class_size", "explanation", f"{_present('C_CLASS_SIZE')} AND _size IS NULL"),
    ]
    if year is not None:
        rules.append(("course_other_year", "fatal", f"{_present('C_YEAR')} AND C_YEAR <> '{year}'"))
    return rules


def _braces(text: str) -> str:
    """Escape braces in SQL text that goes through the DataFrame-parameter
    formatter of ``spark.sql``."""
    return text.replace("{", "{{").replace("}", "}}")


def course_pack_sql(year: str | None, broadcast: bool) -> str:
    """The course pack as one statement: row checks in one projection, code
    fields checked with one anti join against all code lists at once, and
    duplicate sections from one aggregate."""
    cols = ", ".join(f"trim({c}) AS {c}" for c in COURSE_COLUMNS)
    decimal = sql_string(PLAIN_DECIMAL)
    section = ", ".join(SECTION)
    record = ", ".join(f"'{c}', {c}" for c in (*SECTION, "C_TERM"))
    cases = ", ".join(
        f"CASE WHEN {pred} THEN named_struct('code', '{code}', 'severity', '{sev}', "
        f"'record', to_json(named_struct({record}))) END"
        for code, sev, pred in course_rules(year))
    pairs = ", ".join(f"named_struct('field', '{f}', 'list_name', '{lst}', 'value', {f})"
                      for f, lst in CODE_FIELDS)
    lists = ", ".join(f"'{lst}'" for lst in sorted({lst for _, lst in CODE_FIELDS}))
    hint = "/*+ BROADCAST(dom_inst) */ " if broadcast else ""
    code_hint = "/*+ BROADCAST(codes) */ " if broadcast else ""
    return f"""WITH c AS (SELECT pk, {cols} FROM {{courses}}),
parsed AS (SELECT c.*,
    CASE WHEN C_MIN_CREDIT RLIKE {decimal} THEN try_cast(C_MIN_CREDIT AS DECIMAL(38, 10)) END AS _min,
    CASE WHEN C_MAX_CREDIT RLIKE {decimal} THEN try_cast(C_MAX_CREDIT AS DECIMAL(38, 10)) END AS _max,
    {_braces(sql_two_layout_date('C_START_DATE'))} AS _start,
    {_braces(sql_two_layout_date('C_END_DATE'))} AS _end,
    {sql_plain_integer('C_CLASS_SIZE')} AS _size
  FROM c),
dom_inst AS (SELECT DISTINCT nullif(trim(I_ID), 'NULL') AS v FROM {{institutions}}
  WHERE nullif(trim(Inactive), 'NULL') <> 'Y' AND nullif(trim(I_ID), 'NULL') IS NOT NULL),
flagged AS (SELECT {hint}parsed.*, dom_inst.v IS NOT NULL AS _inst_ok
  FROM parsed LEFT JOIN dom_inst ON parsed.C_INST = dom_inst.v),
row_found AS (SELECT pk, f.code AS code, f.severity AS severity, f.record AS record
  FROM flagged LATERAL VIEW explode(array({cases})) t AS f WHERE f IS NOT NULL),
codes AS (SELECT DISTINCT nullif(trim(list_name), 'NULL') AS list_name,
    nullif(trim(code), 'NULL') AS code
  FROM {{code_lists}} WHERE nullif(trim(inactive), 'NULL') = 'N'
    AND nullif(trim(list_name), 'NULL') IN ({lists}) AND nullif(trim(code), 'NULL') IS NOT NULL),
fields AS (SELECT pk, {section}, p.field, p.list_name, p.value
  FROM c LATERAL VIEW explode(array({pairs})) t AS p
  WHERE p.value IS NOT NULL AND p.value <> ''),
bad_codes AS (SELECT {code_hint}fields.* FROM fields LEFT ANTI JOIN codes
  ON fields.list_name = codes.list_name AND fields.value = codes.code),
dups AS (SELECT pk, C_TERM, {section}, count(1) AS n FROM c
  GROUP BY pk, C_TERM, {section} HAVING count(1) > 1)
SELECT pk, code, severity, record FROM row_found
UNION ALL
SELECT pk, concat('course_invalid_', lower(field)), 'fatal',
  to_json(named_struct('C_CRS_SBJ', C_CRS_SBJ, 'C_CRS_NUM', C_CRS_NUM, 'C_CRS_SEC', C_CRS_SEC,
    'value', value)) FROM bad_codes
UNION ALL
SELECT pk, 'course_duplicate_section', 'fatal', to_json(named_struct('C_TERM', C_TERM,
  'C_CRS_SBJ', C_CRS_SBJ, 'C_CRS_NUM', C_CRS_NUM, 'C_CRS_SEC', C_CRS_SEC, 'count', n)) FROM dups"""


def course_findings(tables: Tables, year: str | None = None) -> DataFrame:
    """Findings ``(pk, code, severity, record)`` of the course pack over every
    course submission, planned as one statement."""
    small = all(tables.row_count(t) <= BROADCAST_MAX_ROWS for t in ("code_lists", "institutions"))
    return tables.spark.sql(course_pack_sql(year, small), courses=tables.courses,
                            institutions=tables.institutions, code_lists=tables.code_lists)


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blank strings and exact distinct non-NULL
    values; zeros for an empty table.  Rows are unpivoted to ``(column, value)`` in one projection;
    NULLs and blanks are counted map-side and distinct values are
    de-duplicated per column by the shuffle, never collected."""
    items = []
    for f in df.schema.fields:
        c = f"`{f.name}`"
        blank = f"coalesce(trim({c}) = '', false)" if isinstance(f.dataType, T.StringType) else "false"
        # Adding 0 makes -0.0 the same value as 0.0.
        value = f"{c} + 0" if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c
        items.append(f"'{f.name}', CAST({value} AS STRING), {c} IS NULL, {blank}")
    long = df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(items)}) AS (column_name, value, is_null, is_blank)")
    counts = ["n_rows", "n_null", "n_blank", "n_distinct"]
    found = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_null").alias("n_null"),
        F.count_if("is_blank").alias("n_blank"),
        F.count_distinct("value").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(found, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


# Query entry points: each takes a session and the folder holding the tables.

def room_plausibility(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the room pack over all rooms submissions."""
    return room_findings(Tables(spark, root))


def course_plausibility(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the course pack over all course submissions."""
    return course_findings(Tables(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and distinct values of every column of buildings, rooms
    and courses."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [
        completeness(t.buildings, "buildings"), completeness(t.rooms, "rooms"),
        completeness(t.courses, "courses"),
    ])

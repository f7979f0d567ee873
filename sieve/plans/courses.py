"""Course submissions: cleaning, checks, lookups and the warehouse load.

Course files arrive with every column as text.  The checks here are the
generic primitives applied to courses; the sink step conforms each column to
the warehouse type with built-in parsing expressions (no Python per row) and
reports, per column, how many submitted values fail that cast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import (
    is_blank,
    not_blank,
    number_order,
    plain_decimal,
    plain_double,
    plain_integer,
    trim_spaces,
    two_layout_date,
)
from sieve.functions.text import (
    sql_blank,
    sql_plain_double,
    sql_plain_integer,
    sql_two_layout_date,
)
from sieve.operators import checks
from sieve.operators.clean import trim_strings
from sieve.sources.lookups import checked_broadcast, code_domain
from sieve.sources.tables import Tables

# Warehouse course columns in sink order; the submitted file carries the first
# 56, the last three are derived keys.
COURSE_SINK_COLUMNS = (
    "C_INST", "C_YEAR", "C_TERM", "C_EXTRACT", "C_CRS_SBJ", "C_CRS_NUM", "C_CRS_SEC",
    "C_MIN_CREDIT", "C_MAX_CREDIT", "C_CONTACT_HRS", "C_LINE_ITEM", "C_SITE_TYPE",
    "C_BUDGET_CODE", "C_DELIVERY_METHOD", "C_PROGRAM_TYPE", "C_CREDIT_IND", "C_START_TIME",
    "C_STOP_TIME", "C_DAYS", "C_BLDG_SNAME", "C_BLDG_NUM", "C_ROOM_NUM", "C_ROOM_MAX",
    "C_ROOM_TYPE", "C_START_TIME2", "C_STOP_TIME2", "C_DAYS2", "C_BLDG_SNAME2",
    "C_BLDG_NUM2", "C_ROOM_NUM2", "C_ROOM_MAX2", "C_ROOM_TYPE2", "C_START_TIME3",
    "C_STOP_TIME3", "C_DAYS3", "C_BLDG_SNAME3", "C_BLDG_NUM3", "C_ROOM_NUM3", "C_ROOM_MAX3",
    "C_ROOM_TYPE3", "C_START_DATE", "C_END_DATE", "C_TITLE", "C_INSTRUCT_ID",
    "C_INSTRUCT_NAME", "C_INSTRUCT_TYPE", "C_COLLEGE", "C_DEPT", "C_GEN_ED", "C_DEST_SITE",
    "C_CLASS_SIZE", "C_DELIVERY_MODEL", "C_LEVEL", "C_CRN", "C_SITE_TYPE2", "C_SITE_TYPE3",
    "c_key", "c_crs_unique", "c_instance",
)
COURSE_COLUMNS = COURSE_SINK_COLUMNS[:56]
DERIVED_KEYS = COURSE_SINK_COLUMNS[56:]

# Warehouse types of the non-text course columns.
INTEGER_COLUMNS = (
    "C_INST", "C_YEAR", "C_DAYS3", "C_BLDG_SNAME3", "C_BLDG_NUM3", "C_ROOM_NUM3",
    "C_ROOM_TYPE3", "C_CLASS_SIZE", "C_CRN",
)
FLOAT_COLUMNS = (
    "C_MIN_CREDIT", "C_MAX_CREDIT", "C_CONTACT_HRS", "C_ROOM_MAX", "C_ROOM_MAX2", "C_ROOM_MAX3",
)
DATE_COLUMNS = ("C_START_DATE", "C_END_DATE")

# Course code fields and the code list each one is checked against.
CODE_FIELDS = (
    ("C_SITE_TYPE", "site_type"),
    ("C_SITE_TYPE2", "site_type"),
    ("C_SITE_TYPE3", "site_type"),
    ("C_BUDGET_CODE", "budget_code"),
    ("C_INSTRUCT_TYPE", "instruct_type"),
    ("C_DELIVERY_METHOD", "delivery_method"),
    ("C_GEN_ED", "general_ed"),
    ("C_PROGRAM_TYPE", "program_type"),
)

SECTION = ("C_CRS_SBJ", "C_CRS_NUM", "C_CRS_SEC")


def sink_type(column: str) -> str:
    if column in INTEGER_COLUMNS:
        return "bigint"
    if column in FLOAT_COLUMNS:
        return "double"
    if column in DATE_COLUMNS:
        return "date"
    return "string"


def sink_cast(column: str):
    """The value of a submitted course column in its warehouse type: trimmed,
    then parsed strictly (NULL when the text does not fit)."""
    kind = sink_type(column)
    if kind == "bigint":
        return plain_integer(column)
    if kind == "double":
        return plain_double(column)
    if kind == "date":
        return two_layout_date(column)
    return trim_spaces(column)


def clean_courses(courses: DataFrame) -> DataFrame:
    """Trimmed course rows (every string column), shape unchanged."""
    return trim_strings(courses)


def conform_courses(courses: DataFrame) -> DataFrame:
    """Course rows in the warehouse shape: ``pk`` then the 59 sink columns,
    each cast to its sink type; the three derived keys have no surviving rule
    and are NULL."""
    cols = [sink_cast(c).alias(c) for c in COURSE_COLUMNS]
    cols += [F.lit(None).cast("string").alias(c) for c in DERIVED_KEYS]
    return courses.select("pk", *cols)


def sink_cast_sql(column: str) -> str:
    """:func:`sink_cast` as SQL text."""
    kind = sink_type(column)
    if kind == "bigint":
        return sql_plain_integer(column)
    if kind == "double":
        return sql_plain_double(column)
    if kind == "date":
        return sql_two_layout_date(column)
    return f"trim({column})"


def conform_report(courses: DataFrame) -> DataFrame:
    """Per sink column: its type, the values present (non-blank once trimmed)
    and those whose cast fails.

    One global aggregate computes both counts for every column (each task
    ships a single partial row), and the one result row is then unpivoted to
    one row per column."""
    aggs = []
    for c in COURSE_COLUMNS:
        present = f"NOT {sql_blank(c)}"
        failed = ("0L" if sink_type(c) == "string"
                  else f"count_if({present} AND ({sink_cast_sql(c)}) IS NULL)")
        aggs += [f"count_if({present}) AS `{c}__present`", f"{failed} AS `{c}__failed`"]
    wide = courses.selectExpr(*aggs)
    rows = ", ".join(f"'{c}', '{sink_type(c)}', `{c}__present`, `{c}__failed`"
                     for c in COURSE_COLUMNS)
    return wide.selectExpr(
        f"stack({len(COURSE_COLUMNS)}, {rows}) AS (column_name, sink_type, n_present, n_failed)")


def course_code_failures(courses: DataFrame, code_lists: DataFrame,
                         code_list_rows: int | None = None) -> DataFrame:
    """Every course code field against its list in one pass: the row is
    turned into one ``(field, value)`` pair per code field, and all pairs are
    tested with a single broadcast anti join on ``(list, value)``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.lit(lst).alias("list_name"),
                 trim_spaces(field).alias("value"))
        for field, lst in CODE_FIELDS
    ])).alias("p")
    fields = courses.select(
        "pk", *[trim_spaces(c).alias(c) for c in SECTION], pairs
    ).select("pk", *SECTION, "p.field", "p.list_name", "p.value").where(not_blank("value"))
    lists = sorted({lst for _, lst in CODE_FIELDS})
    domain = reduce(DataFrame.unionByName, [
        code_domain(code_lists, lst).select(F.lit(lst).alias("_list"), F.col("value").alias("_code"))
        for lst in lists
    ])
    cond = (F.col("list_name") == F.col("_list")) & (F.col("value") == F.col("_code"))
    return fields.join(
        checked_broadcast(domain, known_rows=code_list_rows), cond, "left_anti"
    ).select("pk", *SECTION, "field", "value")


# Query entry points: each takes a session and the folder holding the tables.

def trim_course_strings(spark: SparkSession, root: str) -> DataFrame:
    """Course rows with every string column trimmed."""
    return clean_courses(Tables(spark, root).courses)


def courses_missing_instructor(spark: SparkSession, root: str) -> DataFrame:
    """Course rows where both instructor fields are blank."""
    c = clean_courses(Tables(spark, root).courses)
    return checks.check_missing(c, ["pk", *SECTION], ["C_INSTRUCT_ID", "C_INSTRUCT_NAME"])


def courses_incomplete_first_meeting(spark: SparkSession, root: str) -> DataFrame:
    """Course rows with any of the first meeting's start, stop or days blank,
    with the number of blank fields."""
    c = clean_courses(Tables(spark, root).courses)
    meeting = ["C_START_TIME", "C_STOP_TIME", "C_DAYS"]
    flagged = checks.check_missing(c, c.columns, meeting, mode="any")
    n_blank = reduce(lambda a, b: a + b, [is_blank(m).cast("int") for m in meeting])
    return flagged.select("pk", *SECTION, n_blank.alias("n_blank"))


def courses_invalid_delivery_method(spark: SparkSession, root: str) -> DataFrame:
    """Course rows whose delivery method is not an active delivery-method code."""
    t = Tables(spark, root)
    c = clean_courses(t.courses)
    domain = code_domain(t.code_lists, "delivery_method")
    return checks.check_invalid(c, ["pk", *SECTION, "C_DELIVERY_METHOD"], "C_DELIVERY_METHOD",
                                domain)


def courses_credit_range_inverted(spark: SparkSession, root: str) -> DataFrame:
    """Course rows whose minimum credit exceeds their maximum credit."""
    c = clean_courses(Tables(spark, root).courses).select(
        "pk", *SECTION, plain_decimal("C_MIN_CREDIT").alias("low"),
        plain_decimal("C_MAX_CREDIT").alias("high"),
        number_order("C_MIN_CREDIT").alias("low_order"), number_order("C_MAX_CREDIT").alias("high_order"))
    # Compared as written; two decimals are enough to show.
    found = checks.check_where(c, ["pk", *SECTION, "low", "high"], "low_order > high_order")
    return found.select("pk", *SECTION, F.col("low").try_cast("decimal(9,2)").alias("min_credit"),
                        F.col("high").try_cast("decimal(9,2)").alias("max_credit"))


def duplicate_course_sections(spark: SparkSession, root: str) -> DataFrame:
    """Course sections listed more than once within one submission."""
    c = clean_courses(Tables(spark, root).courses)
    return checks.check_duplicates(c, ["pk", "C_TERM", *SECTION])


def course_code_checks(spark: SparkSession, root: str) -> DataFrame:
    """All course code fields against their code lists, one row per failure."""
    t = Tables(spark, root)
    return course_code_failures(t.courses, t.code_lists, t.row_count("code_lists"))


def direct_ingest_courses(spark: SparkSession, root: str) -> DataFrame:
    """Course rows conformed to the warehouse course schema."""
    return conform_courses(Tables(spark, root).courses)


def conform_to_sink_report(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse course column, values present and values failing the cast."""
    return conform_report(Tables(spark, root).courses)


def approx_distinct_profile(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-blank trimmed values per course column.

    Rows are unpivoted to ``(column, value)`` in one projection and one
    HyperLogLog++ sketch is kept per column; partial sketches merge across
    partitions, so no exact distinct set is ever built."""
    courses = Tables(spark, root).courses
    cols = [c for c in courses.columns if c != "pk"]
    pairs = ", ".join(f"'{c}', CASE WHEN NOT {sql_blank(c)} THEN trim({c}) END" for c in cols)
    long = courses.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    found = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd=rsd).alias("approx_distinct"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).alias("approx_distinct"))

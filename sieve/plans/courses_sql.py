"""Reference SQL (DuckDB dialect) for the course checks, used by the tests."""

_TRIMMED = """
WITH c AS (
  SELECT pk, trim(C_CRS_SBJ, ' ') AS C_CRS_SBJ, trim(C_CRS_NUM, ' ') AS C_CRS_NUM,
    trim(C_CRS_SEC, ' ') AS C_CRS_SEC, trim(C_TERM, ' ') AS C_TERM,
    trim(C_INSTRUCT_ID, ' ') AS C_INSTRUCT_ID, trim(C_INSTRUCT_NAME, ' ') AS C_INSTRUCT_NAME,
    trim(C_START_TIME, ' ') AS C_START_TIME, trim(C_STOP_TIME, ' ') AS C_STOP_TIME,
    trim(C_DAYS, ' ') AS C_DAYS, trim(C_DELIVERY_METHOD, ' ') AS C_DELIVERY_METHOD,
    trim(C_MIN_CREDIT, ' ') AS C_MIN_CREDIT, trim(C_MAX_CREDIT, ' ') AS C_MAX_CREDIT
  FROM courses
)
"""

COURSES_MISSING_INSTRUCTOR_SQL = _TRIMMED + """
SELECT pk, C_CRS_SBJ, C_CRS_NUM, C_CRS_SEC FROM c
WHERE coalesce(C_INSTRUCT_ID, '') = '' AND coalesce(C_INSTRUCT_NAME, '') = ''
"""

COURSES_INCOMPLETE_FIRST_MEETING_SQL = _TRIMMED + """
SELECT pk, C_CRS_SBJ, C_CRS_NUM, C_CRS_SEC,
  CAST((coalesce(C_START_TIME, '') = '')::INT + (coalesce(C_STOP_TIME, '') = '')::INT
       + (coalesce(C_DAYS, '') = '')::INT AS INTEGER) AS n_blank
FROM c
WHERE coalesce(C_START_TIME, '') = '' OR coalesce(C_STOP_TIME, '') = '' OR coalesce(C_DAYS, '') = ''
"""

COURSES_INVALID_DELIVERY_METHOD_SQL = _TRIMMED + """
SELECT pk, C_CRS_SBJ, C_CRS_NUM, C_CRS_SEC, C_DELIVERY_METHOD FROM c
WHERE coalesce(C_DELIVERY_METHOD, '') <> '' AND C_DELIVERY_METHOD NOT IN (
  SELECT nullif(trim(code, ' '), 'NULL') FROM code_lists
  WHERE trim(list_name, ' ') = 'delivery_method' AND trim(inactive, ' ') = 'N'
    AND nullif(trim(code, ' '), 'NULL') IS NOT NULL)
"""

COURSES_CREDIT_RANGE_INVERTED_SQL = _TRIMMED + r"""
, n AS (
  SELECT pk, C_CRS_SBJ, C_CRS_NUM, C_CRS_SEC,
    CASE WHEN regexp_full_match(C_MIN_CREDIT, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      THEN TRY_CAST(C_MIN_CREDIT AS DECIMAL(9, 2)) END AS min_credit,
    CASE WHEN regexp_full_match(C_MAX_CREDIT, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      THEN TRY_CAST(C_MAX_CREDIT AS DECIMAL(9, 2)) END AS max_credit
  FROM c
)
SELECT * FROM n WHERE min_credit > max_credit
"""

DUPLICATE_COURSE_SECTIONS_SQL = _TRIMMED + """
SELECT pk, C_TERM, C_CRS_SBJ, C_CRS_NUM, C_CRS_SEC, count(*) AS count FROM c
GROUP BY pk, C_TERM, C_CRS_SBJ, C_CRS_NUM, C_CRS_SEC HAVING count(*) > 1
"""

# The 56 submitted course columns in file order.
_COURSE_COLUMNS = (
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
)
_INTEGER = ("C_INST", "C_YEAR", "C_DAYS3", "C_BLDG_SNAME3", "C_BLDG_NUM3", "C_ROOM_NUM3",
            "C_ROOM_TYPE3", "C_CLASS_SIZE", "C_CRN")
_FLOAT = ("C_MIN_CREDIT", "C_MAX_CREDIT", "C_CONTACT_HRS", "C_ROOM_MAX", "C_ROOM_MAX2",
          "C_ROOM_MAX3")
_DATE = ("C_START_DATE", "C_END_DATE")


def _sink_cast(c: str) -> str:
    t = f"trim({c}, ' ')"
    if c in _INTEGER:
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"
    if c in _FLOAT:
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({t} AS DOUBLE) END")
    if c in _DATE:
        return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
                f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END")
    return t


TRIM_COURSE_STRINGS_SQL = "SELECT pk, " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c in _COURSE_COLUMNS) + " FROM courses"

DIRECT_INGEST_COURSES_SQL = "SELECT pk, " + ", ".join(
    f"{_sink_cast(c)} AS {c}" for c in _COURSE_COLUMNS
) + ", CAST(NULL AS VARCHAR) AS c_key, CAST(NULL AS VARCHAR) AS c_crs_unique, " \
    "CAST(NULL AS VARCHAR) AS c_instance FROM courses"

# Course code fields and the list each is checked against.
_CODE_FIELDS = (
    ("C_SITE_TYPE", "site_type"), ("C_SITE_TYPE2", "site_type"), ("C_SITE_TYPE3", "site_type"),
    ("C_BUDGET_CODE", "budget_code"), ("C_INSTRUCT_TYPE", "instruct_type"),
    ("C_DELIVERY_METHOD", "delivery_method"), ("C_GEN_ED", "general_ed"),
    ("C_PROGRAM_TYPE", "program_type"),
)

COURSE_CODE_CHECKS_SQL = """
WITH d AS (
  SELECT DISTINCT nullif(trim(list_name, ' '), 'NULL') AS list_name,
    nullif(trim(code, ' '), 'NULL') AS code
  FROM code_lists WHERE nullif(trim(inactive, ' '), 'NULL') = 'N'
), v AS (
""" + " UNION ALL ".join(
    f"SELECT pk, trim(C_CRS_SBJ, ' ') AS C_CRS_SBJ, trim(C_CRS_NUM, ' ') AS C_CRS_NUM, "
    f"trim(C_CRS_SEC, ' ') AS C_CRS_SEC, '{field}' AS field, '{lst}' AS list_name, "
    f"trim({field}, ' ') AS value FROM courses"
    for field, lst in _CODE_FIELDS
) + """
)
SELECT pk, C_CRS_SBJ, C_CRS_NUM, C_CRS_SEC, field, value FROM v
WHERE coalesce(value, '') <> ''
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.list_name = v.list_name AND d.code = v.value)
"""

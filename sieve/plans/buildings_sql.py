"""Reference SQL (DuckDB dialect) for the building rules, used by the tests to
check the Spark plans.  Each constant is a complete query over tables
registered under their own names (``buildings``, ``rooms``, ``submissions``,
``institutions``, ``code_lists``)."""

# Trimmed building rows; measures stay as given.
_TRIMMED = """
WITH b AS (
  SELECT pk,
    trim(B_INST, ' ') AS B_INST, trim(B_LOCATION, ' ') AS B_LOCATION,
    trim(B_OWNERSHIP, ' ') AS B_OWNERSHIP, trim(B_YEAR, ' ') AS B_YEAR,
    trim(B_NAME, ' ') AS B_NAME, trim(B_NUMBER, ' ') AS B_NUMBER,
    trim(B_SNAME, ' ') AS B_SNAME, trim(B_YEAR_CONS, ' ') AS B_YEAR_CONS,
    trim(B_YEAR_REM, ' ') AS B_YEAR_REM, B_REPLACE_COST,
    trim(B_CONDITION, ' ') AS B_CONDITION, B_GROSS, B_COST_MYR,
    trim(B_RSKNBR, ' ') AS B_RSKNBR, trim(B_AUX, ' ') AS B_AUX
  FROM buildings
)
"""


def _active_codes(list_name: str) -> str:
    return (
        "(SELECT nullif(trim(code, ' '), 'NULL') FROM code_lists "
        f"WHERE trim(list_name, ' ') = '{list_name}' AND trim(inactive, ' ') = 'N' "
        "AND nullif(trim(code, ' '), 'NULL') IS NOT NULL)"
    )


_OWNED = "B_OWNERSHIP = 'O' AND B_AUX = 'N'"
_MAJOR = "B_REPLACE_COST > 3500000"
_MINOR = "B_REPLACE_COST <= 3500000"

RULE_B01A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_YEAR FROM b
WHERE coalesce(B_INST, '') = '' OR B_INST NOT IN (
  SELECT nullif(trim(I_ID, ' '), 'NULL') FROM institutions
  WHERE nullif(trim(Inactive, ' '), 'NULL') <> 'Y' AND nullif(trim(I_ID, ' '), 'NULL') IS NOT NULL)
"""
RULE_B02A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_YEAR FROM b WHERE coalesce(B_LOCATION, '') = ''
"""
RULE_B02B_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_YEAR FROM b
WHERE coalesce(B_LOCATION, '') <> '' AND B_LOCATION NOT IN {_active_codes('building_location')}
"""
RULE_B03A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_OWNERSHIP, B_NUMBER, B_YEAR FROM b WHERE coalesce(B_OWNERSHIP, '') = ''
"""
RULE_B03B_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_OWNERSHIP, B_NUMBER, B_YEAR FROM b
WHERE coalesce(B_OWNERSHIP, '') <> '' AND B_OWNERSHIP NOT IN {_active_codes('building_ownership')}
"""
RULE_B03C_SQL = _TRIMMED + """
SELECT pk, B_INST, count(*) AS LEASE_SPACE FROM b WHERE B_OWNERSHIP = 'L' GROUP BY pk, B_INST
"""
RULE_B03D_SQL = _TRIMMED + """
SELECT pk, B_INST, B_OWNERSHIP, B_LOCATION, B_NUMBER FROM b WHERE B_OWNERSHIP = 'L'
"""
RULE_B04A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_YEAR FROM b WHERE coalesce(B_YEAR, '') = ''
"""
RULE_B04B_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_YEAR FROM b
WHERE coalesce(B_YEAR, '') <> '' AND B_YEAR <> '2024'
"""
RULE_B05A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME FROM b WHERE coalesce(B_NAME, '') = ''
"""
RULE_B06A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_NAME, B_NUMBER FROM b WHERE coalesce(B_NUMBER, '') = ''
"""
RULE_B06B_SQL = _TRIMMED + """
SELECT pk, B_INST, B_NUMBER, count(*) AS count FROM b
GROUP BY pk, B_INST, B_NUMBER HAVING count(*) > 1
"""
RULE_B07A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME, B_SNAME FROM b WHERE coalesce(B_SNAME, '') = ''
"""
RULE_B08A_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME, B_REPLACE_COST, B_AUX, B_YEAR_CONS FROM b
WHERE {_OWNED} AND {_MAJOR} AND coalesce(B_YEAR_CONS, '') = ''
"""
RULE_B08B_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME, B_REPLACE_COST, B_AUX, B_YEAR_CONS FROM b
WHERE {_OWNED} AND {_MINOR} AND coalesce(B_YEAR_CONS, '') = ''
"""
RULE_B10A_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_YEAR_CONS, B_AUX, B_REPLACE_COST FROM b
WHERE {_OWNED} AND B_REPLACE_COST IS NULL
"""
RULE_B11A_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME, B_REPLACE_COST, B_AUX, B_CONDITION FROM b
WHERE {_OWNED} AND {_MAJOR} AND coalesce(B_CONDITION, '') = ''
"""
RULE_B11B_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_NUMBER, B_NAME, B_REPLACE_COST, B_CONDITION FROM b
WHERE coalesce(B_CONDITION, '') <> '' AND B_CONDITION NOT IN {_active_codes('building_condition')}
"""
RULE_B11C_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME, B_REPLACE_COST, B_CONDITION FROM b
WHERE {_OWNED} AND {_MINOR} AND coalesce(B_CONDITION, '') = ''
"""
RULE_B12A_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME, B_AUX, B_GROSS FROM b
WHERE {_OWNED} AND B_GROSS IS NULL
"""
RULE_B12B_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_NUMBER, B_NAME, B_AUX, B_GROSS FROM b
WHERE {_OWNED} AND B_GROSS = 0
"""
RULE_B14A_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_OWNERSHIP, B_NUMBER, B_NAME, B_REPLACE_COST, B_AUX, B_RSKNBR
FROM b WHERE {_OWNED} AND {_MAJOR} AND coalesce(B_RSKNBR, '') = ''
"""
RULE_B14B_SQL = _TRIMMED + f"""
SELECT pk, B_INST, B_LOCATION, B_OWNERSHIP, B_NUMBER, B_NAME, B_REPLACE_COST, B_AUX, B_RSKNBR
FROM b WHERE {_OWNED} AND {_MINOR} AND coalesce(B_RSKNBR, '') = ''
"""
RULE_B15A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_OWNERSHIP, B_NUMBER, B_NAME, B_AUX FROM b
WHERE coalesce(B_AUX, '') = ''
"""
RULE_B15B_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_OWNERSHIP, B_NUMBER, B_NAME, B_AUX FROM b
WHERE coalesce(B_AUX, '') <> '' AND B_AUX NOT IN ('A', 'N')
"""
RULE_B15C_SQL = _TRIMMED + """
SELECT pk, B_INST, B_LOCATION, B_OWNERSHIP, B_NUMBER, B_NAME, B_AUX FROM b WHERE B_AUX = 'A'
"""
RULE_B99A_SQL = _TRIMMED + """
SELECT pk, B_INST, B_YEAR, B_NUMBER, B_INST || B_YEAR || B_NUMBER AS B_KEY, count(*) AS count
FROM b GROUP BY pk, B_INST, B_YEAR, B_NUMBER HAVING count(*) > 1
"""

# Room totals of the sibling rooms file (same batch) per building key.
_SIBLING_TOTALS = """,
s AS (SELECT DISTINCT pk, batch_id FROM submissions),
r AS (
  SELECT s.batch_id, trim(R_INST, ' ') AS ri, trim(R_YEAR, ' ') AS ry,
    trim(R_BUILD_NUMBER, ' ') AS rn,
    CASE WHEN trim(R_PRORATION, ' ') = 'Y' THEN coalesce(R_PRORATED_AREA, 0) ELSE 0 END AS pro,
    CASE WHEN trim(R_PRORATION, ' ') = 'Y' THEN 0 ELSE coalesce(R_AREA, 0) END AS nonpro,
    CASE WHEN coalesce(trim(R_NUMBER, ' '), '') <> '' THEN 1 ELSE 0 END AS numbered
  FROM rooms JOIN s USING (pk)
),
t AS (
  SELECT batch_id, ri, ry, rn, CAST(sum(pro) AS DOUBLE) AS pro,
    CAST(sum(nonpro) AS DOUBLE) AS nonpro, sum(numbered) AS numbered
  FROM r GROUP BY batch_id, ri, ry, rn
),
bb AS (
  SELECT b.*, s.batch_id FROM b LEFT JOIN s USING (pk)
),
j AS (
  SELECT bb.*, coalesce(t.pro, 0) AS pro, coalesce(t.nonpro, 0) AS nonpro,
    coalesce(t.numbered, 0) AS numbered
  FROM bb LEFT JOIN t
    ON bb.batch_id = t.batch_id AND bb.B_INST = t.ri AND bb.B_YEAR = t.ry AND bb.B_NUMBER = t.rn
)
"""

RULE_B12C_SQL = _TRIMMED + _SIBLING_TOTALS + """
SELECT pk, B_INST, B_NUMBER, B_NAME, CAST(B_GROSS AS DOUBLE) AS B_Gross_Area,
  pro + nonpro AS Sum_Rooms_Area, pro AS Sum_Prorated_Area, nonpro AS Sum_NonPro_Area
FROM j
WHERE B_OWNERSHIP = 'O' AND B_GROSS IS NOT NULL AND CAST(B_GROSS AS DOUBLE) < pro + nonpro
"""
RULE_B99B_SQL = _TRIMMED + _SIBLING_TOTALS + """
SELECT pk, B_INST, B_LOCATION, B_OWNERSHIP, B_NUMBER FROM j WHERE numbered = 0
"""

# Every finding of the 29 rules as (pk, code), composed from the queries above.
_ALL_RULES = {
    "b01a": RULE_B01A_SQL, "b02a": RULE_B02A_SQL, "b02b": RULE_B02B_SQL,
    "b03a": RULE_B03A_SQL, "b03b": RULE_B03B_SQL, "b03c": RULE_B03C_SQL,
    "b03d": RULE_B03D_SQL, "b04a": RULE_B04A_SQL, "b04b": RULE_B04B_SQL,
    "b05a": RULE_B05A_SQL, "b06a": RULE_B06A_SQL, "b06b": RULE_B06B_SQL,
    "b07a": RULE_B07A_SQL, "b08a": RULE_B08A_SQL, "b08b": RULE_B08B_SQL,
    "b10a": RULE_B10A_SQL, "b11a": RULE_B11A_SQL, "b11b": RULE_B11B_SQL,
    "b11c": RULE_B11C_SQL, "b12a": RULE_B12A_SQL, "b12b": RULE_B12B_SQL,
    "b12c": RULE_B12C_SQL, "b14a": RULE_B14A_SQL, "b14b": RULE_B14B_SQL,
    "b15a": RULE_B15A_SQL, "b15b": RULE_B15B_SQL, "b15c": RULE_B15C_SQL,
    "b99a": RULE_B99A_SQL, "b99b": RULE_B99B_SQL,
}
_FINDINGS = "f AS (" + " UNION ALL ".join(
    f"SELECT pk, '{code}' AS code FROM ({sql})" for code, sql in _ALL_RULES.items()) + ")"
_CATALOG = """
c0 AS (
  SELECT lower(trim(Table_Name, ' ')) AS code, trim(Table_Order, ' ') AS t,
    CASE WHEN lower(trim(Results, ' ')) IN ('explaination', 'explantion') THEN 'explanation'
         ELSE lower(trim(Results, ' ')) END AS sev,
    nullif(trim(Inactive, ' '), 'NULL') AS flag
  FROM rule_catalog
), c AS (
  SELECT code, t, sev, coalesce(flag = 'N' AND coalesce(sev, '') <> 'removed', false) AS active
  FROM c0
), cat AS (
  SELECT code, arg_min(sev, t) AS sev, min(t) AS t, arg_min(active, t) AS active
  FROM c GROUP BY code
)
"""

SEVERITY_REPORT_SQL = "WITH " + _FINDINGS + "," + _CATALOG + """
SELECT f.pk, f.code, cat.sev AS severity, cat.t AS table_order, count(*) AS n_findings
FROM f LEFT JOIN cat ON f.code = cat.code
WHERE coalesce(cat.active, true)
GROUP BY f.pk, f.code, cat.sev, cat.t
"""

# Severity of each rule when the catalog does not list its code.
_DEFAULT_SEVERITY = """,
dflt(code, sev) AS (VALUES ('b01a', 'fatal'), ('b02a', 'fatal'), ('b02b', 'fatal'),
  ('b03a', 'fatal'), ('b03b', 'fatal'), ('b03c', 'notice'), ('b03d', 'notice'),
  ('b04a', 'fatal'), ('b04b', 'fatal'), ('b05a', 'fatal'), ('b06a', 'fatal'),
  ('b06b', 'fatal'), ('b07a', 'fatal'), ('b08a', 'fatal'), ('b08b', 'explanation'),
  ('b10a', 'explanation'), ('b11a', 'fatal'), ('b11b', 'fatal'), ('b11c', 'explanation'),
  ('b12a', 'fatal'), ('b12b', 'fatal'), ('b12c', 'notice'), ('b14a', 'fatal'),
  ('b14b', 'explanation'), ('b15a', 'fatal'), ('b15b', 'fatal'), ('b15c', 'notice'),
  ('b99a', 'fatal'), ('b99b', 'fatal')),
fs AS (
  SELECT f.pk, f.code, CASE WHEN cat.code IS NULL THEN dflt.sev ELSE cat.sev END AS sev
  FROM f LEFT JOIN cat ON f.code = cat.code JOIN dflt ON f.code = dflt.code
  WHERE coalesce(cat.active, true)
)
"""

SUBMISSION_SCORECARD_SQL = "WITH " + _FINDINGS + "," + _CATALOG + _DEFAULT_SEVERITY + """,
s AS (SELECT pk, min(inst_id) AS inst_id FROM submissions WHERE file_type = 'buildings' GROUP BY pk),
n AS (SELECT pk, count(*) AS n_rows FROM buildings GROUP BY pk),
k AS (
  SELECT pk, count(*) FILTER (WHERE sev = 'fatal') AS n_fatal,
    count(*) FILTER (WHERE sev = 'notice') AS n_notice,
    count(*) FILTER (WHERE sev = 'explanation') AS n_explanation
  FROM fs GROUP BY pk
)
SELECT s.pk, s.inst_id, coalesce(n.n_rows, 0) AS n_rows, coalesce(k.n_fatal, 0) AS n_fatal,
  coalesce(k.n_notice, 0) AS n_notice, coalesce(k.n_explanation, 0) AS n_explanation,
  coalesce(k.n_fatal, 0) = 0 AS passed
FROM s LEFT JOIN n ON s.pk = n.pk LEFT JOIN k ON s.pk = k.pk
"""

FINDINGS_BY_INSTITUTION_SQL = "WITH " + _FINDINGS + "," + _CATALOG + """,
s AS (SELECT pk, min(inst_id) AS inst_id FROM submissions GROUP BY pk),
names AS (
  SELECT nullif(trim(I_ID, ' '), 'NULL') AS id, min(I_NAME) AS I_NAME FROM institutions
  WHERE nullif(trim(Inactive, ' '), 'NULL') = 'N' GROUP BY 1
),
g AS (
  SELECT s.inst_id, f.code, count(*) AS n_findings, count(DISTINCT f.pk) AS n_submissions
  FROM f JOIN s ON f.pk = s.pk LEFT JOIN cat ON f.code = cat.code
  WHERE coalesce(cat.active, true) GROUP BY s.inst_id, f.code
)
SELECT g.inst_id, names.I_NAME, g.code, g.n_findings, g.n_submissions
FROM g LEFT JOIN names ON g.inst_id = names.id
"""

# Finding counts per buildings submission and rule, over submissions whose
# batch has a rooms file (the ones an arrival stream can validate).
ARRIVAL_FINDINGS_SQL = "WITH " + _FINDINGS + "," + _CATALOG + """,
s AS (SELECT DISTINCT pk, batch_id, file_type FROM submissions),
ready AS (
  SELECT pk FROM s WHERE file_type = 'buildings'
    AND batch_id IN (SELECT batch_id FROM s WHERE file_type = 'rooms')
)
SELECT f.pk, f.code, count(*) AS n_findings
FROM f LEFT JOIN cat ON f.code = cat.code
WHERE coalesce(cat.active, true) AND f.pk IN (SELECT pk FROM ready)
GROUP BY f.pk, f.code
"""

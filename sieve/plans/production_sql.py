"""Reference SQL (DuckDB dialect) for the production and lookup jobs, used by
the tests."""

BUILDINGS_NEW_TO_PRODUCTION_SQL = """
WITH b AS (
  SELECT pk, trim(B_INST, ' ') AS B_INST, trim(B_YEAR, ' ') AS B_YEAR,
    trim(B_NUMBER, ' ') AS B_NUMBER, trim(B_NAME, ' ') AS B_NAME
  FROM buildings
), p AS (
  SELECT DISTINCT nullif(trim(B_INST, ' '), 'NULL') AS pi, nullif(trim(B_NUMBER, ' '), 'NULL') AS pn
  FROM building_registry
)
SELECT pk, B_INST, B_YEAR, B_NUMBER, B_NAME FROM b
WHERE B_INST <> '' AND B_NUMBER <> ''
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.pi = b.B_INST AND p.pn = b.B_NUMBER)
"""

BUILDINGS_ALREADY_IN_PRODUCTION_SQL = """
WITH b AS (
  SELECT pk, trim(B_INST, ' ') AS B_INST, trim(B_YEAR, ' ') AS B_YEAR,
    trim(B_NUMBER, ' ') AS B_NUMBER
  FROM buildings
), p AS (
  SELECT nullif(trim(B_INST, ' '), 'NULL') AS pi, nullif(trim(B_YEAR, ' '), 'NULL') AS py,
    nullif(trim(B_NUMBER, ' '), 'NULL') AS pn, count(*) AS n_loaded
  FROM building_registry GROUP BY 1, 2, 3
)
SELECT pk, B_INST, B_YEAR, B_NUMBER, n_loaded FROM b JOIN p
  ON p.pi = b.B_INST AND p.py = b.B_YEAR AND p.pn = b.B_NUMBER
WHERE B_INST <> '' AND B_YEAR <> '' AND B_NUMBER <> ''
"""

SCOPED_DOMAIN_SQL = """
SELECT DISTINCT nullif(trim(I_Banner, ' '), 'NULL') AS I_Banner FROM institutions
WHERE nullif(trim(Inactive, ' '), 'NULL') = 'N'
  AND nullif(trim(I_Banner, ' '), 'NULL') IS NOT NULL
  AND nullif(trim(I_ID, ' '), 'NULL') IN (SELECT trim(B_INST, ' ') FROM buildings)
"""

RULE_CATALOG_CLEAN_SQL = """
WITH c AS (
  SELECT lower(trim(Table_Name, ' ')) AS code, trim(Table_Order, ' ') AS table_order,
    CASE WHEN lower(trim(Results, ' ')) IN ('explaination', 'explantion') THEN 'explanation'
         ELSE lower(trim(Results, ' ')) END AS severity,
    nullif(trim(Inactive, ' '), 'NULL') AS flag
  FROM rule_catalog
)
SELECT code, table_order, severity, regexp_extract(code, '^([a-z]*)', 1) AS prefix,
  coalesce(flag = 'N' AND coalesce(severity, '') <> 'removed', false) AS active
FROM c
"""

LOOKUP_DOMAINS_SQL = """
WITH l AS (
  SELECT nullif(trim(list_name, ' '), 'NULL') AS list_name, nullif(trim(code, ' '), 'NULL') AS value,
    nullif(trim(inactive, ' '), 'NULL') AS flag, nullif(trim(attr, ' '), 'NULL') AS attr
  FROM code_lists
), i AS (
  SELECT nullif(trim(I_ID, ' '), 'NULL') AS id, nullif(trim(I_Banner, ' '), 'NULL') AS banner,
    nullif(trim(Inactive, ' '), 'NULL') AS flag
  FROM institutions
), d AS (
  SELECT 'active_' || list_name AS domain, value FROM l WHERE flag = 'N'
  UNION ALL SELECT 'all_' || list_name, value FROM l
  UNION ALL SELECT 'space_site_type', value FROM l
    WHERE list_name = 'site_type' AND attr = 'Y' AND flag = 'N'
  UNION ALL SELECT 'retired_site_type', value FROM l
    WHERE list_name = 'site_type' AND (flag IS NULL OR flag <> 'N')
  UNION ALL SELECT 'active_inst', id FROM i WHERE flag <> 'Y'
  UNION ALL SELECT 'active_banner', banner FROM i WHERE flag = 'N'
)
SELECT DISTINCT domain, value FROM d WHERE domain IS NOT NULL AND value IS NOT NULL
"""

SPACE_INVENTORY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM building_registry)
SELECT trim(B_INST, ' ') AS B_INST, trim(B_YEAR, ' ') AS B_YEAR,
  count(DISTINCT CASE WHEN trim(B_NUMBER, ' ') <> '' THEN trim(B_NUMBER, ' ') END) AS n_buildings,
  count(*) AS n_rows, sum(B_GROSS) AS total_gross, sum(B_REPLACE_COST) AS total_replace_cost,
  count(*) FILTER (WHERE trim(B_OWNERSHIP, ' ') = 'O') AS n_owned
FROM r GROUP BY 1, 2
"""

PROMOTE_APPROVED_SQL = """
WITH d AS (
  SELECT pk, lower(trim(decision, ' ')) AS decision, decided_at FROM approvals
), latest AS (
  SELECT pk, max(decided_at) AS at FROM d GROUP BY pk
), ok AS (
  SELECT d.pk FROM d JOIN latest ON d.pk = latest.pk AND d.decided_at = latest.at
  GROUP BY d.pk HAVING bool_and(d.decision = 'approved')
), s AS (
  SELECT pk, min(inst_id) AS inst_id FROM submissions WHERE file_type = 'buildings' GROUP BY pk
)
SELECT b.pk, s.inst_id, trim(B_INST, ' ') AS B_INST, trim(B_LOCATION, ' ') AS B_LOCATION,
  trim(B_OWNERSHIP, ' ') AS B_OWNERSHIP, trim(B_YEAR, ' ') AS B_YEAR, trim(B_NAME, ' ') AS B_NAME,
  trim(B_NUMBER, ' ') AS B_NUMBER, trim(B_SNAME, ' ') AS B_SNAME,
  trim(B_YEAR_CONS, ' ') AS B_YEAR_CONS, trim(B_YEAR_REM, ' ') AS B_YEAR_REM,
  CAST(B_REPLACE_COST AS DOUBLE) AS B_REPLACE_COST, trim(B_CONDITION, ' ') AS B_CONDITION,
  CAST(B_GROSS AS DOUBLE) AS B_GROSS, CAST(B_COST_MYR AS DOUBLE) AS B_COST_MYR,
  trim(B_RSKNBR, ' ') AS B_RSKNBR, trim(B_AUX, ' ') AS B_AUX,
  trim(B_INST, ' ') || trim(B_YEAR, ' ') || trim(B_NUMBER, ' ') AS B_KEY
FROM buildings b JOIN s ON b.pk = s.pk JOIN ok ON b.pk = ok.pk
"""

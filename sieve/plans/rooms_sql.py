"""Reference SQL (DuckDB dialect) for the room jobs, used by the tests."""

_TRIMMED = """
WITH r AS (
  SELECT pk, trim(R_INST, ' ') AS R_INST, trim(R_YEAR, ' ') AS R_YEAR,
    trim(R_BUILD_NUMBER, ' ') AS R_BUILD_NUMBER, trim(R_NUMBER, ' ') AS R_NUMBER,
    trim(R_USE_CATEGORY, ' ') AS R_USE_CATEGORY, trim(R_USE_CODE, ' ') AS R_USE_CODE,
    trim(R_PRORATION, ' ') AS R_PRORATION, R_AREA, R_PRORATED_AREA
  FROM rooms
)
"""

DUPLICATE_ROOM_KEYS_SQL = _TRIMMED + """
SELECT pk, R_INST, R_YEAR, R_BUILD_NUMBER, R_NUMBER,
  R_INST || R_YEAR || R_BUILD_NUMBER || R_NUMBER AS ROOM_KEY, count(*) AS count
FROM r GROUP BY pk, R_INST, R_YEAR, R_BUILD_NUMBER, R_NUMBER HAVING count(*) > 1
"""

ROOMS_PER_USE_CATEGORY_SQL = _TRIMMED + """
SELECT pk, R_USE_CATEGORY, count(*) AS ROOM_COUNT FROM r GROUP BY pk, R_USE_CATEGORY
"""

ROOM_USE_INVALID_SQL = _TRIMMED + """
SELECT pk, R_INST, R_BUILD_NUMBER, R_NUMBER, R_USE_CODE FROM r
WHERE coalesce(R_USE_CODE, '') <> '' AND R_USE_CODE NOT IN (
  SELECT nullif(trim(code, ' '), 'NULL') FROM code_lists
  WHERE trim(list_name, ' ') = 'room_use_code' AND trim(inactive, ' ') = 'N'
    AND nullif(trim(code, ' '), 'NULL') IS NOT NULL)
"""

ROOM_TOTALS_BY_BUILDING_SQL = _TRIMMED + """
SELECT pk, R_INST, R_YEAR, R_BUILD_NUMBER, count(*) AS n_rooms,
  count(*) FILTER (WHERE coalesce(R_NUMBER, '') <> '') AS n_numbered,
  CAST(coalesce(sum(CASE WHEN R_PRORATION = 'Y' THEN coalesce(R_PRORATED_AREA, 0) ELSE 0 END), 0) AS BIGINT) AS sum_prorated,
  CAST(coalesce(sum(CASE WHEN R_PRORATION = 'Y' THEN 0 ELSE coalesce(R_AREA, 0) END), 0) AS BIGINT) AS sum_nonpro,
  CAST(coalesce(sum(CASE WHEN R_PRORATION = 'Y' THEN coalesce(R_PRORATED_AREA, 0) ELSE coalesce(R_AREA, 0) END), 0) AS BIGINT) AS rooms_area
FROM r GROUP BY pk, R_INST, R_YEAR, R_BUILD_NUMBER
"""

ORPHAN_ROOMS_SQL = _TRIMMED + """
, s AS (SELECT DISTINCT pk, batch_id FROM submissions),
b AS (
  SELECT DISTINCT s.batch_id, trim(B_INST, ' ') AS bi, trim(B_YEAR, ' ') AS by,
    trim(B_NUMBER, ' ') AS bn
  FROM buildings JOIN s USING (pk)
),
rr AS (SELECT r.*, s.batch_id FROM r LEFT JOIN s USING (pk))
SELECT pk, R_INST, R_YEAR, R_BUILD_NUMBER, R_NUMBER FROM rr
WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.batch_id = rr.batch_id AND b.bi = rr.R_INST AND b.by = rr.R_YEAR
    AND b.bn = rr.R_BUILD_NUMBER)
"""

"""Reference SQL (DuckDB dialect) for the upload-log jobs, used by the tests."""

LATEST_SUBMISSION_PER_CYCLE_SQL = """
WITH p AS (
  SELECT pk, min(inst_id) AS inst_id, min(file_type) AS file_type, min(uploaded_at) AS uploaded_at
  FROM submissions GROUP BY pk
)
SELECT inst_id, file_type, arg_max(pk, (uploaded_at, pk)) AS pk,
  max(uploaded_at) AS uploaded_at, count(*) AS n_versions
FROM p GROUP BY inst_id, file_type
"""

SUBMISSION_BACKLOG_SQL = """
WITH p AS (
  SELECT pk, min(inst_id) AS inst_id, min(file_type) AS file_type, min(uploaded_at) AS uploaded_at
  FROM submissions GROUP BY pk
), a AS (SELECT max(received_at) AS as_of FROM submissions)
SELECT pk, inst_id, file_type, uploaded_at,
  CAST(floor((epoch_us(a.as_of) - epoch_us(uploaded_at)) / 86400000000.0) AS BIGINT) AS age_days
FROM p, a WHERE pk NOT IN (SELECT pk FROM approvals)
"""

STATUS_EVENTS_SQL = """
SELECT DISTINCT pk, 'qa_qc' AS status, '{"pk":' || pk || ',"status":"qa_qc"}' AS message
FROM submissions
"""

INACTIVE_INSTITUTION_SUBMISSIONS_SQL = """
WITH p AS (
  SELECT pk, min(inst_id) AS inst_id, min(file_type) AS file_type, min(uploaded_at) AS first_uploaded
  FROM submissions GROUP BY pk
), i AS (
  SELECT nullif(trim(I_ID, ' '), 'NULL') AS id, nullif(trim(Inactive, ' '), 'NULL') AS flag
  FROM institutions
)
SELECT pk, inst_id, file_type,
  CASE WHEN inst_id IN (SELECT id FROM i WHERE id IS NOT NULL) THEN 'inactive' ELSE 'unknown' END AS reason,
  first_uploaded
FROM p WHERE inst_id NOT IN (SELECT id FROM i WHERE flag = 'N' AND id IS NOT NULL)
"""

PATH_METADATA_SQL = """
WITH p AS (
  SELECT event_id, pk, inst_id, file_type, file_path,
    string_split(regexp_replace(file_path, '^landing/', ''), '/') AS parts
  FROM submissions
), q AS (
  SELECT event_id, pk, inst_id, file_type, file_path,
    parts[1] AS path_type,
    CASE WHEN len(parts) >= 2 THEN parts[2] END AS path_inst,
    CASE WHEN len(parts) >= 6 AND regexp_full_match(parts[6], '[0-9]+')
      THEN TRY_CAST(parts[6] AS BIGINT) END AS path_pk,
    regexp_extract(file_path, '^(.*/)', 1) AS prefix
  FROM p
)
SELECT event_id, path_type, path_inst, path_pk, prefix,
  coalesce(path_pk = pk AND path_inst = inst_id AND path_type = file_type, false) AS agrees
FROM q
"""

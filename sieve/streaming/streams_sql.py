"""Reference SQL (DuckDB dialect) for the final results of the streams, used
by the tests: what each stream must hold once every event has arrived."""

DAILY_UPLOADS_SQL = """
WITH p AS (
  SELECT pk, min(uploaded_at) AS uploaded_at, min(file_type) AS file_type,
    min(received_at) AS first_received, count(*) AS n_events
  FROM submissions GROUP BY pk
)
SELECT CAST(uploaded_at AS DATE) AS upload_date, file_type, count(*) AS n_submissions,
  sum(n_events) AS n_events,
  count(*) FILTER (WHERE first_received > uploaded_at + INTERVAL 24 HOUR) AS n_late
FROM p GROUP BY 1, 2
"""

LATEST_DECISION_SQL = """
WITH d AS (SELECT pk, lower(trim(decision, ' ')) AS decision, decided_at FROM approvals),
l AS (SELECT pk, count(*) AS n_decisions, max(decided_at) AS latest_at FROM d GROUP BY pk),
top AS (
  SELECT d.pk, CASE WHEN count(DISTINCT d.decision) = 1 THEN min(d.decision)
    ELSE 'conflict' END AS decision
  FROM d JOIN l ON d.pk = l.pk AND d.decided_at = l.latest_at GROUP BY d.pk
)
SELECT l.pk, l.n_decisions, l.latest_at, top.decision,
  l.pk IN (SELECT pk FROM submissions) AS known
FROM l JOIN top ON l.pk = top.pk
"""

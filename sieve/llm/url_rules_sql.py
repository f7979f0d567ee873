"""Reference SQL for address rules, over tables ``pages`` and ``rules``."""

# The longest rule whose host ends the page's host at a label and whose path
# starts the page's path.
LONGEST_RULE_SQL = """
WITH parts AS (
    SELECT url, translate(regexp_extract(url, '^.*?://([^/?#]*)', 1),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
fits AS (
    SELECT p.url, r.host || r.path AS rule, r.verdict, row_number() OVER (
        PARTITION BY p.url ORDER BY length(r.host || r.path) DESC, length(r.host) DESC) AS place
    FROM parts p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host))
        AND starts_with(p.path, r.path))
SELECT p.url, p.host, p.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN fits f ON p.url = f.url AND f.place = 1
"""

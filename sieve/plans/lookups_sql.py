"""Reference SQL for the named student, institution and county lookups."""

REFERENCE_LOOKUP_PRESETS_SQL = """
WITH s AS (SELECT nullif(trim(list_name, ' '), 'NULL') AS l, nullif(trim(code, ' '), 'NULL') AS code,
    nullif(trim(group_code, ' '), 'NULL') AS g, nullif(trim(state, ' '), 'NULL') AS state,
    nullif(trim(inactive, ' '), 'NULL') AS flag FROM student_lists),
i AS (SELECT nullif(trim(I_ID, ' '), 'NULL') AS id, nullif(trim(I_Inst_Type, ' '), 'NULL') AS kind,
    nullif(trim(I_Banner, ' '), 'NULL') AS banner, nullif(trim(Inactive, ' '), 'NULL') AS flag FROM institutions),
p AS (
    SELECT l AS preset, code AS value, CASE WHEN l = 'finaid_type' THEN g END AS value2, NULL AS value3 FROM s
        WHERE l IN ('grade', 'ipeds_award', 'degree_type', 'highschool', 'finaid_type') AND flag = 'N'
    UNION SELECT l, code, NULL, NULL FROM s WHERE l IN ('enrolment_objective', 'cip') AND flag <> 'Y'
    UNION SELECT 'cip_real', code, NULL, NULL FROM s
        WHERE l = 'cip' AND flag <> 'Y' AND code NOT IN ('', '000000', '999999')
    UNION SELECT 'finaid_retired', code, NULL, NULL FROM s WHERE l = 'finaid_type' AND flag <> 'N'
    UNION SELECT 'highschool_state', code, NULL, NULL FROM s WHERE l = 'highschool' AND state = 'UT'
    UNION SELECT 'highschool_state_active', code, NULL, NULL FROM s
        WHERE l = 'highschool' AND state = 'UT' AND flag = 'N' AND g IN ('B', 'C', 'D')
    UNION SELECT 'inst', id, kind, flag FROM i WHERE flag = 'N'
    UNION SELECT 'inst_banner', id, banner, NULL FROM i WHERE flag <> 'Y'
    UNION SELECT 'county_prefixed', 'UT' || nullif(trim(code, ' '), 'NULL'), NULL, NULL FROM code_lists
        WHERE trim(list_name, ' ') = 'county')
SELECT DISTINCT preset, value, value2, value3 FROM p WHERE value IS NOT NULL
"""

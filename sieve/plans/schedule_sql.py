"""Reference SQL for the room schedule jobs, over tables of the same names."""

# The latest upload that lists a room decides its stations.
ROOMS_OVER_CAPACITY_SQL = """
WITH up AS (SELECT pk, min(uploaded_at) AS uploaded FROM submissions GROUP BY pk),
listed AS (SELECT trim(R_INST, ' ') AS i, trim(R_BUILD_NUMBER, ' ') AS b, trim(R_NUMBER, ' ') AS n, pk, uploaded,
    max(R_STATIONS) AS stations FROM rooms JOIN up USING (pk) GROUP BY ALL),
latest AS (SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY i, b, n ORDER BY uploaded DESC, pk DESC) = 1),
met AS (
    SELECT *, 1 AS slot, C_BLDG_NUM AS b, C_ROOM_NUM AS n FROM course_schedule
    UNION ALL SELECT *, 2, C_BLDG_NUM2, C_ROOM_NUM2 FROM course_schedule
    UNION ALL SELECT *, 3, C_BLDG_NUM3, C_ROOM_NUM3 FROM course_schedule)
SELECT m.pk, trim(C_INST, ' '), trim(C_YEAR, ' '), trim(C_TERM, ' '), trim(C_CRS_SBJ, ' '), trim(C_CRS_NUM, ' '),
    trim(C_CRS_SEC, ' '), slot, l.b, l.n, CAST(trim(C_CLASS_SIZE, ' ') AS BIGINT), stations
FROM met m JOIN latest l ON trim(C_INST, ' ') = l.i AND trim(m.b, ' ') = l.b AND trim(m.n, ' ') = l.n
WHERE l.i <> '' AND l.b <> '' AND l.n <> '' AND regexp_full_match(trim(C_CLASS_SIZE, ' '), '[+-]?[0-9]+')
    AND CAST(trim(C_CLASS_SIZE, ' ') AS BIGINT) > stations
"""

-- Point count, first and last time and inferred step per schedule file.
WITH p AS (
    SELECT schedule_file, point_pos, CAST(trunc(t_s) AS BIGINT) AS t
    FROM schedule_points WHERE t_s IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY schedule_file ORDER BY t, point_pos) AS rn FROM p
)
SELECT schedule_file, count(*) AS points, min(t) AS first_t_s, max(t) AS last_t_s,
       CAST(CASE WHEN count(*) < 2 THEN NULL
                 ELSE greatest(max(t) FILTER (WHERE rn = 2) - max(t) FILTER (WHERE rn = 1), 1) END AS INTEGER) AS step_s
FROM r GROUP BY schedule_file

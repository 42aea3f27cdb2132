-- Evenly spaced user targets per schedule file: step from the first two points, last point per slot wins, holes are 0.
WITH p AS (
    SELECT schedule_file, point_pos, CAST(trunc(t_s) AS BIGINT) AS t, greatest(CAST(trunc(users) AS BIGINT), 0) AS u
    FROM schedule_points WHERE t_s IS NOT NULL AND users IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY schedule_file ORDER BY t, point_pos) AS rn FROM p
), steps AS (
    SELECT schedule_file,
           CASE WHEN count(*) < 2 THEN 10
                ELSE greatest(max(t) FILTER (WHERE rn = 2) - max(t) FILTER (WHERE rn = 1), 1) END AS step_s,
           max(t) AS last_t
    FROM r GROUP BY schedule_file
), slotted AS (
    SELECT p.schedule_file, CAST(floor(p.t / s.step_s) AS BIGINT) AS slot, p.t, p.point_pos, p.u
    FROM p JOIN steps s ON s.schedule_file = p.schedule_file
), winners AS (
    SELECT schedule_file, slot, arg_max(u, struct_pack(a := t, b := point_pos)) AS users
    FROM slotted WHERE slot >= 0 GROUP BY schedule_file, slot
), spine AS (
    SELECT schedule_file, step_s, unnest(range(0, CAST(floor(last_t / step_s) AS BIGINT) + 1)) AS slot
    FROM steps WHERE floor(last_t / step_s) >= 0
)
SELECT sp.schedule_file, CAST(sp.slot AS INTEGER) AS slot, CAST(sp.step_s AS INTEGER) AS step_s,
       CAST(sp.slot * sp.step_s AS BIGINT) AS t_s, CAST(coalesce(w.users, 0) AS INTEGER) AS users
FROM spine sp LEFT JOIN winners w ON w.schedule_file = sp.schedule_file AND w.slot = sp.slot

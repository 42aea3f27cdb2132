-- Least-squares line of each service's CPU cores over the users planned in the same minute, read off at 1000 users.
WITH features AS (
{service_minute_features}
), regular AS (
{regularize_schedule}
), shape AS (
    SELECT schedule_file, max(slot) AS last_slot, max(step_s) AS step_s FROM regular GROUP BY schedule_file
), times AS (
    SELECT run_id, schedule_file, epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) AS start_us, epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) AS end_us
    FROM runs
), loaded AS (
    SELECT f.service, f.cpu_cores, g.users
    FROM features f
    JOIN times t ON t.run_id = f.run_id
    JOIN shape s ON s.schedule_file = t.schedule_file
    JOIN regular g ON g.schedule_file = t.schedule_file
                  AND g.slot = least((f.timestamp_bucket_s - t.start_us // 1000000) // s.step_s, s.last_slot)
    WHERE isfinite(f.cpu_cores) AND f.timestamp_bucket_s - t.start_us // 1000000 < (t.end_us - t.start_us) // 1000000
), fitted AS (
    SELECT service, count(*) AS minutes, max(users) AS max_users, max(cpu_cores) AS max_cpu_cores, avg(users) AS mean_users, avg(cpu_cores) AS mean_cores,
           CASE WHEN min(users) < max(users) THEN covar_pop(cpu_cores, users) / var_pop(users) END AS slope
    FROM loaded GROUP BY service
)
SELECT service, minutes, max_users, max_cpu_cores, slope, mean_cores - slope * mean_users AS intercept,
       mean_cores + slope * (1000 - mean_users) AS cores_at_peak
FROM fitted

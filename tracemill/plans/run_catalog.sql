-- One clean row per run with both injection times parseable, times as epoch micros, scenario resolved.
SELECT run_id,
       CASE WHEN scenario_id IS NULL THEN 'None' ELSE trim(scenario_id) END AS scenario_id,
       status,
       epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) AS inject_start_us,
       epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) AS inject_end_us,
       workers, profile
FROM runs
WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL

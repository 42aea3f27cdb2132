-- Usable minute range per run: injection bounds rounded up to the minute, one edge minute off each side.
SELECT run_id,
       CAST(ceil(epoch_us(TRY_CAST(inject_start_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 + 60 AS effective_start_s,
       CAST(ceil(epoch_us(TRY_CAST(inject_end_utc AS TIMESTAMPTZ)) / 60000000.0) AS BIGINT) * 60 - 60 AS effective_end_s
FROM runs
WHERE TRY_CAST(inject_start_utc AS TIMESTAMPTZ) IS NOT NULL AND TRY_CAST(inject_end_utc AS TIMESTAMPTZ) IS NOT NULL

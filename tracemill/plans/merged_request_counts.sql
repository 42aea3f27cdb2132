-- Kept requests of all sources per absolute second: local dates 2025-07-11 to 2025-07-15, weekdays only.
WITH l AS (
    SELECT regexp_extract(value, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\]', 0) AS stamp
    FROM log_lines WHERE NOT suffix(file_name, '.gz')
), parsed AS (
    SELECT try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S %z]') AS ts,
           CAST(try_strptime(substr(stamp, 2, 11), '%d/%b/%Y') AS DATE) AS local_day
    FROM l WHERE stamp <> ''
)
SELECT CAST(epoch(ts) AS BIGINT) AS epoch_s, count(*) AS request_count
FROM parsed
WHERE ts IS NOT NULL AND local_day BETWEEN DATE '2025-07-11' AND DATE '2025-07-15' AND isodow(local_day) <= 5
GROUP BY 1

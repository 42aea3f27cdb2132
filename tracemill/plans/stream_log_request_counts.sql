-- Valid access-log lines per source and absolute second, without date or weekday filters.
WITH l AS (
    SELECT source, regexp_extract(value, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\]', 0) AS stamp
    FROM log_lines WHERE NOT suffix(file_name, '.gz')
)
SELECT source AS dataset, CAST(epoch(try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S %z]')) AS BIGINT) AS epoch_s, count(*) AS request_count
FROM l WHERE stamp <> '' AND try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S %z]') IS NOT NULL
GROUP BY 1, 2

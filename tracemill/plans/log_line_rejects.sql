-- Lines of plain log files whose first bracketed time is missing or names a time that does not exist.
WITH l AS (
    SELECT *, regexp_extract(value, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\]', 0) AS stamp
    FROM log_lines WHERE NOT suffix(file_name, '.gz')
)
SELECT file_name, line_no, source, value
FROM l
WHERE stamp = '' OR try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S %z]') IS NULL

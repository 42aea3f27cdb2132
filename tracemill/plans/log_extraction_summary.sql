-- Extent, fill and rejected lines of each source's per-second series.
WITH l AS (
    SELECT source, file_name, line_no,
           regexp_extract(value, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\]', 0) AS stamp
    FROM log_lines WHERE NOT suffix(file_name, '.gz')
), parsed AS (
    SELECT source, file_name, line_no,
           try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S %z]') AS ts,
           CAST(try_strptime(substr(stamp, 2, 11), '%d/%b/%Y') AS DATE) AS local_day,
           (CASE WHEN substr(stamp, 23, 1) = '-' THEN -1 ELSE 1 END)
             * (TRY_CAST(substr(stamp, 24, 2) AS INTEGER) * 3600 + TRY_CAST(substr(stamp, 26, 2) AS INTEGER) * 60) AS offset_s
    FROM l WHERE stamp <> ''
), kept AS (
    SELECT source, file_name, line_no, CAST(epoch(ts) AS BIGINT) AS epoch_s, offset_s
    FROM parsed
    WHERE ts IS NOT NULL AND local_day BETWEEN DATE '2025-07-11' AND DATE '2025-07-15' AND isodow(local_day) <= 5
), ext AS (
    SELECT source, min(epoch_s) AS first_s, max(epoch_s) AS last_s,
           arg_min(offset_s, struct_pack(e := epoch_s, f := file_name, n := line_no)) AS first_off,
           arg_max(offset_s, struct_pack(e := epoch_s, f := file_name, n := line_no)) AS last_off,
           count(DISTINCT epoch_s) AS nonzero_seconds
    FROM kept GROUP BY source
), dense AS (
    SELECT source, first_off, epoch_s FROM (
        SELECT source, first_off, unnest(range(first_s, last_s + 1)) AS epoch_s FROM ext
    ) WHERE isodow(CAST(make_timestamp((epoch_s + first_off) * 1000000) AS DATE)) <= 5
), counts AS (
    SELECT source, epoch_s, count(*) AS c FROM kept GROUP BY source, epoch_s
), series AS (
    SELECT d.source AS dataset, d.epoch_s,
           strftime(make_timestamp((d.epoch_s + d.first_off) * 1000000), '%Y-%m-%dT%H:%M:%S')
             || CASE WHEN d.first_off < 0 THEN '-' ELSE '+' END
             || lpad(CAST(abs(d.first_off) // 3600 AS VARCHAR), 2, '0') || ':'
             || lpad(CAST((abs(d.first_off) % 3600) // 60 AS VARCHAR), 2, '0') AS "timestamp",
           CAST(coalesce(c.c, 0) AS BIGINT) AS request_count
    FROM dense d LEFT JOIN counts c ON c.source = d.source AND c.epoch_s = d.epoch_s
), rejected AS (
    SELECT source, count(*) AS n FROM (
        SELECT source, regexp_extract(value, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\]', 0) AS stamp
        FROM log_lines WHERE NOT suffix(file_name, '.gz')
    ) WHERE stamp = '' OR try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S %z]') IS NULL
    GROUP BY source
), written AS (
    SELECT dataset, count(*) AS n FROM series GROUP BY dataset
)
SELECT e.source AS dataset,
       strftime(make_timestamp((e.first_s + e.first_off) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN e.first_off < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(e.first_off) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(e.first_off) % 3600) // 60 AS VARCHAR), 2, '0') AS start,
       strftime(make_timestamp((e.last_s + e.last_off) * 1000000), '%Y-%m-%dT%H:%M:%S') || CASE WHEN e.last_off < 0 THEN '-' ELSE '+' END || lpad(CAST(abs(e.last_off) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(e.last_off) % 3600) // 60 AS VARCHAR), 2, '0') AS "end",
       e.last_s - e.first_s + 1 AS span_seconds,
       coalesce(w.n, 0) AS written_seconds, e.nonzero_seconds,
       coalesce(r.n, 0) AS rejected_lines
FROM ext e LEFT JOIN written w ON w.dataset = e.source LEFT JOIN rejected r ON r.source = e.source

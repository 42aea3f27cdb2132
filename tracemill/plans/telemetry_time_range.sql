-- Raw samples of the last 30 minutes counted back from the newest stored sample, both ends included.
SELECT run_id, name, labels, ts_ms, value FROM raw_samples
WHERE ts_ms >= (SELECT max(ts_ms) FROM raw_samples) - 1800000 AND ts_ms <= (SELECT max(ts_ms) FROM raw_samples)

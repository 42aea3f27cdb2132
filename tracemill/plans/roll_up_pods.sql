-- Deployment owning each pod label value seen in the raw samples ('' when the name has no generated suffixes).
SELECT run_id, pod, coalesce(regexp_extract(pod, '^(.*)-[a-z0-9]{8,10}-[a-z0-9]{5}$', 1), '') AS deployment
FROM (
    SELECT DISTINCT run_id, coalesce(list_filter(labels, lambda e: e.key = 'pod')[-1].value, '') AS pod FROM raw_samples
)

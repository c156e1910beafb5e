-- Benign, malicious and non-DoH flows, one row per (flow_id, file).
SELECT DISTINCT ON (record_id, flow_class) *
FROM {{flow_rows}}
WHERE flow_class IN ('benign', 'malicious', 'nondoh')
ORDER BY record_id, flow_class

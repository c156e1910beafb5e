-- Benign and malicious DoH flows, one row per flow_id.
SELECT DISTINCT ON (record_id) *
FROM {{flow_rows}}
WHERE flow_class IN ('benign', 'malicious')
ORDER BY record_id

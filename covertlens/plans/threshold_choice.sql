-- Lowest-fpr threshold with recall >= 0.95 for run 4101 (ties to the lowest threshold).
SELECT run_id, threshold, recall, precision, f1, fpr
FROM {{sweep}} WHERE run_id = 4101 AND recall >= 0.95
ORDER BY fpr, threshold LIMIT 1

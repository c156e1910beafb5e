-- Missed attacks and false alarms per run.
SELECT run_id, CASE WHEN y = 1 THEN 'fn' ELSE 'fp' END AS error_type, record_id
FROM {{scores}} WHERE (y = 1 AND pred = 0) OR (y = 0 AND pred = 1)

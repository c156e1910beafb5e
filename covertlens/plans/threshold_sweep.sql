-- Metrics of every run at the 91 swept thresholds.
SELECT * FROM {{sweep}}

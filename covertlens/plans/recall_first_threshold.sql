-- Highest-recall threshold within fpr <= 0.5, else the highest recall overall.
WITH s AS (SELECT *, fpr <= 0.5 AS met FROM {{sweep}}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY met DESC, recall DESC, threshold) AS rk FROM s)
SELECT run_id, threshold, recall, fpr, met AS met_budget FROM r WHERE rk = 1

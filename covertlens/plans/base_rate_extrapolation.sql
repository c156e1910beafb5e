-- False alerts per day and precision at 10,000,000 queries/day with one attack in 10,000.
WITH c AS (SELECT * FROM {{confusion}}),
m AS (
    SELECT run_id, fp, fp + tn AS n_negative,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
           CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
    FROM c
),
u AS (SELECT *, CASE WHEN fp = 0 THEN 3.0 / nullif(n_negative, 0) ELSE fpr END AS fpr_upper FROM m)
SELECT run_id, recall, fpr, n_negative, fpr * 9999000 AS false_alerts_per_day, fpr_upper,
       fpr_upper * 9999000 AS false_alerts_upper,
       CASE WHEN 1000.0 * recall + fpr * 9999000 <> 0
            THEN 1000.0 * recall / (1000.0 * recall + fpr * 9999000) END AS precision_at_base_rate
FROM u

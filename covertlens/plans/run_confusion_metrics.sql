-- Confusion matrix and rates per run.
SELECT run_id, tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
FROM {{confusion}}

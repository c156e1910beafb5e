-- Per-run error report: matrix, overall recall and fpr (null on empty denominators).
WITH c AS (SELECT * FROM {{confusion}})
SELECT c.run_id, r.model, r.scored_dataset, tn, fp, fn, tp,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
       r.scored_dataset = 'lexical' AS has_subclass
FROM c JOIN score_runs r USING (run_id)

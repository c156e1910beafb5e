-- Stored scores, one row per (run_id, record_id), with run description and true label.
SELECT s.run_id, s.record_id, s.fold, s.score, s.pred, r.model, r.scored_dataset, r.trained_dataset,
       r.n_folds, l.y, l.attack_subclass
FROM (SELECT DISTINCT ON (run_id, record_id) * FROM detector_scores ORDER BY run_id, record_id) s
JOIN score_runs r ON r.run_id = s.run_id
JOIN (
    SELECT 'lexical' AS scored_dataset, record_id, y, attack_subclass FROM {{lexical_frame}}
    UNION ALL
    SELECT 'flow' AS scored_dataset, record_id, y, CAST(NULL AS VARCHAR) AS attack_subclass FROM {{flow_hard}}
) l ON l.scored_dataset = r.scored_dataset AND l.record_id = s.record_id

-- Scores of cross-validated runs with a fold.
SELECT run_id, fold, score, y FROM {{scores}} WHERE n_folds IS NOT NULL AND fold IS NOT NULL

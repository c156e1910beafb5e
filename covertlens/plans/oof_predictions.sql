-- Out-of-fold predictions of the cross-validated runs.
SELECT run_id, record_id, fold, score, pred, y FROM {{scores}} WHERE n_folds IS NOT NULL

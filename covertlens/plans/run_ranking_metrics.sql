-- Average precision and ROC area per run.
WITH h AS (SELECT * FROM {{ranking|scored_all_runs}})
SELECT run_id, CAST(max(P) AS BIGINT) AS n_positive, CAST(max(N) AS BIGINT) AS n_negative,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(CASE WHEN np > 0 THEN np * tp_ge / (tp_ge + fp_ge) ELSE 0 END) / max(P) END AS pr_auc,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(np * (coalesce(nn_below, 0) + nn / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM h GROUP BY run_id

-- Boosted detector's 2x2 transfer matrix from stored scores.
WITH s AS (SELECT * FROM {{scores}} WHERE model = 'boosted'),
g AS (SELECT *, CASE WHEN n_folds IS NOT NULL THEN fold ELSE -1 END AS g FROM s
      WHERE n_folds IS NULL OR fold IS NOT NULL),
c AS (
    SELECT run_id, g,
           count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp
    FROM g GROUP BY 1, 2
),
m AS (
    SELECT run_id, g,
           CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
           CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
           CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
           CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
    FROM c
),
gs AS (SELECT run_id, g AS fold, score, y FROM g),
h AS (SELECT * FROM {{ranking|gs_input}}),
r AS (
    SELECT run_id, fold AS g,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(CASE WHEN np > 0 THEN np * tp_ge / (tp_ge + fp_ge) ELSE 0 END) / max(P) END AS pr_auc,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(np * (coalesce(nn_below, 0) + nn / 2.0)) / (max(P) * max(N)) END AS roc_auc
    FROM h GROUP BY 1, 2
),
per AS (SELECT m.*, r.pr_auc, r.roc_auc FROM m LEFT JOIN r USING (run_id, g)),
cell AS (SELECT run_id, avg(f1) AS f1, avg(precision) AS precision, avg(recall) AS recall, avg(fpr) AS fpr,
                avg(pr_auc) AS pr_auc, avg(roc_auc) AS roc_auc FROM per GROUP BY 1),
b AS (SELECT run_id, avg(y) AS p FROM s GROUP BY 1)
SELECT 'boosted' AS model, ru.trained_dataset AS train_dataset, ru.scored_dataset AS test_dataset,
       CASE WHEN ru.n_folds IS NOT NULL THEN 'cv' ELSE 'transfer' END AS method,
       cell.f1, cell.precision, cell.recall, cell.fpr, cell.pr_auc, cell.roc_auc,
       CASE WHEN b.p >= 0.5 THEN 2 * b.p / (1 + b.p) ELSE 0.0 END AS baseline_f1
FROM cell JOIN b USING (run_id) JOIN score_runs ru USING (run_id)

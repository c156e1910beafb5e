-- Cascade against each stage detector on identical records.
WITH c AS (SELECT * FROM {{cascade}}),
l AS (
    SELECT 'cascade' AS system, y, final_pred AS pred, final_score AS score FROM c
    UNION ALL SELECT 'isolation', y, iso_pred, iso_score FROM c
    UNION ALL SELECT 'boosted', y, gbt_pred, gbt_score FROM c
    UNION ALL SELECT 'reconstruction', y, rec_pred, rec_score FROM c
),
m AS (
    SELECT system,
           count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp
    FROM l GROUP BY 1
),
hh AS (
    SELECT system, score, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM l GROUP BY 1, 2
),
h AS (
    SELECT *, sum(np) OVER w AS tp_ge, sum(nn) OVER w AS fp_ge,
           sum(nn) OVER (PARTITION BY system ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nn_below,
           sum(np) OVER (PARTITION BY system) AS P, sum(nn) OVER (PARTITION BY system) AS N
    FROM hh WINDOW w AS (PARTITION BY system ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r AS (
    SELECT system,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(CASE WHEN np > 0 THEN np * tp_ge / (tp_ge + fp_ge) ELSE 0 END) / max(P) END AS pr_auc,
           CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(np * (coalesce(nn_below, 0) + nn / 2.0)) / (max(P) * max(N)) END AS roc_auc
    FROM h GROUP BY 1
)
SELECT system, tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr, pr_auc, roc_auc
FROM m LEFT JOIN r USING (system)

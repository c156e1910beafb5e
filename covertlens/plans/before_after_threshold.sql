-- Stored decisions against the recall-floor threshold for run 4101.
WITH s AS (SELECT * FROM {{scores}} WHERE run_id = 4101),
t AS (SELECT threshold FROM {{sweep}} WHERE run_id = 4101 AND recall >= 0.95 ORDER BY fpr, threshold LIMIT 1),
st AS (
    SELECT 'before' AS stage, 0.5 AS threshold, s.*, s.pred AS p FROM s
    UNION ALL
    SELECT 'after', t.threshold, s.*, CASE WHEN s.score >= t.threshold THEN 1 ELSE 0 END FROM s, t
),
c AS (
    SELECT stage, CAST(threshold AS DOUBLE) AS threshold,
           CAST(count(*) FILTER (WHERE attack_subclass = 'heavy_attack' AND p = 1) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE attack_subclass = 'heavy_attack'), 0) AS heavy_recall,
           CAST(count(*) FILTER (WHERE attack_subclass = 'light_attack' AND p = 1) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE attack_subclass = 'light_attack'), 0) AS light_recall,
           count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
    FROM st GROUP BY 1, 2
)
SELECT stage, threshold, heavy_recall, light_recall,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr, tn, fp, fn, tp
FROM c

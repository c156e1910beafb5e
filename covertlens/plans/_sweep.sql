-- Confusion counts and rates of score >= k/100, k = 5..95, per run.
WITH s AS (SELECT * FROM {{scores}}),
t AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(5, 96) r(k)),
c AS (
    SELECT s.run_id, t.threshold,
           count(*) FILTER (WHERE y = 0 AND score < threshold) AS tn, count(*) FILTER (WHERE y = 0 AND score >= threshold) AS fp,
           count(*) FILTER (WHERE y = 1 AND score < threshold) AS fn, count(*) FILTER (WHERE y = 1 AND score >= threshold) AS tp
    FROM s, t GROUP BY 1, 2
)
SELECT run_id, threshold, tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
FROM c

-- Pairwise overlap of the cross-validated runs' errors within each scored dataset.
WITH s AS (SELECT * FROM {{scores}} WHERE n_folds IS NOT NULL),
pairs AS (
    SELECT DISTINCT a.run_id AS run_a, b.run_id AS run_b FROM s a JOIN s b
    ON a.scored_dataset = b.scored_dataset AND a.run_id < b.run_id AND a.record_id = b.record_id
    UNION
    SELECT ra.run_id, rb.run_id FROM score_runs ra JOIN score_runs rb
    ON ra.scored_dataset = rb.scored_dataset AND ra.run_id < rb.run_id
    WHERE ra.n_folds IS NOT NULL AND rb.n_folds IS NOT NULL
),
types AS (SELECT * FROM (VALUES ('fn', 1), ('fp', 0)) t(error_type, cls)),
j AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.y,
           (a.y = 1 AND a.pred = 0) AS fn_a, (b.y = 1 AND b.pred = 0) AS fn_b,
           (a.y = 0 AND a.pred = 1) AS fp_a, (b.y = 0 AND b.pred = 1) AS fp_b
    FROM s a JOIN s b ON a.record_id = b.record_id AND a.scored_dataset = b.scored_dataset AND a.run_id < b.run_id
),
c AS (
    SELECT p.run_a, p.run_b, t.error_type,
           count(*) FILTER (WHERE CASE t.error_type WHEN 'fn' THEN fn_a ELSE fp_a END) AS n_a,
           count(*) FILTER (WHERE CASE t.error_type WHEN 'fn' THEN fn_b ELSE fp_b END) AS n_b,
           count(*) FILTER (WHERE CASE t.error_type WHEN 'fn' THEN fn_a AND fn_b ELSE fp_a AND fp_b END) AS n_both,
           count(*) FILTER (WHERE j.y = t.cls) AS n_class
    FROM pairs p CROSS JOIN types t LEFT JOIN j ON j.run_a = p.run_a AND j.run_b = p.run_b
    GROUP BY 1, 2, 3
)
SELECT run_a, run_b, error_type, n_a, n_b, n_both,
       CASE WHEN n_a + n_b - n_both = 0 THEN 0.0 ELSE n_both / (n_a + n_b - n_both) END AS jaccard, n_class,
       CASE WHEN n_class > 0 THEN CAST(n_a AS DOUBLE) * n_b / n_class ELSE 0.0 END AS expected,
       CASE WHEN n_class > 0 AND n_a * n_b > 0 THEN n_both / (CAST(n_a AS DOUBLE) * n_b / n_class) END AS ratio
FROM c

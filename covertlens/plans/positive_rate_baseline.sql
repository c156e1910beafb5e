-- Positive rate and majority-class baseline F1 per dataset.
WITH r AS (
    SELECT 'lexical' AS dataset, count(*) AS n, avg(y) AS p FROM {{lexical_frame}}
    UNION ALL
    SELECT 'flow', count(*), avg(y) FROM {{flow_hard}}
)
SELECT dataset, n, p AS positive_rate, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS majority_class,
       CASE WHEN p >= 0.5 THEN 2 * p / (1 + p) ELSE 0.0 END AS baseline_f1
FROM r

-- Recall per lexical run and attack subclass.
SELECT run_id, attack_subclass, count(*) AS n, CAST(sum(pred) AS BIGINT) AS detected, sum(pred) / count(*) AS recall
FROM {{scores}} WHERE scored_dataset = 'lexical' AND y = 1 AND attack_subclass IS NOT NULL
GROUP BY 1, 2

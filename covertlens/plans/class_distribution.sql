-- Rows per dataset and label.
SELECT 'lexical' AS dataset, y, CASE y WHEN 0 THEN 'benign' WHEN 1 THEN 'attack' END AS label_name, count(*) AS n
FROM {{lexical_frame}} GROUP BY y
UNION ALL
SELECT 'flow', y, CASE y WHEN 0 THEN 'benign' WHEN 1 THEN 'attack' END, count(*)
FROM {{flow_hard}} GROUP BY y

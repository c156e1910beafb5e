-- Exact median per dataset, class and feature.
WITH l AS {{feature_long}},
g AS (SELECT DISTINCT dataset, y, feature FROM l)
SELECT g.dataset, g.y, g.feature, count(l.value) AS n, quantile_cont(l.value, 0.5) AS median
FROM g LEFT JOIN l ON l.dataset = g.dataset AND l.y = g.y AND l.feature = g.feature AND l.value IS NOT NULL
GROUP BY 1, 2, 3

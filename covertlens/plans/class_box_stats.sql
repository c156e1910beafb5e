-- Quartiles and Tukey whiskers per dataset, class and feature.
WITH l AS (SELECT * FROM {{feature_long}} WHERE isfinite(value)),
q AS (
    SELECT dataset, y, feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM l GROUP BY 1, 2, 3
)
SELECT q.dataset, q.y, q.feature, q.n, q.q1, q.median, q.q3,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
FROM q JOIN l USING (dataset, y, feature)
GROUP BY 1, 2, 3, 4, 5, 6, 7

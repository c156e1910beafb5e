-- Fifty-bin density histogram per dataset, class and feature over each class's own range.
WITH l AS (SELECT * FROM {{feature_long}} WHERE isfinite(value)),
r AS (SELECT dataset, y, feature, min(value) AS lo, max(value) AS hi, count(*) AS total FROM l GROUP BY 1, 2, 3),
b AS (
    SELECT l.dataset, l.y, l.feature,
        CASE WHEN r.hi = r.lo THEN 0 WHEN l.value = r.hi THEN 49
             ELSE least(CAST(floor((l.value - r.lo) / (r.hi - r.lo) * 50) AS INTEGER), 49) END AS bin
    FROM l JOIN r USING (dataset, y, feature)
),
c AS (SELECT dataset, y, feature, bin, count(*) AS n FROM b GROUP BY 1, 2, 3, 4),
g AS (SELECT r.*, CAST(unnest(range(0, 50)) AS INTEGER) AS bin FROM r)
SELECT g.dataset, g.y, g.feature, g.bin, g.lo + g.bin * (g.hi - g.lo) / 50 AS bin_lo, coalesce(c.n, 0) AS n,
       CASE WHEN g.hi <> g.lo THEN coalesce(c.n, 0) / (g.total * (g.hi - g.lo) / 50) END AS density
FROM g LEFT JOIN c USING (dataset, y, feature, bin)

-- Top confident errors annotated by nearness to each class's per-run medians.
WITH s AS (SELECT * FROM {{scores}} WHERE scored_dataset = 'lexical'),
f AS (SELECT record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment FROM {{lexical_frame}}),
l AS (SELECT * FROM (UNPIVOT f ON vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment INTO NAME feature VALUE value)),
med AS (
    SELECT s.run_id, l.feature, quantile_cont(l.value, 0.5) FILTER (WHERE s.y = 1) AS med_a,
           quantile_cont(l.value, 0.5) FILTER (WHERE s.y = 0) AS med_b
    FROM s JOIN l USING (record_id) GROUP BY 1, 2
),
t AS (SELECT * FROM {{top_errors}}),
tl AS (SELECT t.run_id, t.error_type, t.rank, t.record_id, t.score, l.feature, l.value
       FROM t LEFT JOIN l USING (record_id))
SELECT tl.run_id, tl.error_type, CAST(tl.rank AS INTEGER) AS rank, tl.record_id, tl.score,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND med_a IS NOT NULL AND med_b IS NOT NULL
                             AND abs(value - med_b) <= abs(value - med_a)) AS INTEGER) AS n_benign_like,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND med_a IS NOT NULL AND med_b IS NOT NULL
                             AND abs(value - med_b) > abs(value - med_a)) AS INTEGER) AS n_attack_like
FROM tl LEFT JOIN med USING (run_id, feature)
GROUP BY 1, 2, 3, 4, 5

-- Pearson r per dataset and feature pair over rows where both values are finite.
WITH w AS (
    SELECT 'lexical' AS dataset, record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness FROM {{lexical_frame}}
    UNION ALL
    SELECT 'flow', record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness FROM {{flow_hard}}
),
l AS (SELECT dataset, record_id, feature, value FROM (UNPIVOT w ON vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness INTO NAME feature VALUE value)
      WHERE isfinite(value)),
fp AS {{feature_pos}},
feats AS (SELECT 'lexical' AS dataset, feature, pos FROM fp WHERE pos < 7
          UNION ALL SELECT 'flow', feature, pos FROM fp),
pairs AS (SELECT a.dataset, a.feature AS feature_a, b.feature AS feature_b
          FROM feats a JOIN feats b ON a.dataset = b.dataset AND a.pos < b.pos),
s AS (
    SELECT a.dataset, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           covar_pop(a.value, b.value) AS c, stddev_pop(a.value) AS sa, stddev_pop(b.value) AS sb
    FROM l a JOIN l b ON a.dataset = b.dataset AND a.record_id = b.record_id
    JOIN fp pa ON pa.feature = a.feature JOIN fp pb ON pb.feature = b.feature
    WHERE pa.pos < pb.pos
    GROUP BY 1, 2, 3
),
r AS (
    SELECT p.dataset, p.feature_a, p.feature_b, coalesce(s.n, 0) AS n_pairs,
           CASE WHEN s.n >= 2 AND s.sa > 0 AND s.sb > 0 THEN greatest(-1.0, least(1.0, s.c / (s.sa * s.sb))) END AS r
    FROM pairs p LEFT JOIN s USING (dataset, feature_a, feature_b)
)
SELECT dataset, feature_a, feature_b, n_pairs, r, coalesce(abs(r) > 0.9, false) AS redundant FROM r

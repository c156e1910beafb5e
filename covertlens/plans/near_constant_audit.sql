-- Null share, distinct values and near-constant flag of all 11 columns per dataset.
WITH w AS (
    SELECT 'lexical' AS dataset, record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness FROM {{lexical_frame}}
    UNION ALL
    SELECT 'flow', record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness FROM {{flow_hard}}
),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN (vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness)))
SELECT dataset, feature, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction,
       count(DISTINCT value) AS n_distinct, count(DISTINCT value) <= 1 AS near_constant
FROM l GROUP BY dataset, feature

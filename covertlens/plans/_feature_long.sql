-- (dataset, record_id, y, feature, value): lexical over its 7 columns, flow over all 11; nulls kept.
SELECT 'lexical' AS dataset, record_id, y, feature, value
FROM (SELECT record_id, y, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment FROM {{lexical_frame}})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment))
UNION ALL
SELECT 'flow' AS dataset, record_id, y, feature, value
FROM (SELECT record_id, y, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness FROM {{flow_hard}})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness))

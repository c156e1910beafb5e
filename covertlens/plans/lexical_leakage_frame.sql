-- Labelled lexical frame plus the second-level name as stored.
SELECT record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness, y, attack_subclass, payload_type, sld AS leakage_sld
FROM {{lexical_frame}}

-- Labelled, harmonised flow frame over the benign, malicious and non-DoH files.
SELECT record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness, y, flow_class
FROM {{flow_frame}}

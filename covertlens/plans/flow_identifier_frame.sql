-- Benign and malicious DoH flows with the connection identifiers appended.
SELECT record_id, vol_primary, vol_secondary, vol_total, rand_entropy, rand_dispersion, struct_segments, struct_max_segment, time_central, time_dispersion, time_skew, disp_uniqueness, y, SourceIP AS source_ip, DestinationIP AS destination_ip,
       SourcePort AS source_port, DestinationPort AS destination_port, TimeStamp AS time_stamp
FROM {{flow_hard}}

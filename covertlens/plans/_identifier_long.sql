-- (identifier, class, value): normalised sld per query; trimmed IPs per (flow, file).
SELECT 'sld' AS identifier, attack_subclass AS class, nullif(lower(trim(sld)), '') AS value, record_id
FROM {{lexical_frame}}
UNION ALL
SELECT 'source_ip', flow_class, nullif(trim(SourceIP), ''), record_id FROM {{flow_frame}}
UNION ALL
SELECT 'destination_ip', flow_class, nullif(trim(DestinationIP), ''), record_id FROM {{flow_frame}}

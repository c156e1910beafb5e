-- Labelled lexical frame: one row per query_id, class from the capture folder.
SELECT
    query_id AS record_id,
    CAST(len AS DOUBLE) AS vol_primary,
    CAST(subdomain_length AS DOUBLE) AS vol_secondary,
    CAST(FQDN_count AS DOUBLE) AS vol_total,
    CASE WHEN isnan(entropy) THEN NULL ELSE entropy END AS rand_entropy,
    CASE WHEN len <> 0 THEN CAST(numeric + special + upper AS DOUBLE) / CAST(len AS DOUBLE) END AS rand_dispersion,
    CAST(labels AS DOUBLE) AS struct_segments,
    CAST(labels_max AS DOUBLE) AS struct_max_segment,
    CAST(NULL AS DOUBLE) AS time_central,
    CAST(NULL AS DOUBLE) AS time_dispersion,
    CAST(NULL AS DOUBLE) AS time_skew,
    CAST(NULL AS DOUBLE) AS disp_uniqueness,
    CASE WHEN subclass = 'benign' THEN 0 ELSE 1 END AS y,
    subclass AS attack_subclass,
    CASE WHEN subclass <> 'benign' THEN nullif(regexp_extract(fname, '(?:heavy|light)_(.+?)\.pcap', 1), '') END AS payload_type,
    sld
FROM (
    SELECT DISTINCT ON (query_id) *
    FROM (
        SELECT *,
            CASE WHEN p[-2] = 'attack' AND p[-3] = 'heavy' THEN 'heavy_attack'
                 WHEN p[-2] = 'attack' AND p[-3] = 'light' THEN 'light_attack'
                 WHEN p[-2] = 'benign' THEN 'benign' END AS subclass,
            p[-1] AS fname
        FROM (SELECT *, string_split(capture_file, '/') AS p FROM dns_queries)
    )
    WHERE subclass IS NOT NULL
    ORDER BY query_id
)

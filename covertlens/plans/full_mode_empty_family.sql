-- Whether the four flow-only columns are entirely empty per dataset.
SELECT 'lexical' AS dataset, count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(time_central, time_dispersion, time_skew, disp_uniqueness) IS NOT NULL) = 0 AS all_null
FROM {{lexical_frame}}
UNION ALL
SELECT 'flow', count(*),
       count(*) FILTER (WHERE coalesce(time_central, time_dispersion, time_skew, disp_uniqueness) IS NOT NULL) = 0
FROM {{flow_hard}}

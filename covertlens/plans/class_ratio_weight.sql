-- Negative-to-positive ratio per frame.
WITH r AS (
    SELECT 'lexical_full' AS frame, count(*) FILTER (WHERE y = 0) AS n_negative, count(*) FILTER (WHERE y = 1) AS n_positive
    FROM {{lexical_frame}}
    UNION ALL
    SELECT 'flow_full', count(*) FILTER (WHERE y = 0), count(*) FILTER (WHERE y = 1) FROM {{flow_hard}}
)
SELECT frame, n_negative, n_positive, CAST(n_negative AS DOUBLE) / n_positive AS weight FROM r

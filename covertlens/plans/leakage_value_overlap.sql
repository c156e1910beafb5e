-- Attack-side identifier values and how many also occur on the benign side.
WITH l AS (SELECT * FROM {{identifier_long}} WHERE value IS NOT NULL),
s AS (
    SELECT identifier, value,
           max(CASE WHEN class IN ('heavy_attack', 'light_attack', 'malicious') THEN 1 ELSE 0 END) AS a,
           max(CASE WHEN class IN ('heavy_attack', 'light_attack', 'malicious') THEN 0 ELSE 1 END) AS b
    FROM l GROUP BY 1, 2
)
SELECT identifier, CAST(sum(a) AS BIGINT) AS n_attack_values, CAST(sum(a * b) AS BIGINT) AS n_shared,
       CAST(sum(a) - sum(a * b) AS BIGINT) AS n_attack_only
FROM s GROUP BY 1

-- Raw and sampled row count per framing and class.
WITH lex AS (SELECT attack_subclass AS class, count(*) AS n FROM {{lexical_frame}} GROUP BY 1),
hard AS (SELECT flow_class AS class, count(*) AS n FROM {{flow_hard}} GROUP BY 1),
easy AS (SELECT flow_class AS class, count(*) AS n FROM {{flow_frame}} GROUP BY 1)
SELECT 'class_preserving' AS framing, class, n AS raw_count,
       CAST(CASE WHEN class = 'light_attack' THEN n ELSE round_even(0.25 * n, 0) END AS BIGINT) AS sampled_count
FROM lex
UNION ALL
SELECT 'hard', class, n,
       CAST(CASE WHEN class = 'benign' THEN n
                 ELSE least(n, coalesce((SELECT n FROM hard WHERE class = 'benign'), 0)) END AS BIGINT)
FROM hard
UNION ALL
SELECT 'easy', class, n, CAST(round_even(0.25 * n, 0) AS BIGINT) FROM easy

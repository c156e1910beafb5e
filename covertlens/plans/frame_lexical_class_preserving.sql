-- Exact-count class-preserving sample in seeded md5 order.
WITH f AS (SELECT record_id, y, attack_subclass FROM {{lexical_frame}}),
c AS (SELECT attack_subclass, count(*) AS n FROM f GROUP BY attack_subclass),
r AS (
    SELECT f.*, row_number() OVER (PARTITION BY attack_subclass
        ORDER BY md5(concat_ws('|', '42', CAST(record_id AS VARCHAR))), record_id) AS rk
    FROM f
)
SELECT record_id, y, attack_subclass
FROM r JOIN c USING (attack_subclass)
WHERE rk <= CASE WHEN attack_subclass = 'light_attack' THEN n ELSE round_even(0.25 * n, 0) END

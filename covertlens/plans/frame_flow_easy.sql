-- Each source sampled to round-half-even(0.25 n) in seeded md5 order.
WITH f AS (SELECT record_id, y, flow_class FROM {{flow_frame}}),
c AS (SELECT flow_class, count(*) AS n FROM f GROUP BY flow_class),
r AS (
    SELECT f.*, row_number() OVER (PARTITION BY flow_class
        ORDER BY md5(concat_ws('|', '42', CAST(record_id AS VARCHAR), flow_class)), record_id) AS rk
    FROM f
)
SELECT record_id, flow_class AS source, y
FROM r JOIN c USING (flow_class)
WHERE rk <= round_even(0.25 * n, 0)

-- All benign flows plus min(n_benign, n_malicious) malicious flows in seeded md5 order.
WITH f AS (SELECT record_id, y, flow_class FROM {{flow_hard}}),
c AS (SELECT count(*) FILTER (WHERE flow_class = 'benign') AS nb,
             count(*) FILTER (WHERE flow_class = 'malicious') AS nm FROM f),
r AS (
    SELECT f.*, row_number() OVER (PARTITION BY flow_class
        ORDER BY md5(concat_ws('|', '42', CAST(record_id AS VARCHAR))), record_id) AS rk
    FROM f
)
SELECT record_id, y FROM r, c
WHERE flow_class = 'benign' OR rk <= least(nb, nm)

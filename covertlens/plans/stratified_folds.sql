-- Five stratified folds: (rank within y in seeded md5 order - 1) mod 5.
WITH f AS (SELECT record_id, y FROM {{lexical_frame}})
SELECT record_id, y,
    CAST((row_number() OVER (PARTITION BY y
        ORDER BY md5(concat_ws('|', '42', CAST(record_id AS VARCHAR))), record_id) - 1) % 5 AS INTEGER) AS fold
FROM f

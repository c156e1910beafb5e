-- Rows and ids per source file; multiset identity of the combined DoH file.
WITH c AS (
    SELECT 'lexical' AS dataset, string_split(capture_file, '/')[-1] AS source, count(*) AS n_rows,
           count(DISTINCT query_id) AS n_ids
    FROM dns_queries GROUP BY 2
    UNION ALL
    SELECT 'flow', string_split(capture_file, '/')[-1], count(*), count(DISTINCT flow_id)
    FROM doh_flows GROUP BY 2
),
a AS (SELECT * EXCLUDE (capture_file, Label) FROM doh_flows WHERE string_split(capture_file, '/')[-1] = 'l1-doh.csv'),
b AS (SELECT * EXCLUDE (capture_file, Label) FROM doh_flows
      WHERE string_split(capture_file, '/')[-1] IN ('l2-benign.csv', 'l2-malicious.csv')),
m AS (
    SELECT (SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)) = 0
       AND (SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)) = 0 AS union_match
)
SELECT dataset, source, n_rows, n_ids,
       CASE WHEN dataset = 'flow' AND source = 'l1-doh.csv' THEN (SELECT union_match FROM m) END AS union_match
FROM c

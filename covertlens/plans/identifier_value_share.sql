-- Ten most frequent values per identifier with their share of the frame's rows.
WITH l AS (
    SELECT 'sld' AS identifier, nullif(lower(trim(sld)), '') AS value FROM {{lexical_frame}}
    UNION ALL
    SELECT 'source_ip', nullif(trim(SourceIP), '') FROM {{flow_frame}} WHERE flow_class = 'malicious'
),
c AS (SELECT identifier, value, count(*) AS n FROM l GROUP BY 1, 2),
t AS (SELECT identifier, sum(n) AS rows FROM c GROUP BY 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY identifier ORDER BY n DESC, value) AS rank
      FROM c WHERE value IS NOT NULL)
SELECT r.identifier, CAST(r.rank AS INTEGER) AS rank, r.value, r.n, r.n / t.rows AS share
FROM r JOIN t USING (identifier) WHERE r.rank <= 10

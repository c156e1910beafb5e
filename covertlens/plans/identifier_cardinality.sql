-- Rows and distinct identifier values per identifier and class.
SELECT identifier, class, count(*) AS n_rows, count(DISTINCT value) AS n_distinct
FROM {{identifier_long}} GROUP BY 1, 2

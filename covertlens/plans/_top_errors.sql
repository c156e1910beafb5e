-- Twenty most confident errors per lexical run and type (fn lowest score first, fp highest first).
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, error_type
        ORDER BY CASE WHEN error_type = 'fn' THEN score ELSE -score END, record_id) AS rank
    FROM (SELECT *, CASE WHEN y = 1 AND pred = 0 THEN 'fn' WHEN y = 0 AND pred = 1 THEN 'fp' END AS error_type
          FROM {{scores}} WHERE scored_dataset = 'lexical')
    WHERE error_type IS NOT NULL
) WHERE rank <= 20

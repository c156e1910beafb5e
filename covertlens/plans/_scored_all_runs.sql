-- Scores of every run, with a constant fold so that ranking is per run.
SELECT run_id, 0 AS fold, score, y FROM {{scores}}

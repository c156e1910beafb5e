-- Per (run_id, fold) distinct score with class counts at, and at or above, that score.
SELECT run_id, fold, score, np, nn,
       sum(np) OVER w AS tp_ge, sum(nn) OVER w AS fp_ge,
       sum(nn) OVER (PARTITION BY run_id, fold ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nn_below,
       sum(np) OVER (PARTITION BY run_id, fold) AS P, sum(nn) OVER (PARTITION BY run_id, fold) AS N
FROM (SELECT run_id, fold, score, count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn
      FROM {{$input}} GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY run_id, fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

-- Records scored by runs 4102 (isolation), 4101 (boosted) and 4104 (reconstruction), routed.
WITH s AS (SELECT * FROM {{scores}} WHERE run_id IN (4101, 4102, 4104)),
w AS (
    SELECT record_id, max(y) AS y,
           max(score) FILTER (WHERE run_id = 4102) AS iso_score, max(pred) FILTER (WHERE run_id = 4102) AS iso_pred,
           max(score) FILTER (WHERE run_id = 4101) AS gbt_score, max(pred) FILTER (WHERE run_id = 4101) AS gbt_pred,
           max(score) FILTER (WHERE run_id = 4104) AS rec_score, max(pred) FILTER (WHERE run_id = 4104) AS rec_pred
    FROM s GROUP BY record_id
    HAVING count(*) FILTER (WHERE run_id = 4102) > 0 AND count(*) FILTER (WHERE run_id = 4101) > 0
       AND count(*) FILTER (WHERE run_id = 4104) > 0
)
SELECT *, iso_pred = 1 AS survive,
       iso_pred = 1 AND gbt_score >= 0.35 AND gbt_score <= 0.65 AS in_band,
       iso_pred = 1 AND gbt_pred <> rec_pred AS disagree,
       iso_pred = 1 AND ((gbt_score >= 0.35 AND gbt_score <= 0.65) OR gbt_pred <> rec_pred) AS escalate,
       CAST(CASE WHEN iso_pred = 1 THEN gbt_pred ELSE 0 END AS INTEGER) AS final_pred,
       CASE WHEN iso_pred = 1 THEN gbt_score ELSE 0.0 END AS final_score
FROM w

-- Final decision and escalation flags per routed record.
SELECT record_id, y, survive, in_band, disagree, escalate, final_pred, final_score FROM {{cascade}}

-- Row-count funnel of the cascade against an escalation budget of 200.
SELECT count(*) AS rows_in, count(*) FILTER (WHERE NOT survive) AS discarded, count(*) FILTER (WHERE survive) AS passed,
       count(*) FILTER (WHERE survive AND NOT escalate) AS confident, count(*) FILTER (WHERE escalate) AS escalated,
       count(*) FILTER (WHERE in_band) AS in_band, count(*) FILTER (WHERE disagree) AS disagree,
       count(*) FILTER (WHERE in_band AND disagree) AS both, count(*) FILTER (WHERE escalate) <= 200 AS within_budget
FROM {{cascade}}

WITH r AS (
  SELECT DISTINCT * FROM visit_facts WHERE visit_end_date IS NOT NULL AND mvr_completion_date IS NOT NULL
), l AS (
  SELECT project_code, date_diff('day', CAST(visit_end_date AS DATE), CAST(mvr_completion_date AS DATE)) AS lag FROM r
)
SELECT project_code, count(*) AS completed, avg(lag) AS mean_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days,
       avg(CASE WHEN lag > 14 THEN 1.0 ELSE 0.0 END) AS late_share
FROM l GROUP BY project_code

WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events)
SELECT project_id AS project_number,
  CASE WHEN value >= 8 AND value <= 10 THEN 'GREEN'
       WHEN value >= 4 AND value < 8 THEN 'AMBER'
       WHEN value >= 0 AND value < 4 THEN 'RED' END AS kpi_rag,
  value, p.b AS last_processed_date
FROM project_metrics, p WHERE metric = 'ip_total_score'

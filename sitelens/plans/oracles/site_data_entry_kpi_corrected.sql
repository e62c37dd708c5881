WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events)
SELECT kpi.project_id,
  CASE WHEN value < 8 THEN 'GREEN' WHEN value >= 8 AND value < 30 THEN 'AMBER' WHEN value >= 30 THEN 'RED' END AS kpi_rag,
  value, p.b AS last_processed_date
FROM (SELECT DISTINCT project_id, value FROM project_metrics WHERE metric = 'median_tde' AND value IS NOT NULL) kpi, p

WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events),
kpi AS (
  SELECT project_id,
         count(*) FILTER (WHERE query_id IS NOT NULL AND query_age > 30) * 100.0 / nullif(count(query_id), 0) AS ratio
  FROM data_queries WHERE project_id IS NOT NULL GROUP BY project_id
)
SELECT project_id,
  CASE WHEN ratio <= 10 THEN 'GREEN' WHEN ratio > 10 AND ratio <= 20 THEN 'AMBER' WHEN ratio > 20 THEN 'RED' END AS kpi_rag,
  ratio AS value, p.b AS last_processed_date
FROM kpi, p

WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events)
SELECT DISTINCT e.hrow_id, e.project_id, e.int_site_id, e.visit_id
FROM site_events e, p
WHERE e.last_processed_date = p.b AND e.record_kind = 'visit' AND e.data_source IN ('MC', 'IC')
  AND NOT EXISTS (SELECT 1 FROM visit_facts f WHERE f.project_code = e.project_id AND f.int_site_id = e.int_site_id
                  AND f.int_site_visit_id = e.visit_id)

WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events),
cur AS (SELECT e.* FROM site_events e, p WHERE e.last_processed_date = p.b),
open_sites AS (SELECT DISTINCT project_code, int_site_id FROM visit_facts, p
               WHERE CAST(visit_end_date AS DATE) <= p.t AND mvr_completion_date IS NULL)
SELECT c.project_id, c.country_id, count(DISTINCT c.int_site_id) AS sites,
       count(DISTINCT c.int_site_id) FILTER (WHERE c.record_kind = 'visit') AS visit_sites,
       count(DISTINCT c.int_site_id) FILTER (WHERE o.int_site_id IS NOT NULL) AS open_sites
FROM cur c LEFT JOIN open_sites o ON o.project_code = c.project_id AND o.int_site_id = c.int_site_id
GROUP BY c.project_id, c.country_id

SELECT project_code, int_site_id, int_site_visit_id, count(DISTINCT visit_end_date) AS n_end_times,
       min(visit_end_date) AS first_end, max(visit_end_date) AS last_end
FROM visit_facts WHERE visit_end_date IS NOT NULL
GROUP BY project_code, int_site_id, int_site_visit_id
HAVING count(DISTINCT visit_end_date) >= 2

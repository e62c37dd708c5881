WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events), cal AS (SELECT CAST(g.d AS DATE) AS day, dayofweek(g.d) AS dow FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) g(d)),
v AS (SELECT DISTINCT project_code, int_site_id, int_site_visit_id, visit_end_date FROM visit_facts WHERE visit_end_date IS NOT NULL)
SELECT v.project_code, v.int_site_id, v.int_site_visit_id, v.visit_end_date,
  CAST((SELECT count(*) FROM cal WHERE cal.day BETWEEN CAST(v.visit_end_date AS DATE) AND p.t AND cal.dow NOT IN (0, 6)) AS INTEGER) AS business_days
FROM v, p

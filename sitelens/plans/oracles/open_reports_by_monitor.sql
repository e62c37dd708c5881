WITH p AS (SELECT max(last_processed_date) AS b, CAST(max(last_processed_date) AS DATE) AS t FROM site_events), cal AS (SELECT CAST(g.d AS DATE) AS day, dayofweek(g.d) AS dow FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) g(d)),
v AS (
  SELECT project_code, int_site_id, int_site_visit_id, visit_monitoring_cra, min(CAST(visit_end_date AS DATE)) AS end_day
  FROM visit_facts, p
  WHERE visit_end_date IS NOT NULL AND CAST(visit_end_date AS DATE) <= p.t AND mvr_completion_date IS NULL
  GROUP BY ALL
),
aged AS (SELECT v.*, (SELECT count(*) FROM cal WHERE cal.day BETWEEN v.end_day AND p.t AND cal.dow NOT IN (0, 6)) AS age FROM v, p)
SELECT a.visit_monitoring_cra, r.first_name || ' ' || r.last_name AS monitor_name,
  count(*) AS open_reports, count(*) FILTER (WHERE age > 10) AS overdue_reports, CAST(max(age) AS INTEGER) AS oldest_age
FROM aged a LEFT JOIN people r ON r.person_id = a.visit_monitoring_cra AND r.source = 'RES'
GROUP BY a.visit_monitoring_cra, r.first_name, r.last_name
